"""Secrets in documents, told apart by who has them.

A credential that stands in the texts of many owners was copied from some
manual; one that a single owner has looks live. The scan lists candidates by
pattern and counts, for each candidate's hash, the distinct repositories and
owners that have it anywhere in the corpus. All of it is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.texts import staged

ASSIGN_KEY = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
PATTERNS = {
    "assign": rf"{ASSIGN_KEY}[A-Za-z0-9+/_.=-]+",
    # A run that is too short has no part that is long enough, so the least length can stand in the pattern.
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"[0-9a-f]{24,}+",
    # Random-looking strings without a telling name: they count only if one owner has them.
    "bare": r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]{0,64}[0-9])(?=[^A-Z\s]{0,64}[A-Z])(?=[^a-z\s]{0,64}[a-z])"
            r"[A-Za-z0-9+/_-]{24,}+={0,2}",
}
ASSIGN_LEAST = 6
KINDS = ("assign", "access", "hex")


def _matches(text: Column, kind: str) -> Column:
    """Every match of a kind as (kind, nth, gap, length, secret), in code points; ``gap`` is the text since the match before.

    ``secret`` is the SHA-256 of the value, so that none leaves the texts, and
    NULL for a match that is too short to count.
    """
    pattern = PATTERNS[kind]
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.split(text, pattern, -1).alias("gap"))

    def measured(pair: Column, nth: Column) -> Column:
        value = F.regexp_replace(pair["match"], f"^{ASSIGN_KEY}", "") if kind == "assign" else pair["match"]
        secret = F.when(F.length(value) >= ASSIGN_LEAST, F.sha2(value, 256))
        return F.struct(F.lit(kind).alias("kind"), nth.alias("nth"), F.length(pair["gap"]).alias("gap"),
                        F.length(pair["match"]).alias("length"), secret.alias("secret"))

    none = F.expr("cast(array() as array<struct<kind:string,nth:int,gap:int,length:int,secret:string>>)")
    return F.when(text.rlike(pattern), F.transform(F.filter(pairs, lambda p: p["match"].isNotNull()), measured)).otherwise(none)


def secret_candidates(docs: DataFrame, owner: str = "source", repository: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """(row, doc_id, owner, repository, found) for every document; found lists the matches of every kind in turn."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col(owner).cast("string").alias("owner"),
                       F.to_json(F.struct(*repository)).alias("repository"), F.concat(*(_matches(text, kind) for kind in PATTERNS)).alias("found"))


def ownership(candidates: DataFrame, copied_owners: int = 3) -> DataFrame:
    """(secret, owners, repositories, copied) for every distinct secret; copied if ``copied_owners`` owners or more have it.

    Candidates are first reduced to distinct places, so that one secret in a
    third of all documents is no burden.
    """
    places = candidates.select("owner", "repository", F.explode("found.secret").alias("secret")).where("secret is not null").distinct()
    owners = places.groupBy("secret", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    return owners.groupBy("secret").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories")).select(
        "*", (F.col("owners") >= copied_owners).alias("copied"))


def _located(matches: DataFrame) -> DataFrame:
    """The matches that count, with their place and whether one of a telling name or form overlaps them.

    Places are running totals over each text's matches, so their cost grows with the matches and no faster.
    """
    ends = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("row", "kind").orderBy("nth"))
    placed = matches.repartition("row").withColumn("end", ends).withColumn("start", F.col("end") - F.col("length"))
    telling = F.col("kind") != "bare"
    last_end = F.max(F.when(telling, F.col("end"))).over(Window.partitionBy("row").orderBy("start"))
    next_start = F.min(F.when(telling, F.col("start"))).over(Window.partitionBy("row").orderBy(F.desc("start")))
    return placed.where("secret is not null").withColumn("overlapped", F.coalesce(last_end > F.col("start"), F.lit(False))
                                                         | F.coalesce(next_start < F.col("end"), F.lit(False)))


def scan_secrets(docs: DataFrame, copied_owners: int = 3) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live, n_copied) for every document.

    The counts and ``base_sha256`` are of the secrets with a telling name or
    form. ``spans`` also lists, as kind ``bare``, other random-looking strings
    that a single owner has and that no such secret overlaps. ``n_live`` counts
    the listed secrets that one owner has, ``n_copied`` those that many have.
    Spans are kind:start:end in code points, end exclusive. NULL is the empty
    text; documents without source or language form an owner or repository of
    their own; repeated rows stay repeated.
    """
    rows = staged(secret_candidates(docs), "secret_candidates")
    known = staged(ownership(rows, copied_owners), "secret_owners")
    matches = rows.select("row", "doc_id", F.explode("found").alias("m")).select("row", "doc_id", "m.*").join(known, "secret", "left")
    base = F.col("kind") != "bare"
    every = base | ((F.col("owners") == 1) & ~F.col("overlapped"))
    rank = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), "end", "kind")
    listed = lambda which: F.array_join(F.transform(F.sort_array(F.collect_list(F.when(which, span))), lambda m: F.concat_ws(
        ":", m["kind"], m["start"], m["end"])), ",")
    found = _located(matches).groupBy("row").agg(
        *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in KINDS), listed(base).alias("base"), listed(every).alias("spans"),
        F.count_if(every & (F.col("owners") == 1)).alias("n_live"), F.count_if(every & F.col("copied")).alias("n_copied"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return rows.select("row", "doc_id").join(found, "row", "left").select(
        "doc_id", *(count(f"n_{kind}") for kind in KINDS), F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"), count("n_live"), count("n_copied"))
