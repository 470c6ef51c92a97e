"""Eligible sign-ups, a repeatable uniform sample, and evidence labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import as_date, row_digest, ts_on_days
from riskloom.sources.tables import SIGNUP_CATEGORICALS

#: Up to this many digests of 32 bytes are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def eligible_signups(signups: DataFrame, start, end) -> DataFrame:
    """Sign-ups in [start, end] by calendar day that passed the challenge and carry a customer id."""
    return signups.where(
        ts_on_days("date", start, end) & (F.col("challengetype") == "Pass")
        & F.col("customerid").isNotNull() & (F.col("customerid") != "NULL"))


def _unit_draw(seed: int, row: str, copy: str) -> F.Column:
    """A uniform number in [0, 1) from the row's digest and its copy number."""
    h = F.xxhash64(F.lit(int(seed)), F.col(row), F.col(copy))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2 ** 53))


def sample_rows(df: DataFrame, n: int = 1_000_000, seed: int = 17,
                copies_per_chunk: int = 4096, buckets: int = 10_000) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, uniform without replacement, repeatable.

    Each row gets a draw from a digest of its content and its copy number among
    identical rows, so the choice depends only on the seed and the data, not
    on partitioning. Identical rows are counted once, then re-expanded in
    chunks spread by a shuffle, so a heavily repeated row does not land in
    one task. The n smallest draws are found without a global sort: a
    pre-filter keeps a little more than n candidates, a histogram of draws
    (bounded by ``buckets`` rows) finds the bucket holding the n-th draw, and
    only that bucket is ordered. All this moves digests; whole rows are fetched
    for the chosen ones alone.
    """
    total = df.count()
    if total <= n:
        return df
    rows = df.withColumn("_row", row_digest(df))
    chunks = rows.groupBy("_row").agg(F.count(F.lit(1)).alias("_m")).select(
        "_row", "_m", F.explode(F.sequence(F.lit(0), F.floor((F.col("_m") - 1) / copies_per_chunk))).alias("_chunk"))
    lo = F.col("_chunk") * copies_per_chunk
    hi = F.least(F.col("_m"), lo + copies_per_chunk) - 1
    copies = chunks.repartition("_row", "_chunk").select("_row", F.explode(F.sequence(lo, hi)).alias("_copy"))
    drawn = copies.withColumn("_u", _unit_draw(seed, "_row", "_copy"))

    frac = min(1.0, (n + 10 * n ** 0.5 + 100) / total)
    cand = drawn.where(F.col("_u") < frac) if frac < 1.0 else drawn
    cand = cand.withColumn("_b", F.least(F.floor(F.col("_u") / frac * buckets), F.lit(buckets - 1)))
    hist = sorted((r["_b"], r["n"]) for r in cand.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect())
    if sum(c for _, c in hist) < n:
        return sample_rows(df, n, seed + 1, copies_per_chunk, buckets)
    acc, cut, need = 0, None, 0
    for b, c in hist:
        if acc + c >= n:
            cut, need = b, n - acc
            break
        acc += c
    whole = cand.where(F.col("_b") < cut)
    edge = cand.where(F.col("_b") == cut).orderBy("_u", "_row", "_copy").limit(need)
    chosen = whole.unionByName(edge).groupBy("_row").agg(F.count(F.lit(1)).alias("_times"))
    if n <= BROADCAST_ROWS:
        chosen = F.broadcast(chosen)
    found = rows.join(chosen, "_row").dropDuplicates(["_row"])
    return found.select(*df.columns, F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("_copy")).drop("_copy")


def label_signups(sample: DataFrame, customer_evidence: DataFrame, customer_status: DataFrame,
                  session_evidence: DataFrame, start, end,
                  categoricals: list[str] = SIGNUP_CATEGORICALS) -> DataFrame:
    """Four evidence flags and one risky label per distinct sampled sign-up.

    Each evidence source is reduced to distinct ids first, so the left joins
    cannot multiply rows; AQE broadcasts the sides that turn out small and
    splits skewed partitions (placeholder customer ids, the sentinel session).
    """
    start_d, end_d = as_date(start), as_date(end)
    listed = (customer_evidence.where(F.col("date") >= F.lit(start_d))
              .select(F.col("customer_id").cast("string").alias("customerid")).distinct()
              .withColumn("tag1", F.lit(1)))
    fraud = (customer_status.where(F.col("status") == "Fraud")
             .select(F.col("customer_id").cast("string").alias("customerid")).distinct()
             .withColumn("tag3", F.lit(1)))

    def flagged(source: str, flag: str) -> DataFrame:
        return (session_evidence.where((F.col("source") == source)
                                       & F.col("date").between(F.lit(start_d), F.lit(end_d)))
                .select("sessionid").distinct().withColumn(flag, F.lit(1)))

    base = sample.select("sessionid", "customerid", *categoricals)
    out = (base.join(listed, "customerid", "left")
           .join(flagged("manual_review", "tag2"), "sessionid", "left")
           .join(fraud, "customerid", "left")
           .join(flagged("linked_account", "tag4"), "sessionid", "left"))
    flags = [F.coalesce(F.col(f), F.lit(0)).cast("int").alias(f) for f in ["tag1", "tag2", "tag3", "tag4"]]
    out = out.select("sessionid", "customerid", *categoricals, *flags)
    out = out.withColumn("tag", F.greatest("tag1", "tag2", "tag3", "tag4").cast("int"))
    return out.distinct()


def label_profile(labelled: DataFrame) -> DataFrame:
    """Rows, distinct sessions and distinct customers: overall (tag NULL), tag 0 and tag 1.

    One pass computes all nine counts; ``inline`` turns them into three rows,
    so an absent label still gets a row of zeros.
    """
    parts = [("all", F.lit(True), None), ("t0", F.col("tag") == 0, 0), ("t1", F.col("tag") == 1, 1)]
    aggs = []
    for name, cond, _ in parts:
        aggs += [F.count_if(cond).alias(f"{name}_rows"),
                 F.count_distinct(F.when(cond, F.col("sessionid"))).alias(f"{name}_sessions"),
                 F.count_distinct(F.when(cond, F.col("customerid"))).alias(f"{name}_customers")]
    one = labelled.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(tag).cast("int").alias("tag"),
                              *[F.col(f"{name}_{m}").cast("bigint").alias(m)
                                for m in ["rows", "sessions", "customers"]])
                     for name, _, tag in parts])
    return one.select(F.inline(rows))


def base_rate(labelled: DataFrame) -> DataFrame:
    """Share of distinct sessions with at least one risky row: the prior ``alpha``."""
    agg = labelled.agg(F.count_distinct("sessionid").alias("sessions"),
                       F.count_distinct(F.when(F.col("tag") == 1, F.col("sessionid"))).alias("risky_sessions"))
    return agg.select(F.col("sessions").cast("bigint"), F.col("risky_sessions").cast("bigint"),
                      F.try_divide(F.col("risky_sessions").cast("double"), F.col("sessions")).alias("alpha"))
