"""Near-duplicate documents by SimHash.

Fingerprints of 64 bits that differ in few bits agree in most of their eight
bytes: with at most four differing bits, in four bytes at least. An inverted
index over byte positions finds the pairs that do. Its keys name three
positions and their bytes, enough sets of three that any four equal bytes
contain one; so a list stays short also among billions of fingerprints. The
pairs that meet in a list are filtered by their count of equal bytes, then
verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.texts import map_batches, map_texts, staged
from riskloom.operators.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
POSITIONS = 8
KEY_POSITIONS = 3
#: Fingerprints of one index key that a task compares at a time.
BLOCK_ROWS = 1024
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned SimHash of a text's word shingles; 0 if it has no words."""
    from xxhash import xxh64_intdigest
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def key_positions(max_bits: int = MAX_BITS) -> list[tuple[int, ...]]:
    """Sets of byte positions of which every possible set of equal bytes contains one."""
    least = POSITIONS - max_bits
    size = min(KEY_POSITIONS, least)
    if size < 1:
        raise ValueError(f"up to {POSITIONS - 1} bits can be searched for")
    left = set(combinations(range(POSITIONS), least))
    chosen = []
    while left:
        best = max(combinations(range(POSITIONS), size), key=lambda s: sum(set(s) <= set(x) for x in left))
        chosen.append(best)
        left = {x for x in left if not set(best) <= set(x)}
    return chosen


def _spanning_links(values: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what fingerprints within ``max_bits`` connect, one less than each group's members."""
    todo, bytes_of = values, lambda x: x.view(np.uint8).reshape(-1, POSITIONS)
    while len(todo):
        reached, todo = [todo[0]], todo[1:]
        while reached and len(todo):
            at = reached.pop()
            shared = (bytes_of(todo) == bytes_of(np.array([at]))).sum(axis=1)
            near = shared >= POSITIONS - max_bits
            near[near] = np.bitwise_count(todo[near] ^ at) <= max_bits
            for other in todo[near]:
                yield int(at), int(other)
            reached += list(todo[near])
            todo = todo[~near]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links between distinct fingerprints that connect all within ``max_bits`` of each other.

    ``prints`` has one column ``fp`` (bigint) without repeats. Of a group that
    is linked throughout, only as many links are made as it has members. A key
    with more than ``BLOCK_ROWS`` fingerprints is dealt out in blocks, every
    two of which meet in some task.
    """
    sets = key_positions(max_bits)
    byte = [F.shiftrightunsigned("fp", 8 * p).bitwiseAND(F.lit(255)) for p in range(POSITIONS)]
    keys = [sum((F.shiftleft(byte[p], 8 * i) for i, p in enumerate(chosen)), F.lit(k << 8 * KEY_POSITIONS))
            for k, chosen in enumerate(sets)]
    index = prints.select("fp", F.explode(F.array(*keys)).alias("key"))
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    crowded = index.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(
        "key", blocks.alias("blocks"))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    dealt = (index.join(crowded, "key")
             .select("fp", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("fp", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
             .repartition("key", "low", "high").groupBy("key", "low", "high").agg(F.collect_list("fp").alias("fps"))
             .where(F.size("fps") > 1).select("fps"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch.column(0):
                values = np.array(group.values, dtype=np.int64).view(np.uint64)
                if links := list(_spanning_links(np.sort(values), max_bits)):
                    ends = np.array(links, dtype=np.uint64).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return map_batches(dealt, work, T.StructType.fromDDL("a bigint, b bigint"))


def _linked(docs: DataFrame, shingle_words: int, max_bits: int,
            keep: tuple[str, ...]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Documents as the ``keep`` columns and fp; (fp, first_id) once each; (fp, component) of those with links.

    ``component`` is the smallest fingerprint that links reach.
    """
    def start():
        def run(texts: list[str]) -> list[tuple]:
            values = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
            return [(int(v),) for v in values.view(np.int64)]
        return run

    marked = staged(map_texts(docs, start, {"fp": "bigint"}, keep), "fingerprints")
    prints = staged(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    return marked, prints, connected_components(near_links(prints.select("fp"), max_bits)).withColumnRenamed("node", "fp")


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                   keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, fingerprint and component_id of every document.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; component_id is the smallest doc_id that links reach, the document's
    own included. A-Z count as a-z. A text of fewer words than a shingle is one
    shingle; NULL, empty and blank texts have fingerprint zero and are linked
    like any other. Rows without doc_id are linked too and get the group's
    component_id, which is NULL only if no row of the group has a doc_id.
    Repeated rows stay repeated.
    """
    marked, prints, linked = _linked(docs, shingle_words, max_bits, keep)
    grouped = prints.join(linked, "fp")
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = staged(prints.join(grouped.join(least, "component").select("fp", "component_id", F.lit(True).alias("linked")),
                                  "fp", "left")
                      .select("fp", F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("first_id"))
                              .alias("component_id")), "fingerprint_groups")
    return marked.join(of_print, "fp").select(*keep, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                                              "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                            max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    The document with the smallest doc_id stays; of several with that id, the
    one whose text has the smallest hash; one without doc_id only if the group
    has none with one.
    """
    # Which row it is, without null: equal rows share it, and one of them stays.
    names = ("_row_id", "_row_hash")
    keys = (F.coalesce("doc_id", F.lit(0)).alias(names[0]),
            F.xxhash64(F.isnull("doc_id"), F.isnull("text"), "text").alias(names[1]))
    marked, _, linked = _linked(docs.select("doc_id", "text", *keys), shingle_words, max_bits, ("doc_id", *names))
    first = F.struct(F.isnull("doc_id").alias("no_id"), *names)
    # Groups go by fingerprints: documents without links between them can share a doc_id.
    stay = (marked.groupBy("fp").agg(F.min(first).alias("first")).join(linked, "fp", "left")
            .groupBy(F.coalesce("component", "fp").alias("in_group")).agg(F.min("first").alias("first"))
            .select("first.*").drop("no_id"))
    return docs.select("*", *keys).join(stay, list(names), "left_semi").dropDuplicates(list(names)).drop(*names)
