"""Totals over every subtree of a large forest, by parallel tree contraction.

Rounds of joins shrink the forest from both ends. A rake round removes all
leaves and adds what they hold to their parents; a compress round takes every
second node out of the chains of nodes with one child. So a chain of a million
nodes is gone after some twenty rounds, where raking alone would take a million.
Then the removed nodes come back in reverse order, each with its total.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import scratch_path

MAX_DEPTH_BITS = 62


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """(node, and each of ``values``): sums over the subtree of every node, itself included.

    ``nodes`` has ``node`` (bigint, unique), ``parent`` (NULL for a root),
    ``depth`` (greater than the parent's) and the bigint columns ``values``,
    of which NULL is 0. Joins match node with node or with one row for each
    parent, so a parent of very many children burdens no single task. Every
    round is written below the shared checkpoint folder.
    """
    spark = nodes.sparkSession
    path = scratch_path(spark, "llm", "tree")
    own, passed = [f"own_{v}" for v in values], [f"passed_{v}" for v in values]
    parts = 0

    def written(df: DataFrame) -> DataFrame:
        nonlocal parts
        parts += 1
        df.write.parquet(f"{path}/{parts}")
        return spark.read.schema(df.schema).parquet(f"{path}/{parts}")

    def bit(depth: str, k: int):
        return F.shiftright(F.col(depth), k).bitwiseAND(F.lit(1)) == 1

    # own: what the node and all that hung on it so far hold. passed: what nodes taken out between it and its parent held.
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("kids"))
    above = nodes.select(F.col("node").alias("parent"), F.col("depth").alias("parent_depth"))
    state = written(nodes.join(children, "node", "left").join(above, "parent", "left").select(
        "node", "parent", "depth", "parent_depth", F.coalesce("kids", F.lit(0)).alias("kids"),
        *(F.coalesce(v, F.lit(0)).cast("bigint").alias(o) for v, o in zip(values, own)),
        *(F.lit(0).cast("bigint").alias(p) for p in passed)))

    def rake(state: DataFrame) -> DataFrame:
        """Without the leaves; their parents hold what they held."""
        gifts = state.where("kids = 0 AND parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("gone"), *(F.sum(F.col(o) + F.col(p)).alias(f"gift_{v}") for v, o, p in zip(values, own, passed)))
        return state.where("kids > 0 OR parent IS NULL").join(gifts, "node", "left").select(
            "node", "parent", "depth", "parent_depth", (F.col("kids") - F.coalesce("gone", F.lit(0))).alias("kids"),
            *((F.col(o) + F.coalesce(f"gift_{v}", F.lit(0))).alias(o) for v, o in zip(values, own)), *passed)

    def compress(state: DataFrame, k: int) -> DataFrame:
        """Without some nodes of one child, never two neighbours; the child hangs on its grandparent and records them.

        A node goes if bit ``k`` of its depth is set and that of its parent's isn't: of a whole chain, every second one.
        """
        goes = F.coalesce((F.col("kids") == 1) & bit("depth", k) & ~bit("parent_depth", k), F.lit(False))
        heirs = state.where(bit("parent_depth", k)).groupBy(F.col("parent").alias("node")).agg(F.max("node").alias("heir"))
        out = state.where(goes).join(heirs, "node").select(
            F.col("heir").alias("node"), F.col("node").alias("out"), F.col("parent").alias("up"), F.col("parent_depth").alias("up_depth"),
            *(F.col(o).alias(f"out_{o}") for o in own), *(F.col(p).alias(f"out_{p}") for p in passed))
        zero = lambda c: F.coalesce(c, F.lit(0))
        return state.where(~goes).join(out, "node", "left").select(
            "node", F.coalesce("up", "parent").alias("parent"), "depth", F.coalesce("up_depth", "parent_depth").alias("parent_depth"),
            "kids", *own, *((F.col(p) + zero(f"out_{o}") + zero(f"out_{p}")).alias(p) for o, p in zip(own, passed)),
            "out", *((F.col(p) + F.col(f"out_{o}")).alias(f"more_{v}") for v, o, p in zip(values, own, passed)))

    def finished(state: DataFrame, which: str) -> DataFrame:
        return state.where(which).select("node", *(F.col(o).alias(v) for v, o in zip(values, own)))

    deepest = state.agg(F.max("depth")).first()[0] or 0
    bits = min(max(int(deepest).bit_length(), 1), MAX_DEPTH_BITS)
    raked, compressed = [], []
    while not state.where("parent IS NOT NULL").isEmpty():
        raked.append(state)
        state = written(compress(written(rake(state)), len(compressed) % bits))
        compressed.append(state)

    found = [finished(state, "parent IS NULL")]
    for before, after in zip(reversed(raked), reversed(compressed)):
        known = reduce(DataFrame.unionAll, found)
        back = after.where("out IS NOT NULL").select("node", "out", *(f"more_{v}" for v in values))
        found.append(written(back.join(known, "node").select(
            F.col("out").alias("node"), *((F.col(v) + F.col(f"more_{v}")).alias(v) for v in values))))
        found.append(finished(before, "kids = 0 AND parent IS NOT NULL"))
    return reduce(DataFrame.unionAll, found)
