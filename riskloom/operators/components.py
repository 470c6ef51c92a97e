"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import scratch_path


def _stars_only(links: DataFrame) -> bool:
    """Whether every node hangs on one centre and no centre hangs on another."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).unionAll(
        links.select("low", F.lit(0), F.lit(1)))
    return (ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
            .where((F.col("hangs") > 1) | ((F.col("hangs") > 0) & (F.col("holds") > 0))).isEmpty())


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node of ``edges``; component is its smallest reachable node.

    ``edges`` has two columns of one orderable type; their names don't matter.
    Edges with a NULL end and loops are ignored, so a node that has no other
    edge is absent. Works by alternating stars: each round hangs every node on
    the smallest neighbour of its neighbours, then of itself, until only stars
    are left, after about log(n) rounds even for long chains. A round is made
    of minima by node, which are summed up before the shuffle, and joins that
    Spark can split, so a node with very many neighbours doesn't land in one
    task. Every round is written below the shared checkpoint folder.
    """
    spark = edges.sparkSession
    a, b = edges.columns
    path = scratch_path(spark, "components")

    def written(links: DataFrame, step: int) -> DataFrame:
        links.where(F.col("high") != F.col("low")).distinct().write.parquet(f"{path}/{step}")
        return spark.read.parquet(f"{path}/{step}")

    links = written(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                    .where(F.col(a).isNotNull() & F.col(b).isNotNull()), 0)
    for step in range(1, max_rounds + 1):
        if _stars_only(links):
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
                links.select("low", "low").distinct())
        # Large star: neighbours above a node move to the smallest of its neighbourhood.
        around = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
            links.select("low", "high"))
        least = around.groupBy("node").agg(F.min("other").alias("least"))
        large = around.where(F.col("other") > F.col("node")).join(least, "node").select(
            F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()
        # Small star: neighbours below a node move to the smallest of them, and so does the node.
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).unionAll(
            least.select("high", "least"))
        links = written(small, step)
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
