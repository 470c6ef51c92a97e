"""Clustering of risky embeddings and calibration of which clusters to trust.

Centroids are few (at most k), so they are inlined into expressions: nearest
centroid assignment is then a projection with no join or shuffle. Cluster
statistics are partial aggregates, so a cluster holding a large share of the
rows is still spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import nearest_center


def assign(df: DataFrame, centroids: list[list[float]], point: str = "embedding",
           ids: list[int] | None = None) -> DataFrame:
    """Add ``cluster`` (nearest centroid, ties to the smaller id) and Euclidean ``distance``."""
    best = nearest_center(F.col(point), centroids, ids)
    return df.withColumn("_best", best).select(
        *df.columns, F.col("_best.cluster").cast("int").alias("cluster"), F.col("_best.distance").alias("distance"))


def _means(df: DataFrame, point: str, dim: int) -> list[tuple[int, int, list[float]]]:
    rows = df.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"),
                                     *[F.avg(F.get(point, i)).alias(f"c{i}") for i in range(dim)]).collect()
    return sorted((r["cluster"], r["n"], [float(r[f"c{i}"]) for i in range(dim)]) for r in rows)


def fit_kmeans(points: DataFrame, k: int = 20, seed: int = 42, point: str = "embedding",
               tolerance: float = 1e-9, max_steps: int = 10_000) -> tuple[list[list[float]], list[int]]:
    """K-means centroids (sorted lexicographically) and their sizes.

    MLlib's distributed k-means (k-means|| start) runs until its centres have
    settled; its steps are short jobs without a plan of their own. Lloyd steps
    written as one assignment projection and one partial aggregate each then
    confirm the fixed point, dropping emptied clusters, so every centroid is
    the mean of the points nearest to it, within ``tolerance``. Raises when
    there are no points, or if the centroids haven't settled after ``max_steps``.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    pts = points.select(F.col(point).alias("_p")).where(F.col("_p").isNotNull()).cache()
    try:
        first = pts.first()
        if first is None:
            raise ValueError("no points to cluster")
        dim = len(first["_p"])
        distinct = pts.distinct().limit(k + 1).count()
        km = KMeans(k=max(1, min(k, distinct)), seed=seed, maxIter=max_steps, tol=tolerance, featuresCol="v")
        model = km.fit(pts.select(array_to_vector("_p").alias("v")))
        centers = sorted({tuple(float(x) for x in c) for c in model.clusterCenters()})
        centers = [list(c) for c in centers]
        for _ in range(max_steps):
            stats = _means(assign(pts, centers, "_p"), "_p", dim)
            new = sorted(c for _, _, c in stats)
            if len(new) == len(centers) and all(
                    max(abs(a - b) for a, b in zip(mean, centers[cid])) <= tolerance for cid, _, mean in stats):
                return centers, [n for _, n, _ in stats]
            centers = new
        raise RuntimeError(f"centroids did not settle in {max_steps} steps")
    finally:
        pts.unpersist()


def cluster_purity(assigned: DataFrame, neg_weight: float = 6.0, threshold: float = 0.99,
                   label: str = "tag") -> DataFrame:
    """Per cluster with hold-out rows: pos, neg, pos / (pos + w * neg) and whether it is risky."""
    agg = assigned.groupBy("cluster").agg(F.count_if(F.col(label) == 1).alias("pos"),
                                          F.count_if(F.col(label) == 0).alias("neg"))
    den = F.col("pos") + F.lit(float(neg_weight)) * F.col("neg")
    purity = F.when(den > 0, F.col("pos") / den).otherwise(F.lit(0.0))
    return agg.select(F.col("cluster").cast("int"), F.col("pos").cast("bigint"), F.col("neg").cast("bigint"),
                      purity.alias("purity"), (purity > F.lit(threshold)).alias("is_risky"))


def distance_guardrail(assigned: DataFrame, purity: DataFrame) -> DataFrame:
    """Number of risky clusters and the largest hold-out distance inside them (NULL if none)."""
    risky = purity.where("is_risky").select("cluster")
    inside = assigned.join(F.broadcast(risky), "cluster", "left_semi")
    parts = (purity.select(F.col("is_risky").cast("bigint").alias("_r"), F.lit(None).cast("double").alias("_d"))
             .unionByName(inside.select(F.lit(0).cast("bigint").alias("_r"), F.col("distance").alias("_d"))))
    return parts.agg(F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("risky_clusters"),
                     F.max("_d").alias("guardrail"))


def confusion_table(assigned: DataFrame, purity: DataFrame, label: str = "tag") -> DataFrame:
    """Hold-out rows by label and membership of a risky cluster; four rows, zeros kept."""
    risky = purity.select("cluster", F.col("is_risky").alias("_in"))
    flagged = assigned.join(F.broadcast(risky), "cluster", "left").select(
        F.col(label).alias("_t"), F.coalesce(F.col("_in"), F.lit(False)).alias("_in"))
    cells = [(t, b) for t in (0, 1) for b in (False, True)]
    one = flagged.agg(*[F.count_if((F.col("_t") == t) & (F.col("_in") == F.lit(b))).alias(f"c{t}{int(b)}")
                        for t, b in cells])
    rows = F.array(*[F.struct(F.lit(t).cast("int").alias("tag"), F.lit(b).alias("in_risky_cluster"),
                              F.col(f"c{t}{int(b)}").cast("bigint").alias("rows")) for t, b in cells])
    return one.select(F.inline(rows))


def holdout_report(scored: DataFrame, clusters: DataFrame, neg_weight: float = 6.0) -> DataFrame:
    """Precision and recall of each cluster on each hold-out.

    ``scored`` has a row per labelled key: holdout, tag, cluster and whether the
    detector ``selected`` it. ``clusters`` lists every (holdout, cluster,
    is_risky) to report, with keys or without. Precision weighs a wrongly
    selected key ``neg_weight`` times and is NULL where nothing is selected;
    recall is a cluster's share of all risky keys of the hold-out, NULL if there
    are none.
    """
    found = scored.groupBy("holdout", "cluster").agg(*(
        F.count_if((F.col("tag") == tag) & test).alias(name) for name, tag, test in (
            ("pos", 1, F.lit(True)), ("neg", 0, F.lit(True)),
            ("flagged_pos", 1, F.col("selected")), ("flagged_neg", 0, F.col("selected")))))
    rows = clusters.join(found, ["holdout", "cluster"], "left").na.fill(0)
    risky_keys = F.sum("pos").over(Window.partitionBy("holdout"))
    return rows.select("holdout", "cluster", "is_risky", "pos", "neg", "flagged_pos", "flagged_neg",
                       F.try_divide("flagged_pos", F.col("flagged_pos") + neg_weight * F.col("flagged_neg")).alias("precision"),
                       F.try_divide("flagged_pos", risky_keys).alias("recall"))


def explain_clusters(scored: DataFrame, variables: list[str]) -> DataFrame:
    """For each cluster, how much more common every value is among its selected session-days than among all.

    ``scored`` has a row per session-day: cluster, selected and the columns
    ``variables``, of which NULL counts as ''. Values are counted once by
    cluster, and these counts, written below the shared folder, add up to the rest.
    """
    from riskloom.session import scratch_path

    spark = scored.sparkSession
    pairs = F.array(*[F.struct(F.lit(v).alias("variable"), F.coalesce(v, F.lit("")).alias("value")) for v in variables])
    path = scratch_path(spark, "cluster_values")
    scored.select(F.when(F.col("selected"), F.col("cluster")).alias("cluster"), F.inline(pairs)).groupBy(
        "variable", "value", "cluster").agg(F.count(F.lit(1)).alias("keys")).write.parquet(path)
    counts = spark.read.parquet(path)
    # Every session-day has one value of each variable, so one variable tells the sizes.
    sizes = {r.cluster: r["keys"] for r in counts.where(F.col("variable") == variables[0]).groupBy("cluster").agg(F.sum("keys").alias("keys")).collect()}
    flagged = counts.where("cluster IS NOT NULL").withColumnRenamed("keys", "flagged_keys")
    if sizes.keys() <= {None}:
        size = F.lit(None).cast("bigint")
    else:
        size = F.create_map(*[F.lit(x) for c, n in sizes.items() if c is not None for x in (c, n)])[F.col("cluster")]
    every = counts.groupBy("variable", "value").agg(F.sum("keys").alias("all_keys"))
    shares = flagged.join(every, ["variable", "value"]).withColumns({
        "flagged_share": F.col("flagged_keys") / size, "all_share": F.col("all_keys") / F.lit(max(1, sum(sizes.values())))})
    return shares.select("cluster", "variable", "value", "flagged_keys", "flagged_share", "all_keys", "all_share",
                         (F.col("flagged_share") / F.col("all_share")).alias("lift"))


def select_risky(assigned: DataFrame, risky_clusters: list[int], guardrail: float | None) -> DataFrame:
    """Rows whose cluster is risky and whose distance is within the guardrail (inclusive)."""
    if guardrail is None or not risky_clusters:
        return assigned.limit(0)
    return assigned.where(F.col("cluster").isin([int(c) for c in risky_clusters])
                          & (F.col("distance") <= F.lit(float(guardrail))))


def with_global_index(df: DataFrame, order: list, name: str = "_idx", weight: str | None = None) -> DataFrame:
    """Rows sorted by ``order`` with their 0-based position in that order.

    With a ``weight`` column, a row counts that many times: its position is the
    weight of all rows before it. A range-partitioned sort tags each row with its
    partition and its offset inside the partition; the sorted rows are written
    once below the shared folder (so a retried task cannot reorder ties), then
    per-partition totals (one row per partition) give each partition's starting
    position. Positions are exact and no task sees more than its own partition.
    """
    from riskloom.session import scratch_path

    spark = df.sparkSession
    mid = F.monotonically_increasing_id()
    tagged = df.orderBy(*order).select("*", (mid / F.lit(1 << 33)).cast("long").alias("_part"),
                                       F.pmod(mid, F.lit(1 << 33)).alias("_row"))
    path = scratch_path(spark, "ranked")
    tagged.write.parquet(path)
    tagged = spark.read.parquet(path)
    counted = F.lit(1) if weight is None else F.col(weight)
    starts, total = [], 0
    for part, n in sorted(tuple(r) for r in tagged.groupBy("_part").agg(F.sum(counted)).collect()):
        starts.append((part, total))
        total += n
    before = F.col("_row")
    if weight is not None:
        earlier = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
        before = F.coalesce(F.sum(weight).over(earlier), F.lit(0))
    offsets = spark.createDataFrame(starts, "_part bigint, _start bigint")
    return tagged.withColumn("_before", before).join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_start") + F.col("_before")).alias(name))


def cluster_radius(assigned: DataFrame, purity: DataFrame) -> DataFrame:
    """Per cluster, the distance percentile at the cluster's own purity (linear interpolation).

    With the cluster's distances sorted as d_0..d_{n-1} and h = (n-1) * purity,
    the radius is d_floor(h) + (h - floor(h)) (d_ceil(h) - d_floor(h)). Equal
    distances are counted first and ranked together by one global sort, so
    neither a large cluster nor a frequent distance burdens one task.
    """
    levels = assigned.groupBy("cluster", "distance").agg(F.count(F.lit(1)).alias("_same"))
    ranked = with_global_index(levels, ["cluster", "distance"], weight="_same")
    h = (F.col("n") - 1) * F.col("purity")
    info = (ranked.groupBy("cluster").agg(F.min("_idx").alias("_first"), F.sum("_same").alias("n"))
            .join(purity.select("cluster", "purity"), "cluster")
            .withColumns({"_h": h, "_lo": F.floor(h), "_hi": F.ceil(h)}))
    rank = F.col("_idx") - F.col("_first")
    at = lambda place: F.max(F.when((rank <= F.col(place)) & (F.col(place) < rank + F.col("_same")), F.col("distance")))
    found = ranked.join(F.broadcast(info), "cluster").groupBy("cluster", "n", "purity", "_h", "_lo").agg(
        at("_lo").alias("_dlo"), at("_hi").alias("_dhi"))
    radius = F.col("_dlo") + (F.col("_h") - F.col("_lo")) * (F.col("_dhi") - F.col("_dlo"))
    return found.select(F.col("cluster").cast("int"), F.col("n").cast("bigint"), "purity", radius.alias("radius"))


def cluster_radius_approx(assigned: DataFrame, purity: DataFrame, rel_rank_error: float = 0.01) -> DataFrame:
    """Like :func:`cluster_radius` but with rank error within ``rel_rank_error`` of n.

    Distances go into a mergeable quantile sketch per cluster, read on a grid of
    fractions fine enough that grid and sketch error stay inside the bound.
    """
    steps = int(math.ceil(2.0 / rel_rank_error))
    grid = [i / steps for i in range(steps + 1)]
    sketched = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("distance", grid, int(10.0 / rel_rank_error)).alias("_q"))
    radius = F.get(F.col("_q"), F.round(F.col("purity") * steps).cast("int"))
    return sketched.join(purity.select("cluster", "purity"), "cluster").select(
        F.col("cluster").cast("int"), F.col("n").cast("bigint"), "purity", radius.alias("radius"))


def silhouettes(points: DataFrame, clusterings: list[str], point: str = "embedding", key: str = "key",
                block_rows: int = 4096) -> DataFrame:
    """(clustering, points, silhouette): mean silhouette of each clustering with Euclidean distances.

    ``clusterings`` name the columns with cluster numbers. For a point, a is the
    mean distance to the other points of its cluster and b the smallest mean
    distance to another cluster's points; a point alone in its cluster scores 0.
    The n^2 distances are computed once for all clusterings: points are hashed
    into blocks of about ``block_rows``, and each block meets stretches of 16
    times as many points, so few partial sums are shuffled. A (block, stretch)
    group is a task of its own and emits, per point of the block, its distance
    sums to each cluster's points in the stretch. No task holds more than one
    block and one stretch, and no pair of points becomes a row.
    """
    import numpy as np
    import pandas as pd

    from riskloom.session import ship_package

    ship_package(points.sparkSession)
    n_points = points.count()
    n_blocks, n_stretches = (max(1, math.ceil(n_points / rows)) for rows in (block_rows, 16 * block_rows))
    p = points.select(F.col(key).alias("_k"), F.array(*[F.col(c).cast("int") for c in clusterings]).alias("_c"),
                      F.col(point).alias("_p"), F.xxhash64(F.col(key)).alias("_h"))
    counted = {(r.pos, r.col): r["count"] for r in p.select(F.posexplode("_c")).groupBy("pos", "col").count().collect()}
    sizes = [[counted.get((i, c), 0) for c in range(1 + max((c for j, c in counted if j == i), default=-1))]
             for i in range(len(clusterings))]
    offsets = np.cumsum([0, *map(len, sizes)])
    width = int(offsets[-1])
    one_of = lambda n: F.pmod("_h", F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = p.select("_k", "_c", "_p", one_of(n_blocks).alias("a"), every(n_stretches).alias("b"))
    right = p.select(F.col("_c").alias("_rc"), F.col("_p").alias("_rp"), every(n_blocks).alias("a"), one_of(n_stretches).alias("b"))
    # A given number of partitions stays as it is; small ones would be put together, though each is much work.
    left, right = (side.repartition(n_blocks * n_stretches, "a", "b") for side in (left, right))

    def sums(mine: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if mine.empty or others.empty:
            return pd.DataFrame({"_k": [], "_c": [], "_s": []}, dtype=object)
        x, y = (np.stack(v.to_numpy()).astype(float) for v in (mine["_p"], others["_rp"]))
        # Points that are together in every clustering lie side by side, so their distances are added up in one go.
        alike, which = np.unique(np.stack(others["_rc"].to_numpy()), axis=0, return_inverse=True)
        order = np.argsort(which.reshape(-1), kind="stable")
        y, which = y[order], which.reshape(-1)[order]
        found = np.zeros((len(x), len(alike)))
        for lo in range(0, len(y), 2048):
            there, of = y[lo:lo + 2048], which[lo:lo + 2048]
            starts = np.flatnonzero(np.diff(of, prepend=-1))
            for at in range(0, len(x), 64):
                here = x[at:at + 64]
                squares = np.zeros((len(here), len(there)))
                for a, b in zip(here.T, there.T):
                    gaps = np.subtract.outer(a, b)
                    squares += np.square(gaps, out=gaps)
                found[at:at + 64, of[starts]] += np.add.reduceat(np.sqrt(squares, out=squares), starts, axis=1)
        member = np.zeros((len(alike), width))
        member[np.arange(len(alike))[:, None], alike + offsets[:-1]] = 1.0
        return pd.DataFrame({"_k": mine["_k"], "_c": mine["_c"], "_s": list(found @ member)})

    part = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInPandas(
        sums, "_k string, _c array<int>, _s array<double>")
    total = part.groupBy("_k", "_c").agg(F.array(*[F.sum(F.get("_s", i)) for i in range(width)]).alias("_s"))

    def score(i: int) -> F.Column:
        own, n = F.get("_c", i), F.array(*map(F.lit, sizes[i]))
        to = F.slice("_s", int(offsets[i]) + 1, len(sizes[i]))
        a = F.get(to, own) / F.greatest(F.get(n, own) - 1, F.lit(1))
        b = F.array_min(F.transform(to, lambda s, c: F.when(c != own, F.try_divide(s, F.get(n, c)))))
        return F.when(F.get(n, own) > 1, F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0))).otherwise(0.0)

    one = total.agg(F.count(F.lit(1)).alias("points"), *[F.avg(score(i)).alias(f"s{i}") for i in range(len(clusterings))])
    return one.select(F.inline(F.array(*[F.struct(F.lit(name).alias("clustering"), "points", F.col(f"s{i}").alias("silhouette"))
                                         for i, name in enumerate(clusterings)])))


def choose_k(points: DataFrame, ks: list[int], seed: int = 42, point: str = "embedding", key: str = "key") -> DataFrame:
    """(k, clusters, silhouette) for each candidate number of clusters.

    Each assignment is checkpointed, so that the expressions of many centroids
    don't pile up in one plan.
    """
    from riskloom.session import shared_dir

    shared_dir(points.sparkSession)
    assigned, clusters = points.select(key, point).checkpoint(), {}
    for k in ks:
        centers, _ = fit_kmeans(assigned, k, seed, point)
        clusters[f"k{k}"] = (k, len(centers))
        assigned = assign(assigned, centers, point).drop("distance").withColumnRenamed("cluster", f"k{k}").checkpoint()
    rows = silhouettes(assigned, list(clusters), point, key).collect()
    return points.sparkSession.createDataFrame([(*clusters[r.clustering], r.silhouette) for r in rows],
                                               "k int, clusters int, silhouette double")
