"""Encoder, clustering and calibration: worked cases, gradients, laws and round trips."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators import clusters as cl
from riskloom.operators import encoder as enc


def test_loss_worked_case():
    z = np.array([[1.0, 0.0], [1.0, 0.0], [0.0, 1.0]])
    loss, _ = enc.batch_loss(z, np.array([1, 1, 0]), 0.2)
    assert loss == pytest.approx(0.468802, abs=1e-6)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    cfg = enc.EncoderConfig(hidden=5, projection=3)
    x = rng.normal(size=(7, 4))
    y = np.array([0, 1, 1, 0, 1, 0, 0])
    w = enc.init_weights(4, cfg)
    w["b1"] = rng.normal(size=5) * 0.1 + 0.3
    w["b2"] = rng.normal(size=3) * 0.1 + 0.3
    _, grads = enc.loss_and_grads(w, x, y, 0.2)
    flat = enc.flatten(w)
    g = enc.flatten(grads)
    eps = 1e-6
    for i in rng.choice(len(flat), size=25, replace=False):
        up, dn = flat.copy(), flat.copy()
        up[i] += eps
        dn[i] -= eps
        lu, _ = enc.loss_and_grads(enc.unflatten(up, 4, cfg), x, y, 0.2)
        ld, _ = enc.loss_and_grads(enc.unflatten(dn, 4, cfg), x, y, 0.2)
        assert g[i] == pytest.approx((lu - ld) / (2 * eps), rel=1e-4, abs=1e-7)


def test_batch_loss_reuses_its_matrices_of_pairs():
    rng, n = np.random.default_rng(5), 600
    z, y = rng.uniform(size=(n, 4)), rng.integers(0, 2, n)
    tracemalloc.start()
    enc.batch_loss(z, y)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * n * n * 8


def test_zero_vector_is_safe():
    loss, dz = enc.batch_loss(np.zeros((3, 2)), np.array([0, 1, 1]), 0.2)
    assert math.isfinite(loss) and np.all(np.isfinite(dz))


def _assigned(spark, rows):
    return spark.createDataFrame(rows, "key string, tag int, cluster int, distance double")


def test_purity_boundaries(spark):
    rows = []
    cases = {0: (594, 1), 1: (595, 1), 2: (1, 0), 3: (6, 1), 4: (0, 3)}
    for c, (pos, neg) in cases.items():
        rows += [(f"{c}p{i}", 1, c, 1.0) for i in range(pos)] + [(f"{c}n{i}", 0, c, 2.0) for i in range(neg)]
    got = {r.cluster: (r.purity, r.is_risky) for r in cl.cluster_purity(_assigned(spark, rows)).collect()}
    assert got[0] == (pytest.approx(0.99), False)
    assert got[1][0] == pytest.approx(0.990017, abs=1e-6) and got[1][1]
    assert got[2] == (1.0, True) and got[3] == (0.5, False) and got[4] == (0.0, False)


def test_radius_worked_case_and_approx(spark):
    rows = [(f"k{i}", 1, 0, d) for i, d in enumerate([8.0, 1.0, 4.0, 2.0])]
    df = _assigned(spark, rows)
    purity = spark.createDataFrame([(0, 0.3)], "cluster int, purity double")
    assert cl.cluster_radius(df, purity).first().radius == pytest.approx(1.9)
    assert cl.cluster_radius_approx(df, purity).first().radius in (1.0, 2.0)


def test_radius_approx_large_cluster_within_rank_bound(spark):
    n = 5000
    df = spark.range(n).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"),
                               F.lit(1).alias("tag"), F.lit(0).alias("cluster"),
                               (F.col("id") * 1.0).alias("distance"))
    purity = spark.createDataFrame([(0, 0.37)], "cluster int, purity double")
    r = cl.cluster_radius_approx(df, purity).first().radius
    h = (n - 1) * 0.37
    assert math.floor(h - 0.01 * n) <= r <= math.ceil(h + 0.01 * n)
    assert cl.cluster_radius(df, purity).first().radius == pytest.approx(h)


def test_guardrail_and_selection(spark):
    rows = [("a", 1, 0, 1.5), ("b", 0, 0, 2.5), ("c", 1, 1, 0.5), ("d", 1, 1, 0.7)]
    df = _assigned(spark, rows)
    purity = cl.cluster_purity(df)
    g = cl.distance_guardrail(df, purity).first()
    assert g.risky_clusters == 1 and g.guardrail == pytest.approx(0.7)
    sel = cl.select_risky(df, [1], 0.7)
    assert sorted(r.key for r in sel.collect()) == ["c", "d"]
    none = cl.distance_guardrail(df.where("cluster = 0"), cl.cluster_purity(df.where("cluster = 0"))).first()
    assert none.risky_clusters == 0 and none.guardrail is None
    assert cl.select_risky(df, [], None).count() == 0
    conf = {(r.tag, r.in_risky_cluster): r.rows for r in cl.confusion_table(df, purity).collect()}
    assert conf == {(0, False): 1, (0, True): 0, (1, False): 1, (1, True): 2}


def test_holdout_report_worked_case(spark):
    rows = [("a", 1, 0, True), ("a", 1, 0, True), ("a", 0, 0, True), ("a", 1, 1, False), ("b", 0, 1, False)]
    scored = spark.createDataFrame(rows, "holdout string, tag int, cluster int, selected boolean")
    clusters = spark.createDataFrame([(h, c, c == 0) for h in "ab" for c in range(3)], "holdout string, cluster int, is_risky boolean")
    got = {(r.holdout, r.cluster): tuple(r)[3:] for r in cl.holdout_report(scored, clusters).collect()}
    assert got == {("a", 0): (2, 1, 2, 1, 0.25, pytest.approx(2 / 3)), ("a", 1): (1, 0, 0, 0, None, 0.0),
                   ("a", 2): (0, 0, 0, 0, None, 0.0), ("b", 0): (0, 0, 0, 0, None, None),
                   ("b", 1): (0, 1, 0, 0, None, None), ("b", 2): (0, 0, 0, 0, None, None)}


def test_kmeans_laws(spark):
    rng = np.random.default_rng(0)
    # Made-up points for the test: three separated groups plus repeated points.
    pts = np.vstack([rng.normal(c, 0.1, size=(30, 3)) for c in ([0, 0, 0], [5, 5, 5], [0, 5, 0])])
    pts = np.vstack([pts, pts[:5]])
    df = spark.createDataFrame([(f"p{i}", [float(x) for x in p]) for i, p in enumerate(pts)], "key string, z array<double>")
    centers, sizes = cl.fit_kmeans(df, 3, 42, "z")
    assert centers == sorted(centers) and sum(sizes) == len(pts) and all(s > 0 for s in sizes)
    d = ((pts[:, None, :] - np.array(centers)[None, :, :]) ** 2).sum(axis=2)
    owner = d.argmin(axis=1)
    for c, center in enumerate(centers):
        assert np.allclose(pts[owner == c].mean(axis=0), center, atol=1e-6)
    few = df.limit(2)
    centers2, sizes2 = cl.fit_kmeans(few, 20, 42, "z")
    assert len(centers2) <= 2
    with pytest.raises(ValueError):
        cl.fit_kmeans(df.where("false"), 3, 42, "z")


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    pts = np.vstack([rng.normal(0, 1, size=(12, 2)), rng.normal(4, 1, size=(9, 2)), [[10.0, 10.0]]])
    labels = [0] * 12 + [1] * 9 + [2]
    df = spark.createDataFrame([(f"p{i}", [float(x) for x in p], c) for i, (p, c) in enumerate(zip(pts, labels))],
                               "key string, z array<double>, cluster int")
    got = cl.silhouettes(df.withColumn("all", F.lit(0)), ["all", "cluster"], "z", block_rows=5).collect()
    d = np.sqrt(((pts[:, None] - pts[None]) ** 2).sum(axis=2))
    lab = np.array(labels)
    s = []
    for i in range(len(pts)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(labels) if c != lab[i])
        s.append((b - a) / max(a, b))
    assert [tuple(r) for r in got] == [("all", 22, 0.0), ("cluster", 22, pytest.approx(float(np.mean(s)), abs=1e-9))]


def test_silhouette_blocks_are_tasks_of_their_own(spark):
    rng = np.random.default_rng(6)
    df = spark.createDataFrame([(f"p{i}", rng.normal(size=3).tolist(), i % 3, i % 5) for i in range(70)],
                               "key string, z array<double>, c int, d int").cache()
    whole, parts = (cl.silhouettes(df, ["c", "d"], "z", block_rows=n) for n in (100, 2))
    # 35 blocks against 3 stretches: partitions that Spark won't put together because their rows are few.
    plan = parts._jdf.queryExecution().executedPlan().toString()
    assert plan.count(", 105), REPARTITION_BY_NUM") == 2
    assert [r.silhouette for r in parts.collect()] == pytest.approx([r.silhouette for r in whole.collect()], abs=1e-12)


def test_few_shards_are_trained_by_one_task(spark):
    cfg = enc.EncoderConfig(batch_size=8, shard_batches=1)
    df = spark.createDataFrame([(str(i), [1.0], i % 2) for i in range(40)], "key string, features array<double>, tag int")
    assert [enc.shard_rows(df, n, cfg).rdd.getNumPartitions() for n in (8, 24, 32)] == [1, 1, 4]


def test_epochs_equal_a_plain_loop_however_the_rows_are_spread(spark):
    rng = np.random.default_rng(1)
    cfg = enc.EncoderConfig(hidden=6, projection=4, batch_size=8, shard_batches=1, group_shards=2, epochs_at_once=3)
    rows = [(f"k{i:03d}", [float(x) for x in rng.uniform(size=5)], int(i % 3 == 0)) for i in range(150)]
    df = spark.createDataFrame(rows, "key string, features array<double>, tag int")
    flat = enc.flatten(enc.init_weights(5, cfg))
    none = np.zeros_like(flat)
    start = (flat, enc.AdamState(none, none, 0), enc.Progress(cfg), 5, cfg)
    sharded = enc.shard_rows(df, len(rows), cfg)
    found = enc.run_epochs(sharded, *start)
    again = enc.run_epochs(enc.shard_rows(df.repartition(7), len(rows), cfg).repartitionById(2, F.col("_group") % 2), *start)
    assert len(found) == len(again) == 3
    for (loss, params, state), (loss2, params2, state2) in zip(found, again):
        assert loss == loss2 and (params == params2).all() and (state.v == state2.v).all()

    held = {}
    for r in sharded.orderBy("key").collect():
        held.setdefault(r._shard, []).append(r)
    assert len(held) > 10
    params, state = flat, enc.AdamState(none, none, 0)
    for epoch, (loss, got, after) in enumerate(found, 1):
        results = []
        for shard in held.values():
            order = pd.util.hash_pandas_object(pd.Series([f"{r.key}|{cfg.seed}|{epoch}" for r in shard]), index=False)
            shard = [r for _, r in sorted(zip(order, shard), key=lambda pair: pair[0])]
            p, s, losses = params.copy(), enc.AdamState(state.m, state.v, state.t), 0.0
            for lo in range(0, len(shard), cfg.batch_size):
                batch = shard[lo:lo + cfg.batch_size]
                one, grads = enc.loss_and_grads(enc.unflatten(p, 5, cfg), np.array([r.features for r in batch]), np.array([r.tag for r in batch]), cfg.temperature)
                p = enc.adam_step(p, enc.flatten(grads), s, cfg.learning_rate)
                losses += one * len(batch)
            results.append((len(shard), losses, p, s))
        mean = lambda pick: sum(n * pick(p, s) for n, _, p, s in results) / len(rows)
        params, state = mean(lambda p, s: p), enc.AdamState(mean(lambda p, s: s.m), mean(lambda p, s: s.v), max(s.t for *_, s in results))
        assert loss == pytest.approx(sum(r[1] for r in results) / len(rows)) and np.allclose(got, params)
        assert np.allclose(after.m, state.m) and np.allclose(after.v, state.v) and after.t == state.t


def test_training_stops_in_the_middle_of_a_stage(spark):
    cfg = enc.EncoderConfig(hidden=3, projection=2, patience=2, min_delta=100.0, epochs_at_once=10)
    df = spark.createDataFrame([(f"k{i}", [i / 9, 1.0], i % 2) for i in range(9)], "key string, features array<double>, tag int")
    flat = enc.flatten(enc.init_weights(2, cfg))
    none = np.zeros_like(flat)
    # The first loss always improves, the next two can't gain 100.
    assert len(enc.run_epochs(enc.shard_rows(df, 9, cfg), flat, enc.AdamState(none, none, 0), enc.Progress(cfg), 2, cfg)) == 3


def test_global_index_is_exact_over_partitions(spark):
    rng = np.random.default_rng(9)
    rows = [(int(c), float(d)) for c, d in zip(rng.integers(0, 4, 5000), rng.uniform(size=5000))]
    df = spark.createDataFrame(rows, "cluster int, distance double").repartition(11)
    got = sorted(cl.with_global_index(df, ["cluster", "distance"]).collect(), key=lambda r: r._idx)
    assert [r._idx for r in got] == list(range(len(rows)))
    assert [(r.cluster, r.distance) for r in got] == sorted(rows)


def test_equal_distances_are_ranked_as_one_row(spark):
    # A third of the rows and more share one distance, as session-days without any vector do.
    rows = [("k", 1, i % 3, 2.0 if i % 2 else float(i % 7)) for i in range(4000)]
    df = _assigned(spark, rows)
    purity = spark.createDataFrame([(0, 0.0), (1, 0.431), (2, 1.0)], "cluster int, purity double")
    got = {r.cluster: (r.n, r.radius) for r in cl.cluster_radius(df, purity).collect()}
    for c, q in [(0, 0.0), (1, 0.431), (2, 1.0)]:
        d = [x[3] for x in rows if x[2] == c]
        assert got[c] == (len(d), pytest.approx(float(np.quantile(d, q))))
    levels = df.groupBy("cluster", "distance").count()
    ranked = sorted(cl.with_global_index(levels, ["cluster", "distance"], weight="count").collect(), key=lambda r: r._idx)
    assert len(ranked) <= 21 and [r._idx for r in ranked] == [sum(x["count"] for x in ranked[:i]) for i in range(len(ranked))]


def test_an_embedding_does_not_depend_on_its_batch():
    rng = np.random.default_rng(3)
    w = {"w1": rng.normal(size=(163, 64)), "b1": rng.normal(size=64), "w2": rng.normal(size=(64, 16)), "b2": rng.normal(size=16)}
    x = rng.normal(size=(700, 163))
    together = enc.embed_rows(w, x)
    assert np.allclose(together, enc.forward(w, x))
    for i in (0, 1, 350, 699):
        assert (enc.embed_rows(w, x[i:i + 1])[0] == together[i]).all()
    assert (enc.embed_rows(w, x[5:38]) == together[5:38]).all()


def test_radius_approx_keeps_its_rank_bound_in_small_clusters(spark):
    sizes = range(1, 201, 7)
    rows = [(f"k{n}-{i}", 1, n, float(i)) for n in sizes for i in range(n)]
    purity = spark.createDataFrame([(n, (n * 37 % 100) / 100) for n in sizes], "cluster int, purity double")
    found = cl.cluster_radius_approx(_assigned(spark, rows), purity).collect()
    assert len(found) == len(sizes)
    for r in found:
        h = (r.n - 1) * r.purity
        assert math.floor(h - 0.01 * r.n) <= r.radius <= math.ceil(h + 0.01 * r.n)


def test_explained_clusters_compare_flagged_values_with_all(spark):
    rows = [(0, True, "a", "x"), (0, True, "a", None), (0, False, "b", ""), (1, True, "b", "x"), (1, False, "a", "x"), (2, False, "c", "y")]
    scored = spark.createDataFrame(rows, "cluster int, selected boolean, cat_feat1 string, cat_feat2 string")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in cl.explain_clusters(scored, ["cat_feat1", "cat_feat2"]).collect()}
    assert found == {(0, "cat_feat1", "a"): (2, 1.0, 3, 0.5, 2.0), (1, "cat_feat1", "b"): (1, 1.0, 2, pytest.approx(1 / 3), pytest.approx(3.0)),
                     (0, "cat_feat2", "x"): (1, 0.5, 3, 0.5, 1.0), (0, "cat_feat2", ""): (1, 0.5, 2, pytest.approx(1 / 3), pytest.approx(1.5)),
                     (1, "cat_feat2", "x"): (1, 1.0, 3, 0.5, 2.0)}
    assert cl.explain_clusters(scored.where("NOT selected"), ["cat_feat1"]).count() == 0
    assert cl.explain_clusters(scored.where("false"), ["cat_feat1"]).count() == 0


def test_kmeans_settles_without_a_plan_for_each_step(spark, monkeypatch):
    steps, means = [], cl._means
    monkeypatch.setattr(cl, "_means", lambda *args: steps.append(1) or means(*args))
    points = spark.range(3000).select(F.array(F.rand(1), F.rand(2)).alias("embedding"))
    centers, sizes = cl.fit_kmeans(points, 12, 42)
    assert len(centers) == 12 and sum(sizes) == 3000 and len(steps) <= 3
