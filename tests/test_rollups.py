"""Stored roll-ups against the raw feeds, exports that arrive later or again, and scores kept up to date."""

import datetime as dt
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.functions import with_vector
from riskloom.operators import encoder as enc
from riskloom.operators import features as ft
from riskloom.operators import rollups as ru
from riskloom.operators import sessions as ses
from riskloom.operators.risk import RiskLookup
from riskloom.plans import rescoring
from riskloom.plans.rollups import BUCKET_BYTES, Rollups
from riskloom.sources.model_store import DetectorModel
from riskloom.sources.tables import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, Tables
from tests.conftest import spark_rows

FIRST, LAST = "2025-10-20", "2025-10-31"
#: A made-up risk table of two variables.
RATES = [{"variable": v, "value": x, "is_unseen": x is None, "f": 1, "r": r}
         for v, x, r in (("cat_feat1", "mobile", 0.25), ("cat_feat1", None, 0.5), ("cat_feat2", "", 0.75), ("cat_feat2", None, 0.125))]


@pytest.fixture(scope="module")
def feeds(spark, odd_dir):
    t = Tables(spark, odd_dir)
    since = F.col("date") >= dt.datetime(2025, 10, 18)
    return SimpleNamespace(numeric=t.session_numeric.where(since).cache(), categorical=t.session_categorical.where(since).cache(), tags=t.session_tags)


@pytest.fixture(scope="module")
def store(spark, feeds, tmp_path_factory):
    held = Rollups(spark, str(tmp_path_factory.mktemp("rollups") / "store"), bucket_bytes=2 << 10)
    held.add_exports(feeds.numeric, feeds.categorical)
    return held


def test_days_equal_the_raw_rows(feeds, store):
    means, modes = ses.numeric_means(feeds.numeric), ses.category_modes(feeds.categorical)
    columns = ["sessionid", "day", "n_rows", *NUMERIC_COLUMNS, "vec", *CATEGORICAL_COLUMNS]
    assert spark_rows(store.days("2025-01-01", "2026-01-01").select(columns)) == spark_rows(ses.day_profile(means, modes).select(columns))
    assert spark_rows(store.modes("2025-10-20").select(modes.columns)) == spark_rows(modes.where("day = '2025-10-20'"))


def test_vectors_are_parsed_as_by_a_cast_of_each_part(spark):
    # Made-up vectors, most of them damaged.
    texts = ["", None, "1 2", "1  2", " 1", "1 ", "1d 0x1p3 4", "1e400 -1e400 1e-400", "inf nan NaN 5", "+1 .5 5. -.5e-3 1E5 00.1 1e 1e+ +-1 . e5 - 1.2.3",
             "1\t2 3", "0.1 0.30000000000000004 123456789012345678901234567890", " ".join("9" * 12), " ".join("9" * 13)]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, packed string").repartition(2)
    for some in (rows, rows.where("packed = '1 2'")):  # beside others or alone
        found = with_vector(some.withColumn("b", ru.parsed_vector("packed", 12)), "packed", "a", 12).select(
            "i", F.array(*[F.get("a", i) for i in range(12)]).alias("a"), F.array(*[F.get("b", i) for i in range(12)]).alias("b")).collect()
        assert found and all(r.a == r.b for r in found)


def test_numeric_parts_cast_no_part_of_a_vector(feeds):
    plan = ru.numeric_parts(feeds.numeric)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "try_cast" not in plan


def test_numeric_rows_are_added_up_where_they_are_read(feeds):
    assert "Exchange" not in ru.numeric_parts(feeds.numeric)._jdf.queryExecution().executedPlan().toString()


def test_each_feed_is_shuffled_once_to_merge_its_days(store):
    plan = ru.merged_days(store.numeric, store.categories, store.buckets)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2


def test_parts_of_one_export_add_up(feeds):
    # Rows of a session-day that are read by several tasks give several parts.
    found = ru.merged_days(ru.numeric_parts(feeds.numeric.repartition(5)), ru.category_parts(feeds.categorical))
    raw = ses.day_profile(ses.numeric_means(feeds.numeric), ses.category_modes(feeds.categorical))
    columns = ["sessionid", "day", "n_rows", *NUMERIC_COLUMNS, "vec", *CATEGORICAL_COLUMNS]
    assert spark_rows(found.select(columns)) == spark_rows(raw.select(columns)) != []


def test_training_and_scoring_rows_equal_the_raw_rows(feeds, store):
    lookup = RiskLookup(RATES)
    raw = ft.training_set(feeds.tags, feeds.numeric, feeds.categorical, lookup, FIRST, LAST)
    found = ru.labelled_days(store.days(FIRST, LAST), feeds.tags, lookup, FIRST, LAST)
    assert found.columns == raw.columns and spark_rows(found) == spark_rows(raw) != []
    raw = ft.scoring_set(feeds.numeric, feeds.categorical, lookup, "2025-10-30")
    found = ru.encoded_days(store.days("2025-10-30"), lookup)
    assert found.columns == raw.columns and spark_rows(found) == spark_rows(raw) != []


def test_labels_are_all_that_a_training_join_shuffles(spark, feeds, store):
    assert store.buckets > 1
    keys = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": str(store.buckets)}
    before = {k: spark.conf.get(k) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        plan = ru.labelled_days(store.days(FIRST, LAST), feeds.tags, RiskLookup(RATES), FIRST, LAST)._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_rows_are_shuffled_once_for_their_modes(store):
    plan = ru.merged_modes(store.categories)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")  # split after the shuffle


def test_rows_to_be_split_keep_their_partitions(store):
    plan = ru.merged_modes(store.categories)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan  # Spark puts others together by their size before the split


def test_exports_arrive_one_by_one_and_again(spark, feeds, store, tmp_path):
    later = Rollups(spark, str(tmp_path / "store"))
    cut = F.col("export_date") <= dt.date(2025, 10, 27)
    later.add_exports(feeds.numeric.where(cut), feeds.categorical.where(cut))
    # The export of the 28th first comes with rows that its next delivery lacks.
    wrong = feeds.numeric.where(~cut).withColumn("export_date", F.lit(dt.date(2025, 10, 28)))
    later.add_exports(wrong, feeds.categorical.where("1 = 0"))
    later.add_exports(feeds.numeric.where(~cut), feeds.categorical.where(~cut))
    everything = ("2025-01-01", "2026-01-01")
    assert spark_rows(later.days(*everything)) == spark_rows(store.days(*everything))


def test_a_month_of_a_bucket_is_no_burden_for_one_task():
    assert 31 * BUCKET_BYTES <= 32 << 20


def test_only_late_session_days_are_scored_again(spark, store, tmp_path, monkeypatch):
    merged, merge = [], ru.merged_days
    monkeypatch.setattr(ru, "merged_days", lambda numeric, categories: merged.append(numeric) or merge(numeric, categories))
    rng = np.random.default_rng(2)
    cfg = enc.EncoderConfig(hidden=8, projection=4)
    spec = ft.feature_spec(["cat_feat1", "cat_feat2"])
    centroids = rng.uniform(0, 2, size=(4, 4)).tolist()
    # A made-up model that selects about half of the session-days.
    model = DetectorModel(spec, [0.0] * len(spec), [50.0] * len(spec), enc.init_weights(len(spec), cfg), centroids, [1] * 4, [1] * 4, [0] * 4,
                          [1.0] * 4, [True, False, True, True], 1e9, [tuple(r.values()) for r in RATES], cfg)
    path = str(tmp_path / "scores")
    rescoring.score_on_time(store, model, path)
    first = {r.key: r.selected for r in rescoring.current_scores(spark, path).collect()}
    changed = {r.key: r for r in rescoring.rescore_late(store, model, path).collect()}
    now = {r.key: tuple(r) for r in rescoring.current_scores(spark, path).collect()}
    days = rescoring.score_frame(rescoring.scoring_features(store.days("2025-01-01", "2026-01-01"), model), model)
    assert now == {r.key: tuple(r) for r in days.collect()}
    assert {k: tuple(r)[5:] for k, r in changed.items()} == {k: now[k][3:] for k in changed}
    assert all(r.first_selected == first.get(k, False) for k, r in changed.items())
    assert 0 < len(changed) < len(now) and len(spark.read.parquet(f"{path}/run=1").collect()) == len(changed)
    assert len({r.selected for r in changed.values()}) == 2
    assert {(r.sessionid, r.day) for parts in merged for r in parts.collect()} <= {(r.sessionid, r.day) for r in changed.values()}
