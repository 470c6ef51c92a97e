"""Risk-table steps against their SQL statements, a worked case and sampler laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators import labels as lab
from riskloom.operators import risk as rk
from riskloom.plans import risk as jobs
from tests.conftest import assert_same, duck

CASES = [
    ("eligible_signups", jobs.eligible_signups, jobs.ELIGIBLE_SIGNUPS_SQL),
    ("sample_signups", jobs.sample_signups, jobs.ELIGIBLE_SIGNUPS_SQL),
    ("label_signups", jobs.label_signups, jobs.LABEL_SIGNUPS_SQL),
    ("label_profile", jobs.label_profile, jobs.LABEL_PROFILE_SQL),
    ("base_rate", jobs.base_rate, jobs.BASE_RATE_SQL),
    ("value_stats", jobs.value_stats, jobs.VALUE_STATS_SQL),
    ("screen_flat_variables", jobs.screen_flat_variables, jobs.SCREEN_FLAT_VARIABLES_SQL),
    ("top_frequent_values", jobs.top_frequent_values, jobs.TOP_FREQUENT_VALUES_SQL),
    ("top_risky_values", jobs.top_risky_values, jobs.TOP_RISKY_VALUES_SQL),
    ("coverage_values", jobs.coverage_values, jobs.COVERAGE_VALUES_SQL),
    ("representative_values", jobs.representative_values, jobs.REPRESENTATIVE_VALUES_SQL),
    ("risk_table", jobs.risk_table, jobs.RISK_TABLE_SQL),
    ("build_risk_table", jobs.build_risk_table_job, jobs.RISK_TABLE_SQL),
    ("risk_table_json", jobs.risk_table_json, jobs.RISK_TABLE_JSON_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, name, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql)


def _worked_case(spark):
    """Twenty one-row sessions: a (10 rows, 1 bad), b (6, 3), c (3, 3), '' (1 NULL, 0 bad)."""
    rows = []
    spec = [("a", 10, 1), ("b", 6, 3), ("c", 3, 3), (None, 1, 0)]
    i = 0
    for value, n, bad in spec:
        for j in range(n):
            rows.append((f"s{i}", value, 1 if j < bad else 0))
            i += 1
    schema = T.StructType([T.StructField("sessionid", T.StringType()),
                           T.StructField("cat_feat1", T.StringType()), T.StructField("tag", T.IntegerType())])
    return spark.createDataFrame(rows, schema)


def test_worked_risk_table(spark):
    labelled = _worked_case(spark)
    alpha = lab.base_rate(labelled).first()["alpha"]
    assert alpha == pytest.approx(0.35)
    stats = rk.value_stats(labelled, ["cat_feat1"], alpha)
    got = {(r.value, r.is_unseen): r for r in stats.collect()}
    assert got[("a", False)].cumsum_frac == pytest.approx(0.5)
    assert got[("b", False)].cumsum_frac == pytest.approx(0.8)
    assert got[("c", False)].fraud_rate == 1.0
    assert got[("", False)].counts == 1 and got[("", False)].cumsum_frac == pytest.approx(1.0)
    screen = rk.screen_flat_variables(stats)
    rep = rk.representative_values(rk.top_frequent_values(stats, screen, 1),
                                   rk.top_risky_values(stats, screen, 1, 5),
                                   rk.coverage_values(stats, screen, 0.8, 50), screen)
    table = rk.risk_table(rep, stats)
    out = {(r.value, r.is_unseen): (r.f, r.r) for r in table.collect()}
    assert out == {("a", False): (10, 0.1), ("b", False): (6, 0.5), (None, True): (0, pytest.approx(0.35))}
    lookup = rk.RiskLookup.from_table(table)
    modes = spark.createDataFrame([("k1", "a"), ("k2", "c"), ("k3", ""), ("k4", "b")], "key string, cat_feat1 string")
    enc = {r.key: r.cat_feat1 for r in rk.encode_categories(modes, lookup).collect()}
    assert enc == {"k1": 0.1, "k2": pytest.approx(0.35), "k3": pytest.approx(0.35), "k4": 0.5}


def test_coverage_outside_unit_interval_keeps_nothing(spark):
    stats = rk.value_stats(_worked_case(spark), ["cat_feat1"], 0.35)
    screen = rk.screen_flat_variables(stats)
    assert rk.coverage_values(stats, screen, 1.0).count() == 0
    assert rk.coverage_values(stats, screen, 0.0).count() == 0


def test_nested_round_trip(spark, small_dir):
    table = jobs.build_risk_table(spark, small_dir)
    nested = jobs.risk_table_json(spark, small_dir)
    back = rk.unnest_risk_table(nested)
    cols = ["variable", "value", "is_unseen", "f", "r"]
    assert sorted(map(tuple, back.select(cols).collect()), key=repr) == \
        sorted(map(tuple, table.select(cols).collect()), key=repr)


def test_sampler_laws(spark):
    # Made-up rows for the test: 300 distinct rows plus 200 copies of one row.
    rows = [(f"r{i}",) for i in range(300)] + [("dup",)] * 200
    df = spark.createDataFrame(rows, "id string").repartition(7)
    a = lab.sample_rows(df, n=120, seed=7, copies_per_chunk=16, buckets=50)
    b = lab.sample_rows(df.repartition(3), n=120, seed=7, copies_per_chunk=16, buckets=50)
    got_a = sorted(r.id for r in a.collect())
    assert len(got_a) == 120
    assert got_a == sorted(r.id for r in b.collect())
    assert 0 < got_a.count("dup") <= 200
    assert len(set(x for x in got_a if x != "dup")) == len([x for x in got_a if x != "dup"])
    assert lab.sample_rows(df, n=1000).count() == 500


def test_missing_variable_fails(spark):
    with pytest.raises(ValueError):
        rk.value_stats(_worked_case(spark).drop("tag"), ["cat_feat1"], 0.3)
    with pytest.raises(ValueError):
        rk.value_stats(_worked_case(spark), ["cat_feat9"], 0.3)


def test_labels_from_evidence(spark):
    import datetime as dt
    d = dt.datetime(2025, 9, 5, 12)
    signups = spark.createDataFrame(
        [("s1", "100", d, "Pass", "x", "x", "x", "x", "x"), ("s1", "100", d, "Pass", "x", "x", "x", "x", "x"),
         ("s2", "200", d, "Pass", "y", "y", "y", "y", "y"), ("s3", "300", d, "pass", "z", "z", "z", "z", "z"),
         ("s4", "NULL", d, "Pass", "w", "w", "w", "w", "w")],
        "sessionid string, customerid string, date timestamp_ntz, challengetype string, "
        "cat_feat1 string, cat_feat2 string, cat_feat3 string, cat_feat4 string, cat_feat5 string")
    elig = lab.eligible_signups(signups, "2025-09-01", "2025-09-30")
    assert elig.count() == 3
    ce = spark.createDataFrame([(100, dt.date(2025, 8, 1)), (200, dt.date(2025, 9, 2))], "customer_id long, date date")
    cs = spark.createDataFrame([(100, "FRAUD"), (100, "Fraud")], "customer_id long, status string")
    se = spark.createDataFrame([("s2", dt.date(2025, 10, 5), "manual_review")], "sessionid string, date date, source string")
    out = {r.sessionid: (r.tag1, r.tag2, r.tag3, r.tag4, r.tag)
           for r in lab.label_signups(elig, ce, cs, se, "2025-09-01", "2025-09-30").collect()}
    assert out == {"s1": (0, 0, 1, 0, 1), "s2": (1, 0, 0, 0, 1)}
    assert lab.label_signups(elig, ce, cs, se, "2025-09-01", "2025-09-30").where(F.col("sessionid") == "s1").count() == 1
