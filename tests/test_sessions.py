"""Session-day roll-ups against their SQL statements and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from riskloom.operators import sessions as ops
from riskloom.plans import sessions as jobs
from riskloom.sources.tables import SCHEMAS
from tests.conftest import assert_same, duck

CASES = [
    ("session_keys", jobs.session_keys, jobs.SESSION_KEYS_SQL),
    ("run_date_rows", jobs.run_date_rows, jobs.RUN_DATE_ROWS_SQL),
    ("expand_vector", jobs.expand_vector, jobs.EXPAND_VECTOR_SQL),
    ("session_numeric_means", jobs.session_numeric_means, jobs.SESSION_NUMERIC_MEANS_SQL),
    ("session_category_modes", jobs.session_category_modes, jobs.SESSION_CATEGORY_MODES_SQL),
    ("session_day_profile", jobs.session_day_profile, jobs.SESSION_DAY_PROFILE_SQL),
    ("load_session_tags", jobs.load_session_tags, jobs.LOAD_SESSION_TAGS_SQL),
    ("tag_conflicts", jobs.tag_conflicts, jobs.TAG_CONFLICTS_SQL),
    ("late_row_counts", jobs.late_row_counts, jobs.LATE_ROW_COUNTS_SQL),
    ("feed_quality_report", jobs.feed_quality_report, jobs.FEED_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, name, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql)


def _numeric(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["session_numeric"])


def _row(sid, ts, vec=None, amount=None):
    return (sid, ts, ts.date() if ts else None, amount, None, None, None, None, None, None, None, vec)


def test_means_and_midnight(spark):
    t = dt.datetime(2025, 10, 1, 23, 59)
    rows = [_row("s", t, "1 2 3", 1.0), _row("s", t, None, None), _row("s", t, "3 x", 3.0),
            _row("s", t + dt.timedelta(minutes=2), "1 2 3", float("nan")), _row(None, t, "1", 1.0)]
    out = {r.key: r for r in ops.numeric_means(_numeric(spark, rows), dim=3).collect()}
    assert set(out) == {"s-2025-10-01", "s-2025-10-02"}
    first = out["s-2025-10-01"]
    assert first.n_rows == 3 and first.form_fill_secs == 2.0
    assert first.vec == [2.0, 2.0, 3.0]
    second = out["s-2025-10-02"]
    assert second.form_fill_secs is None


def test_vector_width_three(spark):
    t = dt.datetime(2025, 10, 1, 12)
    rows = [_row("a", t, "1 2 3"), _row("b", t, "1 2"), _row("c", t, None), _row("d", t, "1 2 3 4"),
            _row("e", t, ""), _row("f", t, "1 nan 3")]
    got = {r.sessionid: (r.n_tokens, r.vec) for r in ops.expand_vector(_numeric(spark, rows), dim=3).collect()}
    assert got == {"a": (3, [1.0, 2.0, 3.0]), "b": (2, [1.0, 2.0, None]), "c": (0, [None] * 3),
                   "d": (4, None), "e": (0, [None] * 3), "f": (3, [1.0, None, 3.0])}


def test_mode_ties_and_empty(spark):
    schema = T.StructType([SCHEMAS["session_categorical"][i] for i in range(4)])
    t = dt.datetime(2025, 10, 1, 12)
    rows = [("s", t, t.date(), v) for v in ["b", "a", "b", "a"]]
    rows += [("n", t, t.date(), v) for v in [None, None, "x"]]
    rows += [("u", t, t.date(), v) for v in ["é", "e"]]
    df = spark.createDataFrame(rows, schema)
    got = {r.sessionid: r.cat_feat1 for r in ops.category_modes(df, ["cat_feat1"]).collect()}
    assert got == {"s": "a", "n": "", "u": "e"}


def test_day_boundaries_ignore_time_zones(spark, small_dir):
    import os
    import time

    base = sorted(map(tuple, jobs.run_date_rows(spark, small_dir).select("key", "date").collect()))
    keys = sorted(map(tuple, jobs.session_keys(spark, small_dir).collect()))
    old_tz, old_session = os.environ.get("TZ"), spark.conf.get("spark.sql.session.timeZone")
    os.environ["TZ"] = "America/Los_Angeles"
    time.tzset()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert sorted(map(tuple, jobs.run_date_rows(spark, small_dir).select("key", "date").collect())) == base
        assert sorted(map(tuple, jobs.session_keys(spark, small_dir).collect())) == keys
    finally:
        if old_tz is None:
            os.environ.pop("TZ", None)
        else:
            os.environ["TZ"] = old_tz
        time.tzset()
        spark.conf.set("spark.sql.session.timeZone", old_session)
