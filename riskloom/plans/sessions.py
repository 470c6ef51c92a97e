"""Session-day jobs over the raw feeds, each a function of (spark, base_dir).

Each SQL constant states, in DuckDB SQL over the raw tables registered under
their own names, what the job beside it returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import sessions as ops
from riskloom.plans.schedule import DEFAULT_SCHEDULE, Schedule
from riskloom.sources.tables import Tables

# Shared SQL fragments: the session-day key and a parsed 128-wide vector.
_KEY = "sessionid || '-' || strftime(CAST(date AS DATE), '%Y-%m-%d')"
_TOKENS = ("CASE WHEN _200_vec IS NULL OR _200_vec = '' THEN []::VARCHAR[] "
           "ELSE string_split(_200_vec, ' ') END")


def _vec_sql(tok: str) -> str:
    return (f"CASE WHEN len({tok}) > 128 THEN NULL ELSE list_transform(range(128), "
            f"lambda i: CASE WHEN isnan(TRY_CAST({tok}[i + 1] AS DOUBLE)) THEN NULL "
            f"ELSE TRY_CAST({tok}[i + 1] AS DOUBLE) END) END")


def session_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session-days of the numeric feed with their key, row count and time span."""
    return ops.session_keys(Tables(spark, base_dir).session_numeric)


SESSION_KEYS_SQL = f"""
SELECT {_KEY} AS key, sessionid, CAST(date AS DATE) AS day, COUNT(*) AS n_rows,
       MIN(date) AS first_ts, MAX(date) AS last_ts
FROM session_numeric WHERE sessionid IS NOT NULL AND date IS NOT NULL
GROUP BY sessionid, CAST(date AS DATE)
"""


def run_date_rows(spark: SparkSession, base_dir: str, schedule: Schedule = DEFAULT_SCHEDULE) -> DataFrame:
    """Numeric feed rows whose event day is the run date, from any export."""
    return ops.run_date_rows(Tables(spark, base_dir).session_numeric, schedule.run_date)


RUN_DATE_ROWS_SQL = f"""
SELECT *, {_KEY} AS key FROM session_numeric WHERE CAST(date AS DATE) = DATE '2025-10-30'
"""


def expand_vector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each numeric feed row's packed vector parsed into 128 doubles."""
    return ops.expand_vector(Tables(spark, base_dir).session_numeric)


EXPAND_VECTOR_SQL = f"""
WITH t AS (SELECT sessionid, date, {_TOKENS} AS tok FROM session_numeric)
SELECT sessionid, date, CAST(len(tok) AS INTEGER) AS n_tokens, {_vec_sql('tok')} AS vec FROM t
"""


def session_numeric_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session-day mean of every numeric feature and vector position."""
    return ops.numeric_means(Tables(spark, base_dir).session_numeric)


_NUM = ["form_fill_secs", "keystroke_gap_ms", "mouse_path_px", "page_views",
        "ip_risk_score", "email_age_days", "device_age_days", "password_len"]

SESSION_NUMERIC_MEANS_SQL = f"""
WITH r AS (
  SELECT sessionid, CAST(date AS DATE) AS day,
         {", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _NUM)},
         {_TOKENS} AS tok
  FROM session_numeric WHERE sessionid IS NOT NULL AND date IS NOT NULL),
v AS (SELECT *, {_vec_sql('tok')} AS v FROM r),
n AS (SELECT sessionid, day, COUNT(*) AS n_rows, {", ".join(f"AVG({c}) AS {c}" for c in _NUM)},
             list_transform(range(128), lambda i: NULL::DOUBLE) AS _z
      FROM v GROUP BY sessionid, day),
p AS (SELECT sessionid, day, i, AVG(v[i + 1]) AS m FROM v, range(128) t(i) GROUP BY sessionid, day, i),
pv AS (SELECT sessionid, day, list(m ORDER BY i) AS vec FROM p GROUP BY sessionid, day)
SELECT sessionid || '-' || strftime(n.day, '%Y-%m-%d') AS key, n.sessionid, n.day, n_rows,
       {", ".join(_NUM)}, pv.vec
FROM n JOIN pv USING (sessionid, day)
"""


def session_category_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session-day most frequent value of each of the 27 categorical columns."""
    return ops.category_modes(Tables(spark, base_dir).session_categorical)


def _modes_sql(where: str = "") -> str:
    cols = [f"cat_feat{i}" for i in range(1, 28)]
    unions = " UNION ALL ".join(
        f"SELECT sessionid, day, {i} AS v, COALESCE({c}, '') AS value FROM r" for i, c in enumerate(cols))
    picks = ", ".join(f"MAX(CASE WHEN v = {i} THEN value END) AS {c}" for i, c in enumerate(cols))
    return f"""
WITH r AS (SELECT *, CAST(date AS DATE) AS day FROM session_categorical
           WHERE sessionid IS NOT NULL AND date IS NOT NULL {where}),
l AS ({unions}),
c AS (SELECT sessionid, day, v, value, COUNT(*) AS n FROM l GROUP BY ALL),
b AS (SELECT sessionid, day, v, value FROM (
        SELECT *, row_number() OVER (PARTITION BY sessionid, day, v
                                     ORDER BY n DESC, value COLLATE "binary" ASC) AS rk FROM c)
      WHERE rk = 1)
SELECT sessionid || '-' || strftime(day, '%Y-%m-%d') AS key, sessionid, day, {picks}
FROM b GROUP BY sessionid, day
"""


SESSION_CATEGORY_MODES_SQL = _modes_sql()


def session_day_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric means beside un-encoded categorical modes for each numeric session-day."""
    t = Tables(spark, base_dir)
    return ops.day_profile(ops.numeric_means(t.session_numeric), ops.category_modes(t.session_categorical))


SESSION_DAY_PROFILE_SQL = f"""
WITH n AS ({SESSION_NUMERIC_MEANS_SQL}), m AS ({SESSION_CATEGORY_MODES_SQL})
SELECT n.*, {", ".join(f"m.cat_feat{i}" for i in range(1, 28))}
FROM n LEFT JOIN m ON n.key = m.key
"""


def load_session_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One label per session-day (risky when any row is risky), written as a table."""
    from riskloom.session import scratch_path
    labels = ops.session_labels(Tables(spark, base_dir).session_tags)
    path = scratch_path(spark, "session_labels")
    labels.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


LOAD_SESSION_TAGS_SQL = """
SELECT sessionid || '-' || strftime(day, '%Y-%m-%d') AS key, sessionid, day,
       CAST(MAX(tag) AS INTEGER) AS tag, COUNT(*) AS n_rows
FROM (SELECT *, CAST(date AS DATE) AS day FROM session_tags
      WHERE tag IS NOT NULL AND sessionid IS NOT NULL AND date IS NOT NULL)
GROUP BY sessionid, day
"""


def tag_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session-days whose training labels disagree."""
    return ops.tag_conflicts(Tables(spark, base_dir).session_tags)


TAG_CONFLICTS_SQL = """
SELECT sessionid || '-' || strftime(CAST(date AS DATE), '%Y-%m-%d') AS key, sessionid,
       CAST(date AS DATE) AS day, COUNT(*) FILTER (WHERE tag = 1) AS n_tag1,
       COUNT(*) FILTER (WHERE tag = 0) AS n_tag0
FROM session_tags WHERE tag IS NOT NULL AND sessionid IS NOT NULL AND date IS NOT NULL
GROUP BY sessionid, CAST(date AS DATE)
HAVING COUNT(*) FILTER (WHERE tag = 1) > 0 AND COUNT(*) FILTER (WHERE tag = 0) > 0
"""


def late_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late numeric feed rows arrive: rows by export day and lag in days."""
    return ops.late_row_counts(Tables(spark, base_dir).session_numeric)


LATE_ROW_COUNTS_SQL = """
SELECT export_date, CAST(export_date - CAST(date AS DATE) AS INTEGER) AS lag_days, COUNT(*) AS rows
FROM session_numeric WHERE date IS NOT NULL GROUP BY ALL
"""


def feed_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and export day: missing ids or times, repeats, late, sentinel, bad vectors."""
    t = Tables(spark, base_dir)
    return ops.feed_quality(t.session_numeric, "numeric").unionByName(
        ops.feed_quality(t.session_categorical, "categorical"))


def _quality_sql(table: str, feed: str, vec: bool) -> str:
    bad = ("COUNT(*) FILTER (WHERE _200_vec IS NULL OR _200_vec = '' "
           "OR len(string_split(_200_vec, ' ')) <> 128 "
           "OR len(list_filter(string_split(_200_vec, ' '), "
           "lambda x: TRY_CAST(x AS DOUBLE) IS NULL OR isnan(TRY_CAST(x AS DOUBLE)))) > 0)") if vec else "0"
    return f"""
SELECT '{feed}' AS feed, export_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE sessionid IS NULL) AS null_sessionid,
       COUNT(*) FILTER (WHERE date IS NULL) AS null_date,
       COUNT(*) FILTER (WHERE sessionid = '00000000-0000-0000-0000-000000000000') AS sentinel,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table} d
                                         WHERE d.export_date = o.export_date)) AS repeats,
       COUNT(*) FILTER (WHERE CAST(date AS DATE) < export_date) AS late,
       CAST({bad} AS BIGINT) AS bad_vector
FROM {table} o GROUP BY export_date
"""


FEED_QUALITY_REPORT_SQL = (_quality_sql("session_numeric", "numeric", True) + " UNION ALL "
                           + _quality_sql("session_categorical", "categorical", False))


def daily_population_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct sessions and customers signing up per day."""
    return ops.daily_population_approx(Tables(spark, base_dir).signups)
