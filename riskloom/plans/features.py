"""Feature jobs of (spark, base_dir): encoding, assembly, split and scaling.

The SQL constants state in DuckDB SQL what the deterministic jobs return;
they inline the risk table through the risk-table statements.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import as_date, ts_on_days
from riskloom.operators import features as ft
from riskloom.operators import sessions as ses
from riskloom.operators.risk import risk_table_drift as drift_of
from riskloom.plans.risk import _VALUE_STATS_BODY, build_risk_table, current_run, read_value_stats, risk_lookup, risk_table_dir
from riskloom.plans.rollups import stored_rollups
from riskloom.plans.schedule import DEFAULT_SCHEDULE, Schedule
from riskloom.plans.sessions import SESSION_CATEGORY_MODES_SQL, SESSION_NUMERIC_MEANS_SQL, _modes_sql
from riskloom.plans.store import completion_info, mark_complete
from riskloom.plans.training import DetectorTraining
from riskloom.session import stable_path
from riskloom.sources.tables import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, SIGNUP_CATEGORICALS, Tables, table_path


def risk_encode_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each session-day's categorical modes replaced by their risk-table rates."""
    t = Tables(spark, base_dir)
    lookup = risk_lookup(spark, base_dir)
    return ft.encoded_modes(t.session_categorical, lookup).select("key", *lookup.variables)


def feature_spec(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ordered model features: numeric columns, vector positions, risk-table variables."""
    spec = ft.feature_spec(risk_lookup(spark, base_dir).variables)
    return spark.createDataFrame(spec, ft.SPEC_SCHEMA)


def assemble_training_set(spark: SparkSession, base_dir: str, schedule: Schedule = DEFAULT_SCHEDULE) -> DataFrame:
    """Labelled training session-days with numeric means and encoded categories."""
    t = Tables(spark, base_dir)
    return ft.training_set(t.session_tags, t.session_numeric, t.session_categorical, risk_lookup(spark, base_dir),
                           schedule.train_start, schedule.train_end)


def assemble_scoring_set(spark: SparkSession, base_dir: str, schedule: Schedule = DEFAULT_SCHEDULE) -> DataFrame:
    """The run date's numeric session-days with encoded categories (NULL when absent)."""
    t = Tables(spark, base_dir)
    return ft.scoring_set(t.session_numeric, t.session_categorical, risk_lookup(spark, base_dir), schedule.run_date)


def select_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The run date's feature vectors in spec order, unimputed."""
    spec = ft.feature_spec(risk_lookup(spark, base_dir).variables)
    return ft.select_features(assemble_scoring_set(spark, base_dir), spec)


def impute_constants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric session-day means with every missing value set to -1."""
    return ft.impute_means(ses.numeric_means(Tables(spark, base_dir).session_numeric).drop("n_rows"))


def snapshot_dir(spark: SparkSession, base_dir: str) -> str:
    """The one folder of a categorical feed's snapshots, whatever its files are at the moment."""
    return stable_path(spark, "audit_snapshot", hashlib.sha256(table_path(base_dir, "session_categorical").encode()).hexdigest()[:20])


def read_snapshot(spark: SparkSession, out_dir: str, day) -> DataFrame:
    """The snapshot that holds for a day."""
    run = completion_info(spark, f"{out_dir}/days/{as_date(day).isoformat()}")["run"]
    return spark.read.schema("key string, sessionid string, " + ", ".join(f"{c} string" for c in CATEGORICAL_COLUMNS) + ", day date").parquet(run).where(
        F.col("day") == F.lit(as_date(day))).select("key", "sessionid", "day", *CATEGORICAL_COLUMNS)


def audit_snapshot(spark: SparkSession, base_dir: str, schedule: Schedule = DEFAULT_SCHEDULE) -> DataFrame:
    """The run date's un-encoded categorical modes, written partitioned by day.

    Every run writes a folder of its own; a small file per day names the one
    that holds. A rerun, say with a corrected feed, so replaces that day alone,
    and what an earlier run returned stays readable.
    """
    day = schedule.run_date
    out = snapshot_dir(spark, base_dir)
    run = f"{out}/runs/{uuid.uuid4().hex}"
    ses.category_modes(Tables(spark, base_dir).session_categorical.where(ts_on_days("date", day, day))).write.partitionBy("day").parquet(run)
    mark_complete(spark, f"{out}/days/{as_date(day).isoformat()}", {"run": run})
    return read_snapshot(spark, out, day)


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training keys with a repeatable 'train' / 'test' split."""
    return DetectorTraining(spark, base_dir).split


def minmax_params(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-feature minimum and maximum on imputed training rows only."""
    return DetectorTraining(spark, base_dir).scaler


def minmax_scale(spark: SparkSession, base_dir: str, schedule: Schedule = DEFAULT_SCHEDULE) -> DataFrame:
    """The run date's imputed features scaled with the training bounds, unclipped."""
    run = DetectorTraining(spark, base_dir, schedule)
    mins, maxs = run.bounds
    feats = ft.select_features(assemble_scoring_set(spark, base_dir, schedule), run.spec)
    return feats.select("key", ft.scale_expr("features", mins, maxs).alias("features"))


def scoring_set_profile(spark: SparkSession, base_dir: str, schedule: Schedule = DEFAULT_SCHEDULE) -> DataFrame:
    """Raw rows, session-days, sessions and session-days without categorical rows on the run date."""
    t = Tables(spark, base_dir)
    day = schedule.run_date
    raw = ses.run_date_rows(t.session_numeric, day).agg(F.count(F.lit(1)).alias("raw_rows"))
    keys = ses.session_keys(t.session_numeric.where(ts_on_days("date", day, day))).select("sessionid", "day")
    cat_keys = ses.with_day(t.session_categorical.where(ts_on_days("date", day, day))).select(
        "sessionid", "day").distinct().withColumn("_c", F.lit(1))
    k = keys.join(cat_keys, ["sessionid", "day"], "left").agg(
        F.count(F.lit(1)).alias("keys"), F.count_distinct("sessionid").alias("sessions"),
        F.count_if(F.col("_c").isNull()).alias("keys_without_categorical"))
    parts = raw.select("raw_rows", *[F.lit(None).cast("bigint").alias(c) for c in
                                     ["keys", "sessions", "keys_without_categorical"]]).unionByName(
        k.select(F.lit(None).cast("bigint").alias("raw_rows"), "keys", "sessions", "keys_without_categorical"))
    return parts.agg(*[F.max(c).cast("bigint").alias(c) for c in
                       ["raw_rows", "keys", "sessions", "keys_without_categorical"]])


def unseen_value_share(spark: SparkSession, base_dir: str, schedule: Schedule = DEFAULT_SCHEDULE) -> DataFrame:
    """Per risk-table variable, how many of the run date's session-days fall back to the prior."""
    t = Tables(spark, base_dir)
    lookup = risk_lookup(spark, base_dir)
    day = schedule.run_date
    variables = lookup.variables
    if not variables:
        return spark.createDataFrame([], "variable string, keys bigint, fallback_keys bigint, share double")
    modes = ses.category_modes(t.session_categorical.where(ts_on_days("date", day, day)), variables)
    one = modes.agg(F.count(F.lit(1)).alias("keys"),
                    *[F.count_if(~lookup.is_retained(v, F.col(v))).alias(f"fb_{v}") for v in variables])
    rows = F.array(*[F.struct(F.lit(v).alias("variable"), F.col("keys").cast("bigint").alias("keys"),
                              F.col(f"fb_{v}").cast("bigint").alias("fallback_keys")) for v in variables])
    out = one.select(F.inline(rows))
    return out.withColumn("share", F.try_divide(F.col("fallback_keys").cast("double"), F.col("keys")))


def risk_table_drift(spark: SparkSession, base_dir: str, schedule: Schedule = DEFAULT_SCHEDULE) -> DataFrame:
    """Per risk-table variable, how far the run date's values have moved from the table's sample, to know when to relearn it."""
    table = build_risk_table(spark, base_dir, schedule)
    modes = stored_rollups(spark, base_dir).modes(schedule.run_date).select(*SIGNUP_CATEGORICALS)
    return drift_of(table, read_value_stats(spark, current_run(spark, risk_table_dir(spark, base_dir, schedule))), modes)


# DuckDB statements for the deterministic feature jobs.
_ENC_BODY = f"""{_VALUE_STATS_BODY},
modes AS ({SESSION_CATEGORY_MODES_SQL}),
enc AS (
  SELECT m.key, m.sessionid, m.day,
    {", ".join(f'''COALESCE((SELECT r FROM rt WHERE rt.variable = 'cat_feat{i}' AND NOT rt.is_unseen
                         AND rt.value = m.cat_feat{i}),
              (SELECT r FROM rt WHERE rt.variable = 'cat_feat{i}' AND rt.is_unseen)) AS cat_feat{i}'''
               for i in range(1, 6))}
  FROM modes m)"""

RISK_ENCODE_CATEGORIES_SQL = f"WITH {_ENC_BODY} SELECT key, {', '.join(f'cat_feat{i}' for i in range(1, 6))} FROM enc"

_NUMS = ", ".join(NUMERIC_COLUMNS)
_CATS5 = ", ".join(f"cat_feat{i}" for i in range(1, 6))

ASSEMBLE_TRAINING_SET_SQL = f"""WITH {_ENC_BODY},
means AS ({SESSION_NUMERIC_MEANS_SQL}),
tags AS (SELECT sessionid, CAST(date AS DATE) AS day, CAST(MAX(tag) AS INTEGER) AS tag FROM session_tags
         WHERE tag IS NOT NULL GROUP BY 1, 2)
SELECT means.key, means.sessionid, means.day, tags.tag, {", ".join("means." + c for c in NUMERIC_COLUMNS)},
       means.vec, {", ".join(f"enc.cat_feat{i}" for i in range(1, 6))}
FROM tags JOIN means ON tags.sessionid = means.sessionid AND tags.day = means.day
JOIN enc ON enc.key = means.key
WHERE means.day BETWEEN DATE '2025-10-01' AND DATE '2025-10-29'
"""

ASSEMBLE_SCORING_SET_SQL = f"""WITH {_ENC_BODY},
means AS ({SESSION_NUMERIC_MEANS_SQL})
SELECT means.key, means.sessionid, means.day, {", ".join("means." + c for c in NUMERIC_COLUMNS)}, means.vec,
       {", ".join(f"enc.cat_feat{i}" for i in range(1, 6))}
FROM means LEFT JOIN enc ON enc.key = means.key
WHERE means.day = DATE '2025-10-30'
"""

SELECT_FEATURES_SQL = f"""WITH s AS ({ASSEMBLE_SCORING_SET_SQL})
SELECT key, [{_NUMS}] || vec || [{_CATS5}] AS features FROM s
"""

FEATURE_SPEC_SQL = f"""WITH {_VALUE_STATS_BODY},
names AS (
  SELECT * FROM (VALUES {", ".join(f"({i}, '{c}', 'numeric')" for i, c in enumerate(NUMERIC_COLUMNS))}) v(position, name, kind)
  UNION ALL SELECT 8 + i, '_200_vec_' || i, 'numeric' FROM range(128) t(i)
  UNION ALL SELECT 135 + row_number() OVER (ORDER BY CAST(substr(variable, 9) AS INTEGER)), variable, 'categorical'
            FROM sc WHERE kept)
SELECT CAST(position AS INTEGER) AS position, name, kind FROM names
"""

IMPUTE_CONSTANTS_SQL = f"""WITH m AS ({SESSION_NUMERIC_MEANS_SQL})
SELECT key, sessionid, day, {", ".join(f"COALESCE({c}, -1.0) AS {c}" for c in NUMERIC_COLUMNS)},
       list_transform(vec, lambda x: COALESCE(x, -1.0)) AS vec
FROM m
"""

AUDIT_SNAPSHOT_SQL = _modes_sql("AND CAST(date AS DATE) = DATE '2025-10-30'")

SCORING_SET_PROFILE_SQL = """
WITH k AS (SELECT DISTINCT sessionid, CAST(date AS DATE) AS day FROM session_numeric
           WHERE sessionid IS NOT NULL AND CAST(date AS DATE) = DATE '2025-10-30'),
c AS (SELECT DISTINCT sessionid, CAST(date AS DATE) AS day FROM session_categorical
      WHERE sessionid IS NOT NULL AND CAST(date AS DATE) = DATE '2025-10-30')
SELECT (SELECT COUNT(*) FROM session_numeric WHERE CAST(date AS DATE) = DATE '2025-10-30') AS raw_rows,
       (SELECT COUNT(*) FROM k) AS keys, (SELECT COUNT(DISTINCT sessionid) FROM k) AS sessions,
       (SELECT COUNT(*) FROM k WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.sessionid = k.sessionid
                                                 AND c.day = k.day)) AS keys_without_categorical
"""

UNSEEN_VALUE_SHARE_SQL = f"""WITH {_VALUE_STATS_BODY},
modes AS ({_modes_sql("AND CAST(date AS DATE) = DATE '2025-10-30'")}),
uv AS ({" UNION ALL ".join(f"SELECT 'cat_feat{i}' AS variable, cat_feat{i} AS value FROM modes" for i in range(1, 6))})
SELECT sc.variable, COUNT(u.value) AS keys,
       COUNT(u.value) FILTER (WHERE NOT EXISTS (SELECT 1 FROM rt WHERE rt.variable = u.variable
                                               AND NOT rt.is_unseen AND rt.value = u.value)) AS fallback_keys,
       CASE WHEN COUNT(u.value) = 0 THEN NULL ELSE
         COUNT(u.value) FILTER (WHERE NOT EXISTS (SELECT 1 FROM rt WHERE rt.variable = u.variable
                                                 AND NOT rt.is_unseen AND rt.value = u.value)) / COUNT(u.value)
       END AS share
FROM sc LEFT JOIN uv AS u ON u.variable = sc.variable WHERE sc.kept GROUP BY sc.variable
"""

RISK_TABLE_DRIFT_SQL = f"""WITH {_VALUE_STATS_BODY},
modes AS ({_modes_sql("AND CAST(date AS DATE) = DATE '2025-10-30'")}),
ru AS ({" UNION ALL ".join(f"SELECT 'cat_feat{i}' AS variable, COALESCE(cat_feat{i}, '') AS value FROM modes" for i in range(1, 6))}),
kept AS (SELECT variable, value FROM rt WHERE NOT is_unseen),
g AS (SELECT u.variable, kept.value, 1 AS s, 0 AS k FROM u LEFT JOIN kept USING (variable, value)
      UNION ALL SELECT ru.variable, kept.value, 0, 1 FROM ru LEFT JOIN kept USING (variable, value)),
n AS (SELECT variable, value, SUM(s) AS s, SUM(k) AS k FROM g WHERE variable IN (SELECT variable FROM sc WHERE kept) GROUP BY ALL),
t AS (SELECT variable, SUM(s) AS sample_rows, SUM(k) AS keys FROM n GROUP BY variable)
SELECT variable, CAST(sample_rows AS BIGINT) AS sample_rows, CAST(keys AS BIGINT) AS keys,
       CASE WHEN keys > 0 THEN SUM(abs(k / keys - s / sample_rows)) / 2 END AS drift
FROM n JOIN t USING (variable) GROUP BY variable, sample_rows, keys
"""
