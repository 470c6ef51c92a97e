"""Ingest jobs of (spark, base_dir): CSV export shards and validated feed loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import ts_on_days
from riskloom.operators import sessions as ses
from riskloom.plans.schedule import DEFAULT_SCHEDULE, Schedule
from riskloom.session import scratch_path
from riskloom.sources import csv_shards as csv
from riskloom.sources import feeds
from riskloom.sources.tables import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, Tables

DAILY_PREFIX = "cat_feat_daily_"


def scan_dated_shards(spark: SparkSession, base_dir: str, schedule: Schedule = DEFAULT_SCHEDULE,
                      prefix: str = DAILY_PREFIX) -> DataFrame:
    """Rows of the run date's daily export shards, columns aligned by header name."""
    return csv.scan_dated_shards(Tables(spark, base_dir).export_lines, prefix, schedule.run_date)


def scan_csv_tolerant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per shard line accounts; skipped lines are written to a quarantine table."""
    classified = csv.classify_lines(Tables(spark, base_dir).export_lines)
    path = scratch_path(spark, "export_quarantine")
    csv.quarantine(classified).write.mode("overwrite").parquet(path)
    return csv.shard_accounts(classified)


def _numeric_schema():
    from riskloom.sources.tables import SCHEMAS
    from pyspark.sql import types as T
    base = {f.name: f.dataType for f in SCHEMAS["session_numeric"]}
    fields = [T.StructField("sessionid", T.StringType()), T.StructField("date", base["date"]),
              T.StructField("key", T.StringType()), *[T.StructField(c, T.DoubleType()) for c in NUMERIC_COLUMNS],
              T.StructField("vec", T.ArrayType(T.DoubleType())), T.StructField("day", T.DateType()),
              T.StructField("export_date", T.DateType())]
    return T.StructType(fields)


def _categorical_schema():
    from pyspark.sql import types as T
    fields = [T.StructField("sessionid", T.StringType()), T.StructField("date", T.TimestampNTZType()),
              T.StructField("key", T.StringType()), *[T.StructField(c, T.StringType()) for c in CATEGORICAL_COLUMNS],
              T.StructField("day", T.DateType()), T.StructField("export_date", T.DateType())]
    return T.StructType(fields)


def load_numeric_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the numeric feed into a clean table (by day and export day) and a quarantine."""
    out = scratch_path(spark, "numeric_feed")
    feeds.load_feed(Tables(spark, base_dir).session_numeric, "numeric", f"{out}/clean", f"{out}/quarantine")
    return feeds.read_clean(spark, f"{out}/clean", _numeric_schema(), feeds.NUMERIC_CLEAN)


def load_categorical_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the categorical feed into a clean table keyed by session-day and a quarantine."""
    out = scratch_path(spark, "categorical_feed")
    feeds.load_feed(Tables(spark, base_dir).session_categorical, "categorical", f"{out}/clean",
                    f"{out}/quarantine")
    return feeds.read_clean(spark, f"{out}/clean", _categorical_schema(), feeds.CATEGORICAL_CLEAN)


def profile_export_day(spark: SparkSession, folder: str, prefix: str, day: str, out: str) -> DataFrame:
    """One row per session-day with its row count and un-encoded modes, from the export files of ``day`` alone.

    Opens only the files below ``<folder>/<prefix><yyyy-MM-dd>.csv`` and leaves out
    their rows of other days. The profile is written to ``<out>/profile`` for later
    review, beside the clean rows and the quarantine.
    """
    rows = csv.load_export_files(spark, folder, f"{out}/clean", f"{out}/quarantine", within=f"{prefix}{day}.csv")
    rows = rows.where(ts_on_days("date", day, day))
    counts = rows.groupBy(*ses.GROUP).agg(F.count(F.lit(1)).alias("n_rows"))
    profile = ses.category_modes(rows).join(counts, ses.GROUP).select("key", *ses.GROUP, "n_rows", *CATEGORICAL_COLUMNS)
    profile.write.mode("overwrite").parquet(f"{out}/profile")
    return spark.read.schema(profile.schema).parquet(f"{out}/profile")


# DuckDB statements. RE2 has no possessive quantifiers; the patterns match
# the same lines.
_FIELD_RE = '(?:"(?:[^"]|"")*"|[^",]*)'
_VALID_RE = f"{_FIELD_RE}(?:,{_FIELD_RE})*"
_FIELDS_SQL = (f"list_transform(regexp_extract_all(',' || line, ',(\"(?:[^\"]|\"\")*\"|[^\",]*)', 1), "
               "lambda f: CASE WHEN f = '' OR f = '\"\"' THEN NULL WHEN f[1] = '\"' "
               "THEN replace(f[2:-2], '\"\"', '\"') ELSE f END)")

_CLASSIFIED = f"""
p AS (SELECT shard, line_no, line, regexp_full_match(line, '{_VALID_RE}') AS valid, {_FIELDS_SQL} AS fields
      FROM export_lines),
h AS (SELECT shard, line AS header_line, list_transform(fields, lambda f: lower(f)) AS names FROM p WHERE line_no = 1),
c AS (SELECT p.*, h.header_line, h.names, CAST(len(h.names) AS INTEGER) AS header_fields,
        CASE WHEN line_no = 1 THEN 'header' WHEN line = '' THEN 'blank'
             WHEN line = header_line THEN 'repeated_header' WHEN NOT valid THEN 'bad_quote'
             WHEN len(fields) > len(names) THEN 'long' WHEN len(fields) < len(names) THEN 'short'
             ELSE 'data' END AS line_class
      FROM p LEFT JOIN h USING (shard))
"""

SCAN_CSV_TOLERANT_SQL = f"""WITH {_CLASSIFIED}
SELECT shard, MAX(header_fields) AS header_fields, COUNT(*) AS lines,
       {", ".join(f"COUNT(*) FILTER (WHERE line_class = '{k}') AS {k}"
                  for k in ["data", "short", "long", "bad_quote", "blank", "repeated_header"])}
FROM c GROUP BY shard
"""

SCAN_DATED_SHARDS_SQL = f"""WITH {_CLASSIFIED}
SELECT shard, line_no,
       {", ".join(f"fields[list_position(names, '{c}')] AS {c}" for c in ["sessionid", "date", *CATEGORICAL_COLUMNS])}
FROM c WHERE line_class IN ('data', 'short') AND starts_with(shard, 'cat_feat_daily_2025-10-30.csv/')
"""

LOAD_NUMERIC_FEED_SQL = f"""
SELECT sessionid, date, CAST(date AS DATE) AS day,
       sessionid || '-' || strftime(CAST(date AS DATE), '%Y-%m-%d') AS key, export_date,
       {", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in NUMERIC_COLUMNS)},
       list_transform(range(128), lambda i: CASE WHEN isnan(TRY_CAST(tok[i + 1] AS DOUBLE)) THEN NULL
                                            ELSE TRY_CAST(tok[i + 1] AS DOUBLE) END) AS vec
FROM (SELECT *, CASE WHEN _200_vec IS NULL OR _200_vec = '' THEN []::VARCHAR[]
                     ELSE string_split(_200_vec, ' ') END AS tok FROM session_numeric)
WHERE sessionid IS NOT NULL AND date IS NOT NULL AND len(tok) <= 128
"""

LOAD_CATEGORICAL_FEED_SQL = f"""
SELECT sessionid, date, CAST(date AS DATE) AS day,
       sessionid || '-' || strftime(CAST(date AS DATE), '%Y-%m-%d') AS key, export_date,
       {", ".join(CATEGORICAL_COLUMNS)}
FROM session_categorical WHERE sessionid IS NOT NULL AND date IS NOT NULL
"""

