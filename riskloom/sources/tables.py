"""Explicit schemas for the raw input tables and a reader for them.

Every table is read with its schema fixed up front, so a drifting export
fails loudly instead of silently changing types, and Parquet column pruning
and filter pushdown apply from the first scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NUMERIC_COLUMNS = [
    "form_fill_secs", "keystroke_gap_ms", "mouse_path_px", "page_views",
    "ip_risk_score", "email_age_days", "device_age_days", "password_len",
]
VECTOR_COLUMN = "_200_vec"
VECTOR_DIM = 128
CATEGORICAL_COLUMNS = [f"cat_feat{i}" for i in range(1, 28)]
SIGNUP_CATEGORICALS = [f"cat_feat{i}" for i in range(1, 6)]

# Session id sent when the session cookie is missing.
SENTINEL_SESSION = "00000000-0000-0000-0000-000000000000"


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, TS, D, DBL = T.StringType(), T.TimestampNTZType(), T.DateType(), T.DoubleType()

SCHEMAS: dict[str, T.StructType] = {
    "session_numeric": _schema(
        ("sessionid", S), ("date", TS), ("export_date", D),
        *[(c, DBL) for c in NUMERIC_COLUMNS], (VECTOR_COLUMN, S)),
    "session_categorical": _schema(
        ("sessionid", S), ("date", TS), ("export_date", D),
        *[(c, S) for c in CATEGORICAL_COLUMNS]),
    "session_tags": _schema(("sessionid", S), ("date", TS), ("tag", T.IntegerType())),
    "signups": _schema(
        ("sessionid", S), ("customerid", S), ("date", TS), ("challengetype", S),
        *[(c, S) for c in SIGNUP_CATEGORICALS]),
    "customer_evidence": _schema(("customer_id", T.LongType()), ("date", D)),
    "customer_status": _schema(("customer_id", T.LongType()), ("status", S)),
    "session_evidence": _schema(("sessionid", S), ("date", D), ("source", S)),
    "actions_detected": _schema(("customerid", S), ("detection_date", D)),
    "actions_rated": _schema(("customer_id", S), ("date", D), ("risk_level", S)),
    "actions_listed": _schema(("customerid", S), ("date", D)),
    "actions_status": _schema(("customerid", T.LongType()), ("last_updated", TS), ("status", S)),
    "export_lines": _schema(("shard", S), ("line_no", T.IntegerType()), ("line", S)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from ``base_dir`` with its fixed schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the input tables of one data folder.

    ``stored_as`` names the files of tables that are stored under another name.
    """

    def __init__(self, spark: SparkSession, base_dir: str, stored_as: dict[str, str] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.stored_as = stored_as or {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            path = table_path(self.base_dir, self.stored_as.get(name, name))
            return self.spark.read.schema(SCHEMAS[name]).parquet(path)
        raise AttributeError(name)
