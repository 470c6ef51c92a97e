"""Validated loads of the numeric and categorical feeds: a clean table and a quarantine.

Every input row lands in exactly one of the two outputs. Both are partitioned
by export day, the clean table by the rows' own day as well. A rerun for an export
day replaces exactly the rows which that export carried, also where it now has
none for one of the outputs or days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions import day_of, key_of, nan_to_null, vector_tokens, with_vector
from riskloom.session import list_files
from riskloom.sources.tables import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, VECTOR_COLUMN, VECTOR_DIM

NUMERIC_CLEAN = ["sessionid", "date", "day", "key", "export_date", *NUMERIC_COLUMNS, "vec"]
CATEGORICAL_CLEAN = ["sessionid", "date", "day", "key", "export_date", *CATEGORICAL_COLUMNS]


def numeric_reason(dim: int = VECTOR_DIM) -> F.Column:
    tok = vector_tokens(VECTOR_COLUMN)
    return (F.when(F.col("sessionid").isNull(), "null_sessionid")
            .when(F.col("date").isNull(), "null_date")
            .when(F.size(tok) > dim, "long_vector"))


def categorical_reason() -> F.Column:
    return F.when(F.col("sessionid").isNull(), "null_sessionid").when(F.col("date").isNull(), "null_date")


def split_numeric(raw: DataFrame, dim: int = VECTOR_DIM) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) of numeric feed rows."""
    tagged = raw.withColumn("reason", numeric_reason(dim))
    bad = tagged.where(F.col("reason").isNotNull())
    good = with_vector(tagged.where(F.col("reason").isNull()), VECTOR_COLUMN, "vec", dim).select(
        "sessionid", "date", day_of("date").alias("day"), key_of("sessionid", day_of("date")).alias("key"),
        "export_date", *[nan_to_null(c).alias(c) for c in NUMERIC_COLUMNS], "vec")
    return good, bad


def split_categorical(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) of categorical feed rows; values pass through unchanged."""
    tagged = raw.withColumn("reason", categorical_reason())
    bad = tagged.where(F.col("reason").isNotNull())
    good = tagged.where(F.col("reason").isNull()).select(
        "sessionid", "date", day_of("date").alias("day"), key_of("sessionid", day_of("date")).alias("key"),
        "export_date", *CATEGORICAL_COLUMNS)
    return good, bad


def _partition_files(spark: SparkSession, path: str) -> dict[str, list]:
    """The files below ``path`` by partition folder, from ``export_date=`` on."""
    found: dict[str, list] = {}
    for file in list_files(spark, path):
        if "/export_date=" in file[0]:
            found.setdefault("export_date=" + file[0].rsplit("/export_date=", 1)[1].rsplit("/", 1)[0], []).append(file)
    return found


def replace_exports(df: DataFrame, path: str, export_dates: list, within: tuple[str, ...] = ()) -> None:
    """Write ``df`` partitioned by export day and ``within``, leaving no older row of ``export_dates`` in ``path``.

    Spark deals out each partition by its size, so a large export is written by many tasks.
    """
    spark = df.sparkSession
    before = _partition_files(spark, path)
    (df.hint("rebalance", "export_date", *within)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("export_date", *within).parquet(path))
    after = _partition_files(spark, path)
    replaced = {f"export_date={'__HIVE_DEFAULT_PARTITION__' if date is None else date}" for date in export_dates}
    for folder, files in before.items():
        if folder.split("/")[0] in replaced and files == after.get(folder):
            (df.drop("export_date", *within).limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static")
             .parquet(f"{path}/{folder}"))


def read_clean(spark: SparkSession, path: str, schema: T.StructType, columns: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*columns)


def load_feed(raw: DataFrame, kind: str, clean_path: str, quarantine_path: str, export_dates=None) -> None:
    """Validate ``raw`` (optionally only some export days) and write both outputs."""
    if export_dates is not None:
        raw = raw.where(F.col("export_date").isin(list(export_dates)))
    good, bad = split_numeric(raw) if kind == "numeric" else split_categorical(raw)
    dates = [r.export_date for r in raw.select("export_date").distinct().collect()] + list(export_dates or [])
    replace_exports(good, clean_path, dates, within=("day",))
    replace_exports(bad, quarantine_path, dates)
