"""The stored roll-ups of a feed: what every export added to each session-day, and the session-days as they now are.

Below its folder, ``numeric`` and ``categories`` hold the parts that each export
gave, and a table bucketed by session holds the merged session-days by day.
Training and scoring read that table, so raw rows are parsed once, and session-days
are joined with other data by session without being shuffled.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import as_date, key_of
from riskloom.operators import rollups as ru
from riskloom.plans.store import completion_info, is_complete, job_dir, mark_complete
from riskloom.session import list_files
from riskloom.sources.feeds import replace_exports
from riskloom.sources.tables import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, Tables

#: How much of one day a bucket should hold. A join over many days reads a bucket of all of them in one task.
BUCKET_BYTES = 1 << 20
#: ``of_day`` is the day again, since a table can't be bucketed by the column that names its partitions.
DAY_COLUMNS = (["sessionid STRING", "of_day DATE", "n_rows BIGINT"] + [f"{c} DOUBLE" for c in NUMERIC_COLUMNS] + ["vec ARRAY<DOUBLE>", "has_categories BOOLEAN"]
               + [f"{c} STRING" for c in CATEGORICAL_COLUMNS] + ["day DATE"])
CATEGORY_PARTS = f"sessionid string, day date, {', '.join(f'{c} string' for c in CATEGORICAL_COLUMNS)}, export_date date"


class Rollups:
    """Stored roll-ups in the folder ``path``; a new store takes as many buckets as its first exports call for."""

    def __init__(self, spark: SparkSession, path: str, bucket_bytes: int = BUCKET_BYTES):
        self.spark, self.path, self.bucket_bytes = spark, path, bucket_bytes
        self.table = f"session_days_{hashlib.sha256(path.encode()).hexdigest()[:16]}"

    @property
    def numeric(self) -> DataFrame:
        return self.spark.read.schema(ru.NUMERIC_PARTS).parquet(f"{self.path}/numeric")

    @property
    def categories(self) -> DataFrame:
        return self.spark.read.schema(CATEGORY_PARTS).parquet(f"{self.path}/categories")

    @property
    def buckets(self) -> int:
        return completion_info(self.spark, f"{self.path}/buckets")["buckets"]

    def _declare(self) -> None:
        """Tell this session's catalog of the table; its files outlive the session."""
        if self.spark.catalog.tableExists(self.table):
            return
        self.spark.sql(f"CREATE TABLE {self.table} ({', '.join(DAY_COLUMNS)}) USING parquet PARTITIONED BY (day) "
                       f"CLUSTERED BY (sessionid, of_day) INTO {self.buckets} BUCKETS LOCATION '{self.path}/days'")
        if self.spark.conf.get("spark.sql.catalogImplementation") == "hive":
            self.spark.catalog.recoverPartitions(self.table)

    def add_exports(self, numeric: DataFrame, categorical: DataFrame) -> None:
        """Take in the exports that these rows belong to, in the place of what the store has of the same exports.

        Only days on which one of them has rows, or had before, are merged anew. Jobs that
        still read those days should have finished.
        """
        feeds = {"numeric": ru.numeric_parts(numeric), "categories": ru.category_parts(categorical)}
        exports = sorted({r.export_date for raw in (numeric, categorical) for r in raw.select("export_date").distinct().collect()}, key=str)
        new = not is_complete(self.spark, f"{self.path}/buckets")
        taken = F.coalesce("export_date", F.lit("0001-01-01").cast("date")).isin([e or as_date("0001-01-01") for e in exports])
        touched = set() if new else self._days(taken)
        for name, parts in feeds.items():
            replace_exports(parts, f"{self.path}/{name}", exports)
        touched |= self._days(taken)
        if not touched:
            return
        if new:
            size = sum(length for _, length, _ in list_files(self.spark, f"{self.path}/numeric"))
            mark_complete(self.spark, f"{self.path}/buckets", {"buckets": math.ceil(size / len(touched) / self.bucket_bytes)})
        self._declare()
        here = F.col("day").isin(touched)
        # Merged by day and bucket, the rows of a file are in one task already.
        merged = ru.merged_days(self.numeric.where(here), self.categories.where(here), self.buckets)
        mode = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(mode)
        self.spark.conf.set(mode, "dynamic")
        try:
            (merged.withColumn("of_day", F.col("day")).select(*(c.split()[0] for c in DAY_COLUMNS))
             .write.insertInto(self.table, overwrite=True))
        finally:
            self.spark.conf.set(mode, before)

    def _days(self, which) -> set:
        parts = self.numeric.where(which).select("day").unionAll(self.categories.where(which).select("day"))
        return {r.day for r in parts.distinct().collect()}

    def days(self, first=None, last=None) -> DataFrame:
        """The session-days of [first, last], or all, with their means and modes; joins by (sessionid, day) needn't shuffle them."""
        self._declare()
        held = self.spark.table(self.table)
        if first is not None:
            held = held.where(F.col("day").between(F.lit(as_date(first)), F.lit(as_date(last or first))))
        return held.drop("day").withColumnRenamed("of_day", "day")

    def modes(self, first, last=None) -> DataFrame:
        """The un-encoded modes of every session-day of [first, last] in the categorical feed."""
        here = F.col("day").between(F.lit(as_date(first)), F.lit(as_date(last or first)))
        return ru.merged_modes(self.categories.where(here)).select(key_of("sessionid", "day").alias("key"), "*")


def stored_rollups(spark: SparkSession, base_dir: str, numeric: str = "session_numeric", categorical: str = "session_categorical") -> Rollups:
    """The roll-ups of two feeds of a data folder, made on first use."""
    path = job_dir(spark, "rollups", base_dir, [numeric, categorical], {})
    store = Rollups(spark, path)
    if not is_complete(spark, path):
        tables = Tables(spark, base_dir, {"session_numeric": numeric, "session_categorical": categorical})
        store.add_exports(tables.session_numeric, tables.session_categorical)
        mark_complete(spark, path)
    return store
