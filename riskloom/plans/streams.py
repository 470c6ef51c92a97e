"""Streaming jobs of (spark, base_dir): the numeric feed read as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskloom.session import scratch_path
from riskloom.sources import feeds as fd
from riskloom.sources.tables import NUMERIC_COLUMNS, table_path
from riskloom.streaming import feeds as st


def _clean_schema() -> T.StructType:
    return T.StructType([
        T.StructField("sessionid", T.StringType()), T.StructField("date", T.TimestampNTZType()),
        T.StructField("key", T.StringType()), T.StructField("export_date", T.DateType()),
        *[T.StructField(c, T.DoubleType()) for c in NUMERIC_COLUMNS],
        T.StructField("vec", T.ArrayType(T.DoubleType())), T.StructField("day", T.DateType()),
        T.StructField("batch_id", T.IntegerType())])


def _table_source(base_dir: str, name: str) -> str:
    """A stream's path to a table, be it stored as one file or as a folder of files.

    A stream takes a plain path for a folder; a pattern, here of one name, may match a file too.
    """
    folder, _, file = table_path(base_dir, name).rpartition("/")
    return f"{folder}/{{{file}}}"


def run_ingest(spark: SparkSession, source_dir: str, out_dir: str, file_glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file that has arrived, then return the clean table."""
    q = st.start_ingest(st.numeric_stream(spark, source_dir, file_glob, max_files_per_trigger),
                        out_dir, f"{out_dir}/_checkpoint")
    q.awaitTermination()
    return spark.read.schema(_clean_schema()).parquet(f"{out_dir}/clean").select(*fd.NUMERIC_CLEAN)


def run_means(spark: SparkSession, source_dir: str, out_dir: str, file_glob: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Fold every arrived file into the partial sums, then return the per-session-day means."""
    q = st.start_means(st.numeric_stream(spark, source_dir, file_glob, max_files_per_trigger),
                       out_dir, f"{out_dir}/_checkpoint")
    q.awaitTermination()
    return st.means_from_partials(st.read_partials(spark, out_dir))


def stream_feed_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The numeric feed ingested as a stream into the clean table and quarantine."""
    return run_ingest(spark, _table_source(base_dir, "session_numeric"), scratch_path(spark, "stream_ingest"))


def stream_session_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-session-day numeric means maintained from the numeric feed read as a stream."""
    return run_means(spark, _table_source(base_dir, "session_numeric"), scratch_path(spark, "stream_means"))
