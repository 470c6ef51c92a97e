"""Structured Streaming over the numeric feed.

Both streams read new Parquet export files as they arrive and write through
``foreachBatch`` into tables partitioned by (day, batch_id) with dynamic
partition overwrite. A micro-batch that is replayed after a failure rewrites
exactly its own partitions, so together with the checkpointed source offsets
every row lands once, however often the job is stopped and restarted.

Per-session-day means are kept as partial sums and counts per micro-batch
rather than in the streaming state store: a late row, however late, simply
adds a partial for its own day, no watermark ever drops it, and the final
means are one partial-aggregate over the partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import day_of, key_of, nan_to_null, with_vector
from riskloom.sources import feeds
from riskloom.sources.tables import NUMERIC_COLUMNS, SCHEMAS, VECTOR_COLUMN, VECTOR_DIM


def numeric_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["session_numeric"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def _write_partitioned(df: DataFrame, path: str, batch_id: int, by: list[str]) -> None:
    (df.withColumn("batch_id", F.lit(int(batch_id))).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(*by, "batch_id").parquet(path))


def start_ingest(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Validate arriving rows into ``out_dir``/clean and ``out_dir``/quarantine."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        good, bad = feeds.split_numeric(batch)
        _write_partitioned(good, f"{out_dir}/clean", batch_id, ["day"])
        _write_partitioned(bad, f"{out_dir}/quarantine", batch_id, ["export_date"])

    w = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def partial_sums(rows: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Per session-day of one micro-batch: row count, and sums and counts of every mean."""
    valid = rows.where(F.col("sessionid").isNotNull() & F.col("date").isNotNull())
    r = with_vector(valid, VECTOR_COLUMN, "_v", dim).select(
        "sessionid", day_of("date").alias("day"), *[nan_to_null(c).alias(c) for c in NUMERIC_COLUMNS], "_v")
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.sum(c).alias(f"s_{c}") for c in NUMERIC_COLUMNS] + [F.count(c).alias(f"c_{c}") for c in NUMERIC_COLUMNS]
    aggs += [F.array(*[F.sum(F.get("_v", i)) for i in range(dim)]).alias("s_vec"),
             F.array(*[F.count(F.get("_v", i)) for i in range(dim)]).alias("c_vec")]
    return r.groupBy("sessionid", "day").agg(*aggs)


def start_means(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Maintain per-session-day partial sums in ``out_dir``/partials."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_partitioned(partial_sums(batch), f"{out_dir}/partials", batch_id, ["day"])

    w = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def means_from_partials(partials: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Final per-session-day means from all partials written so far."""
    aggs = [F.sum("n_rows").alias("n_rows")]
    aggs += [F.sum(f"s_{c}").alias(f"s_{c}") for c in NUMERIC_COLUMNS]
    aggs += [F.sum(f"c_{c}").alias(f"c_{c}") for c in NUMERIC_COLUMNS]
    aggs += [F.sum(F.get("s_vec", i)).alias(f"sv{i}") for i in range(dim)]
    aggs += [F.sum(F.get("c_vec", i)).alias(f"cv{i}") for i in range(dim)]
    t = partials.groupBy("sessionid", "day").agg(*aggs)

    def mean(s, c):
        return F.when(F.col(c) > 0, F.col(s) / F.col(c))

    return t.select(key_of("sessionid", "day").alias("key"), "sessionid", "day", F.col("n_rows").cast("bigint"),
                    *[mean(f"s_{c}", f"c_{c}").alias(c) for c in NUMERIC_COLUMNS],
                    F.array(*[mean(f"sv{i}", f"cv{i}") for i in range(dim)]).alias("vec"))


def read_partials(spark: SparkSession, out_dir: str, dim: int = VECTOR_DIM) -> DataFrame:
    schema = ("sessionid string, n_rows bigint, "
              + ", ".join(f"s_{c} double" for c in NUMERIC_COLUMNS) + ", "
              + ", ".join(f"c_{c} bigint" for c in NUMERIC_COLUMNS)
              + ", s_vec array<double>, c_vec array<bigint>, day date, batch_id int")
    return spark.read.schema(schema).parquet(f"{out_dir}/partials")
