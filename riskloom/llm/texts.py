"""Running Python over the texts of a table, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from riskloom.session import scratch_path, ship_package

BATCH_ROWS = 1000
SLICE_ROWS = 50
ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(),
               "double": pa.float64(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()),
               "array<string>": pa.list_(pa.string()), "array<double>": pa.list_(pa.float64())}


def map_batches(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: T.StructType) -> DataFrame:
    """``mapInArrow`` with this package on the workers.

    The session's Arrow batches are lowered to ``BATCH_ROWS`` rows where they
    are larger, so that a run of very long texts fits a worker.
    """
    spark = df.sparkSession
    ship_package(spark)
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(rows)) <= BATCH_ROWS:
        spark.conf.set(rows, str(BATCH_ROWS))
    return df.mapInArrow(work, schema)


def map_texts(df: DataFrame, start: Callable[[], Callable[[list[str]], list[tuple]]], added: dict[str, str],
              keep: tuple[str, ...] = ("doc_id",), text: str = "text", slice_rows: int = SLICE_ROWS) -> DataFrame:
    """The ``keep`` columns and those that a function makes of the texts.

    ``start`` runs once per task and returns the function: a list of up to
    ``slice_rows`` texts to a list of tuples, in the order of ``added`` (name: SQL type). NULL is the
    empty text. Columns that aren't named are never read, so a column of
    ``df`` that shares a name with an added one does no harm.
    """
    types = [ARROW_TYPES[t] for t in added.values()]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = start()
        for batch in batches:
            for at in range(0, batch.num_rows, slice_rows):
                part = batch.slice(at, slice_rows)
                rows = run([t or "" for t in part.column(len(keep)).to_pylist()])
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(keep)], *columns], [*keep, *added])

    fields = [df.schema[c] for c in keep] + T.StructType.fromDDL(
        ", ".join(f"{name} {kind}" for name, kind in added.items())).fields
    return map_batches(df.select(*keep, text), work, T.StructType(fields))


def filter_texts(df: DataFrame, start: Callable[[], Callable[[list[str]], list[bool]]], text: str = "text") -> DataFrame:
    """The rows of ``df``, with all their columns, for whose text a function says True.

    ``start`` is as in :func:`map_texts`; the function gets a batch's texts at once.
    """
    at = df.columns.index(text)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = start()
        for batch in batches:
            yield batch.filter(pa.array(keep([t or "" for t in batch.column(at).to_pylist()]), pa.bool_()))

    return map_batches(df, work, df.schema)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read again.

    For results that several later steps use: they are computed once, and
    a lost executor costs no more than a read.
    """
    path = scratch_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
