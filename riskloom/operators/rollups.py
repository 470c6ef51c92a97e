"""Session-day roll-ups in parts that can be merged.

Each export of a feed gives one part per session-day: sums and counts of the
numeric features. Of the categorical feed it gives the rows' values by session-day.
The parts of all exports add up to the roll-up of all rows, so a late export is
merged in without reading the others' rows again.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.functions import ts_on_days, vector_text
from riskloom.operators.risk import RiskLookup
from riskloom.operators.sessions import GROUP, commonest_values, key_of, session_labels, value_counts, with_day
from riskloom.session import ship_package
from riskloom.sources.tables import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, VECTOR_COLUMN, VECTOR_DIM

PART = [*GROUP, "export_date"]
N_NUMERIC = len(NUMERIC_COLUMNS)
NUMERIC_PARTS = "sessionid string, day date, export_date date, n_rows bigint, total array<double>, seen array<bigint>"
DAYS = pa.schema([("sessionid", pa.string()), ("day", pa.date32()), ("n_rows", pa.int64()), *((c, pa.float64()) for c in NUMERIC_COLUMNS),
                  ("vec", pa.list_(pa.float64())), *((c, pa.string()) for c in CATEGORICAL_COLUMNS), ("has_categories", pa.bool_())])
DAYS_SCHEMA = from_arrow_schema(DAYS)
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parsed_vector(packed: Column | str, dim: int) -> Column:
    """The numbers of a packed vector; those missing or no numbers are NULL, and so is a vector with more than ``dim`` parts.

    Arrow parses a batch of vectors at once, in a fraction of the time that a cast of each part takes.
    """
    @F.arrow_udf("array<double>")
    def parse(texts: pa.Array) -> pa.Array:
        vectors = pc.split_pattern(texts, " ")
        parts = pc.if_else(pc.equal(vectors.values, ""), None, vectors.values)
        try:
            numbers = pc.cast(parts, pa.float64())
        except pa.ArrowInvalid:
            numbers = pc.cast(pc.if_else(pc.match_substring_regex(parts, DECIMAL), parts, None), pa.float64())
        numbers = pc.if_else(pc.is_nan(numbers), None, numbers)
        unfit = pc.fill_null(pc.greater(pc.list_value_length(vectors), dim), True)
        return pa.ListArray.from_arrays(vectors.offsets, numbers, mask=unfit)

    return parse(vector_text(packed))


def _numbered(*keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of each distinct combination of keys, and the number of every row's combination."""
    code = np.zeros(len(keys[0]), dtype=np.int64)
    for key in keys:
        held = key.dictionary_encode(null_encoding="encode")
        code = code * len(held.dictionary) + held.indices.to_numpy()
    _, first, of = np.unique(code, return_index=True, return_inverse=True)
    return first, of


def _added_up(values: np.ndarray, of: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Sums of the rows with the same number ``of``; ``order`` sorts them by it."""
    return np.add.reduceat(values[order], np.flatnonzero(np.diff(of[order], prepend=-1)))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of up to ``width`` numbers as rows; what is missing is NaN."""
    size = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    found = np.full((len(lists), width), np.nan)
    found[np.arange(width) < size[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return found


def _lists(values: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel(), mask=None if missing is None else missing.ravel()))


def numeric_parts(numeric: DataFrame) -> DataFrame:
    """(sessionid, day, export_date, n_rows, total, seen): sums and non-missing counts of all features and vector positions.

    Rows are added up where they are read, a batch at a time, so no raw row is shuffled. A
    session-day whose rows lie in several batches has several parts of the same export.
    """
    ship_package(numeric.sparkSession)
    rows = with_day(numeric).select(*PART, *NUMERIC_COLUMNS, parsed_vector(VECTOR_COLUMN, VECTOR_DIM).alias("vec"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            first, of = _numbered(*(batch[c] for c in PART))
            order = np.argsort(of, kind="stable")
            values = np.column_stack([*(batch[c].to_numpy(zero_copy_only=False) for c in NUMERIC_COLUMNS), _matrix(batch["vec"], VECTOR_DIM)])
            seen = ~np.isnan(values)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(pa.array(first)) for c in PART), pa.array(np.bincount(of)),
                 _lists(_added_up(np.where(seen, values, 0.0), of, order)), _lists(_added_up(seen.astype(np.int64), of, order))],
                [*PART, "n_rows", "total", "seen"])

    return rows.mapInArrow(add, NUMERIC_PARTS)


def category_parts(categorical: DataFrame) -> DataFrame:
    """(sessionid, day, export_date, cat_feat1 ...) of every row; NULL counts as ''.

    Counting would split each row into one for every column and value, few of which recur in a session-day.
    """
    return with_day(categorical).select(*PART, *[F.coalesce(c, F.lit("")).alias(c) for c in CATEGORICAL_COLUMNS])


def merged_modes(parts: DataFrame) -> DataFrame:
    """(sessionid, day, cat_feat1 ...): each column's most frequent value over all parts.

    Whole rows are shuffled once by session-day; their values are then split and counted where they are.
    A given number of partitions stays as it is: put together by the size of whole rows, they would
    outgrow a task's memory once split.
    """
    partitions = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = value_counts(parts.repartition(partitions, *GROUP), GROUP)
    return commonest_values(counts).drop("key")


def _commonest(rows: pa.Table, of: np.ndarray, n: int) -> list[pa.Array]:
    """For each categorical column the most frequent value of the rows numbered 0 to n - 1, ties to the smallest; NULL without rows."""
    held = pa.chunked_array([chunk for c in CATEGORICAL_COLUMNS for chunk in rows[c].chunks], pa.string()).combine_chunks().dictionary_encode()
    by_value = pc.sort_indices(held.dictionary).to_numpy()
    rank = np.empty_like(by_value)
    rank[by_value] = np.arange(len(by_value), dtype=by_value.dtype)
    places = (np.arange(len(CATEGORICAL_COLUMNS))[:, None] * n + of).ravel()
    found, count = np.unique(places * len(rank) + rank[held.indices.to_numpy()].astype(np.int64), return_counts=True)
    place, value = np.divmod(found, max(1, len(rank)))
    order = np.lexsort((value, -count, place))
    place, first = np.unique(place[order], return_index=True)
    best, missing = np.zeros(len(CATEGORICAL_COLUMNS) * n, dtype=np.int64), np.ones(len(CATEGORICAL_COLUMNS) * n, dtype=bool)
    best[place], missing[place] = by_value[value[order][first]], False
    values = held.dictionary.take(pa.array(best, mask=missing))
    return [values.slice(i * n, n) for i in range(len(CATEGORICAL_COLUMNS))]


def _merged(numeric: pa.Table, categories: pa.Table) -> pa.Table:
    """The session-days of one day's parts: sums are added up in the order of their exports."""
    if not numeric.num_rows:
        return DAYS.empty_table()
    parts = numeric.combine_chunks().to_batches()[0]
    first, of = _numbered(parts["sessionid"])
    order = np.lexsort((pc.fill_null(parts["export_date"].cast(pa.int32()), -(1 << 31)).to_numpy(), of))
    n_rows, total, seen = (_added_up(v, of, order) for v in (
        parts["n_rows"].to_numpy(), *(parts[c].flatten().to_numpy().reshape(len(of), -1) for c in ("total", "seen"))))
    missing = seen == 0
    means = total / np.maximum(seen, 1)
    sessions = parts["sessionid"].take(pa.array(first))
    at = pc.index_in(categories["sessionid"], value_set=sessions)
    modes = _commonest(categories.filter(pc.is_valid(at)), at.drop_null().to_numpy(), len(sessions))
    return pa.Table.from_arrays(
        [sessions, parts["day"].take(pa.array(first)), pa.array(n_rows), *(pa.array(means[:, i], mask=missing[:, i]) for i in range(N_NUMERIC)),
         _lists(means[:, N_NUMERIC:], missing[:, N_NUMERIC:]), *modes, pc.is_valid(modes[0])], DAYS.names)


def merged_days(numeric: DataFrame, categories: DataFrame, buckets: int = 4) -> DataFrame:
    """One row per session-day of the numeric parts: means, and un-encoded modes where ``has_categories``.

    Both feeds are shuffled once. The session-days of a day are dealt out to ``buckets``
    groups by the hash that a table bucketed by (sessionid, day) uses, and each group is
    merged whole, so a task holds one group at a time.
    """
    ship_package(numeric.sparkSession)
    group = ["day", F.pmod(F.hash(*GROUP), F.lit(buckets))]
    return numeric.groupBy(*group).cogroup(categories.groupBy(*group)).applyInArrow(lambda parts, rows: _merged(parts, rows), DAYS_SCHEMA)


def encoded_days(days: DataFrame, lookup: RiskLookup, keep: tuple[str, ...] = ()) -> DataFrame:
    """Scoring rows: the risk table's variables of session-days encoded, or missing where a day has no categories.

    ``keep`` names further columns of ``days`` to pass on.
    """
    return days.select(key_of("sessionid", "day").alias("key"), *GROUP, *NUMERIC_COLUMNS, "vec",
                       *[F.when(F.col("has_categories"), lookup.rate(v, F.col(v))).alias(v) for v in lookup.variables], *keep)


def labelled_days(days: DataFrame, labels: DataFrame, lookup: RiskLookup, first, last) -> DataFrame:
    """Training rows of [first, last]: labelled session-days that have categories, these encoded.

    Where ``days`` are bucketed by (sessionid, day), the join shuffles the labels only.
    """
    tags = session_labels(labels.where(ts_on_days("date", first, last))).select(*GROUP, "tag")
    rows = days.where("has_categories").join(tags, GROUP)
    return rows.select(
        key_of("sessionid", "day").alias("key"), *GROUP, "tag", *NUMERIC_COLUMNS, "vec",
        *[lookup.rate(v, F.col(v)).alias(v) for v in lookup.variables])
