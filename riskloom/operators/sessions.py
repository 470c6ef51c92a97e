"""Session-day roll-ups of the raw feeds.

A session-day (``sessionid`` plus the calendar day of ``date``) is the unit
of analysis; a session that crosses midnight yields one session-day per day.
All roll-ups group on ``(sessionid, day)`` so that later joins between them
reuse the same hash partitioning instead of shuffling again; the string
``key`` is derived after aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import (
    day_of, key_of, nan_to_null, row_digest, ts_on_days, vector_from_tokens, vector_tokens, with_vector,
)
from riskloom.sources.tables import (
    CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, SENTINEL_SESSION, VECTOR_COLUMN, VECTOR_DIM,
)

GROUP = ["sessionid", "day"]


def with_day(df: DataFrame) -> DataFrame:
    """Drop rows without session id or time and add ``day``."""
    return (df.where(F.col("sessionid").isNotNull() & F.col("date").isNotNull())
              .withColumn("day", day_of("date")))


def session_keys(numeric: DataFrame) -> DataFrame:
    """One row per session-day with its row count and first and last time."""
    agg = (with_day(numeric).groupBy(*GROUP)
           .agg(F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_ts"),
                F.max("date").alias("last_ts")))
    return agg.select(key_of("sessionid", "day").alias("key"), "sessionid", "day",
                      "n_rows", "first_ts", "last_ts")


def run_date_rows(numeric: DataFrame, run_date) -> DataFrame:
    """Raw rows whose event day is ``run_date``, whatever export carried them."""
    return (numeric.where(ts_on_days("date", run_date, run_date))
            .withColumn("key", key_of("sessionid", day_of("date"))))


def expand_vector(numeric: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Parse the packed vector of each row into ``dim`` doubles."""
    tok = numeric.select("sessionid", "date", vector_tokens(VECTOR_COLUMN).alias("_tok"))
    return tok.select("sessionid", "date", F.size("_tok").cast("int").alias("n_tokens"),
                      vector_from_tokens(F.col("_tok"), dim).alias("vec"))


def numeric_means(numeric: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Mean of every numeric feature and vector position per session-day.

    NaN is treated as missing; rows whose vector has too many tokens add
    nothing to the vector means. Aggregates are partial (map-side) sums and
    counts, so a hot session id does not concentrate rows in one task.
    """
    rows = with_vector(with_day(numeric), VECTOR_COLUMN, "_v", dim).select(
        *GROUP, *[nan_to_null(c).alias(c) for c in NUMERIC_COLUMNS], "_v")
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.avg(c).alias(c) for c in NUMERIC_COLUMNS]
    aggs += [F.avg(F.get("_v", i)).alias(f"_m{i}") for i in range(dim)]
    out = rows.groupBy(*GROUP).agg(*aggs)
    return out.select(key_of("sessionid", "day").alias("key"), *GROUP, "n_rows", *NUMERIC_COLUMNS,
                      F.array(*[F.col(f"_m{i}") for i in range(dim)]).alias("vec"))


def category_modes(categorical: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Most frequent value of each categorical column per session-day.

    NULL counts as ''. Ties go to the smallest value in binary order. Written
    as two aggregations: value counts per (session-day, column, value), then
    the best value per (session-day, column) by ``min(struct(-count, value))``.
    Both are partial aggregates, so even a session-day holding a large share
    of all rows (the sentinel session) never materialises a per-key value map
    in one task, unlike a one-step ``mode``.
    """
    if not columns:
        keys = with_day(categorical).select(*GROUP).distinct()
        return keys.select(key_of("sessionid", "day").alias("key"), *GROUP)
    return commonest_values(value_counts(with_day(categorical), GROUP, columns), columns)


def value_counts(categorical: DataFrame, by: list[str], columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """(``by``, v, value, n): how often each value of the ``v``-th column occurs. NULL counts as ''."""
    pairs = F.array(*[F.struct(F.lit(i).alias("v"), F.coalesce(F.col(c), F.lit("")).alias("value"))
                      for i, c in enumerate(columns)])
    return categorical.select(*by, F.inline(pairs)).groupBy(*by, "v", "value").agg(F.count(F.lit(1)).alias("n"))


def commonest_values(counts: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Per session-day the value of highest count in each column, ties to the smallest, from one row per value."""
    ranked = counts.select(*GROUP, "v", F.struct((-F.col("n")).alias("neg_n"), "value").alias("s"))
    best = ranked.groupBy(*GROUP).agg(
        *[F.min(F.when(F.col("v") == i, F.col("s"))).getField("value").alias(c)
          for i, c in enumerate(columns)])
    return best.select(key_of("sessionid", "day").alias("key"), *GROUP, *columns)


def day_profile(means: DataFrame, modes: DataFrame) -> DataFrame:
    """Numeric means beside the un-encoded categorical modes of the same session-day."""
    cats = [c for c in modes.columns if c.startswith("cat_feat")]
    return means.join(modes.select(*GROUP, *cats), on=GROUP, how="left").select(
        *means.columns, *cats)


def session_labels(tags: DataFrame) -> DataFrame:
    """One label per session-day: risky (1) when any row says risky."""
    rows = with_day(tags.where(F.col("tag").isNotNull()))
    agg = rows.groupBy(*GROUP).agg(F.max("tag").cast("int").alias("tag"),
                                   F.count(F.lit(1)).alias("n_rows"))
    return agg.select(key_of("sessionid", "day").alias("key"), *GROUP, "tag", "n_rows")


def tag_conflicts(tags: DataFrame) -> DataFrame:
    """Session-days with at least one risky and one non-risky label row."""
    rows = with_day(tags.where(F.col("tag").isNotNull()))
    agg = rows.groupBy(*GROUP).agg(F.count_if(F.col("tag") == 1).alias("n_tag1"),
                                   F.count_if(F.col("tag") == 0).alias("n_tag0"))
    return (agg.where((F.col("n_tag1") > 0) & (F.col("n_tag0") > 0))
               .select(key_of("sessionid", "day").alias("key"), *GROUP, "n_tag1", "n_tag0"))


def late_row_counts(numeric: DataFrame) -> DataFrame:
    """Row counts by export day and by days between event and export."""
    rows = numeric.where(F.col("date").isNotNull()).select(
        "export_date", F.datediff("export_date", day_of("date")).cast("int").alias("lag_days"))
    return rows.groupBy("export_date", "lag_days").agg(F.count(F.lit(1)).alias("rows"))


def bad_vector(c: str = VECTOR_COLUMN, dim: int = VECTOR_DIM):
    """The packed vector is missing, empty, or not exactly ``dim`` real numbers."""
    tok = vector_tokens(c)
    bad_tok = F.exists(tok, lambda t: F.isnull(t.try_cast("double")) | F.isnan(t.try_cast("double")))
    return F.col(c).isNull() | (F.col(c) == "") | (F.size(tok) != dim) | bad_tok


def feed_quality(df: DataFrame, feed: str) -> DataFrame:
    """Per export day: rows, missing ids or times, sentinel, repeats, late, bad vectors.

    Every row is judged where it is read. Repeats are counted by a digest of the
    row, so the shuffle carries no columns of the feed.
    """
    tests = {"null_sessionid": F.col("sessionid").isNull(), "null_date": F.col("date").isNull(),
             "sentinel": F.col("sessionid") == SENTINEL_SESSION, "late": day_of("date") < F.col("export_date"),
             "bad_vector": bad_vector() if VECTOR_COLUMN in df.columns else F.lit(False)}
    judged = df.select("export_date", row_digest(df).alias("_row"), *[test.alias(name) for name, test in tests.items()])
    distinct_rows = judged.groupBy("export_date", "_row").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(name).alias(name) for name in tests])
    out = distinct_rows.groupBy("export_date").agg(
        F.sum("rows").alias("rows"), F.sum(F.col("rows") - 1).alias("repeats"), *[F.sum(name).alias(name) for name in tests])
    return out.select(F.lit(feed).alias("feed"), "export_date", "rows", "null_sessionid", "null_date", "sentinel", "repeats",
                      "late", "bad_vector")


def daily_population_approx(signups: DataFrame, log_entries: int = 16) -> DataFrame:
    """Rows, and approximate distinct sessions and customers, per sign-up day.

    Distinct counts come from theta sketches, which tasks build and merge, so no
    id is shuffled. A sketch keeps 2 ** ``log_entries`` hashes: it is exact for a
    day with fewer ids and within about 1 % beyond.
    """
    distinct = lambda c: F.theta_sketch_estimate(F.theta_sketch_agg(c, log_entries)).cast("bigint").alias(c)
    return (signups.where(F.col("date").isNotNull()).groupBy(day_of("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), distinct("sessionid"), distinct("customerid"))
            .withColumnsRenamed({"sessionid": "sessions", "customerid": "customers"}))
