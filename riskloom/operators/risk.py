"""Value statistics, value selection and the categorical risk table.

The risk table maps each retained value of a categorical variable to its
observed fraud rate; everything else falls back to the prior ``alpha``. No
step orders all values of a variable inside one task: running shares come
from a range-partitioned sort, and the top-n selections use rank limits that
Spark applies per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATS_SCHEMA = T.StructType([
    T.StructField("variable", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("is_unseen", T.BooleanType()), T.StructField("counts", T.LongType()),
    T.StructField("good_counts", T.LongType()), T.StructField("bad_counts", T.LongType()),
    T.StructField("frac", T.DoubleType()), T.StructField("cumsum_frac", T.DoubleType()),
    T.StructField("fraud_rate", T.DoubleType()),
])

RISK_SCHEMA = T.StructType([
    T.StructField("variable", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("is_unseen", T.BooleanType()), T.StructField("f", T.LongType()),
    T.StructField("r", T.DoubleType()),
])



def _by_count() -> list:
    """Value order: counts descending, then value ascending (binary)."""
    return [F.col("counts").desc(), F.col("value").asc()]


def require_columns(df: DataFrame, columns: list[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing column(s): {', '.join(missing)}")


def value_stats(labelled: DataFrame, variables: list[str], alpha: float | None,
                label: str = "tag") -> DataFrame:
    """Per variable and value: counts by label, share, running share and fraud rate.

    NULL counts as ''. The running share is summed from integer counts in
    (counts desc, value asc) order and divided once. Each variable also gets
    one fallback row (value NULL, ``is_unseen`` true) carrying ``alpha``.
    """
    require_columns(labelled, [label, *variables])
    spark = labelled.sparkSession
    pairs = F.array(*[F.struct(F.lit(v).alias("variable"), F.coalesce(F.col(v), F.lit("")).alias("value"))
                      for v in variables])
    long = labelled.select(F.col(label).alias("_tag"), F.inline(pairs))
    counts = long.groupBy("variable", "value").agg(
        F.count(F.lit(1)).alias("counts"), F.count_if(F.col("_tag") == 0).alias("good_counts"),
        F.count_if(F.col("_tag") == 1).alias("bad_counts"))
    from riskloom.operators.clusters import with_global_index

    # Running share without a window over a whole variable: one range-partitioned
    # sort gives each value the number of rows before it in the order of all variables.
    ranked = with_global_index(counts, [F.col("variable"), F.col("counts").desc(), F.col("value")], weight="counts")
    totals = ranked.groupBy("variable").agg(F.min("_idx").alias("_first"), F.sum("counts").alias("_total"))
    joined = ranked.join(F.broadcast(totals), "variable")
    running = F.col("_idx") - F.col("_first") + F.col("counts")
    total = F.col("_total")
    labelled_rows = F.col("good_counts") + F.col("bad_counts")
    stats = joined.select(
        "variable", "value", F.lit(False).alias("is_unseen"), "counts", "good_counts", "bad_counts",
        (F.col("counts") / total).alias("frac"), (running / total).alias("cumsum_frac"),
        F.when(labelled_rows > 0, F.col("bad_counts") / labelled_rows).otherwise(F.lit(0.0)).alias("fraud_rate"))
    fallback = spark.createDataFrame(
        [(v, None, True, 0, 0, 0, 0.0, 1.0, alpha) for v in variables], STATS_SCHEMA)
    return stats.unionByName(fallback)


def screen_flat_variables(stats: DataFrame, threshold_pct: float = 2.0) -> DataFrame:
    """Keep a variable only when its commonest value covers at least ``threshold_pct`` of rows."""
    real = stats.where(~F.col("is_unseen"))
    return real.groupBy("variable").agg(F.max("frac").alias("max_frac")).select(
        "variable", "max_frac", (F.col("max_frac") * 100 >= threshold_pct).alias("kept"))


def _kept_values(stats: DataFrame, screen: DataFrame) -> DataFrame:
    kept = screen.where("kept").select("variable")
    return stats.where(~F.col("is_unseen")).join(kept, "variable", "left_semi")


def top_frequent_values(stats: DataFrame, screen: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` commonest values of each kept variable (ties by value)."""
    w = Window.partitionBy("variable").orderBy(*_by_count())
    ranked = _kept_values(stats, screen).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("variable", "value", F.col("rank").cast("int"))


def top_risky_values(stats: DataFrame, screen: DataFrame, n: int = 20, min_count: int = 5) -> DataFrame:
    """The ``n`` values of highest fraud rate; values seen ``min_count`` times or fewer score 0."""
    score = F.when(F.col("counts") > min_count, F.col("fraud_rate")).otherwise(F.lit(0.0))
    w = Window.partitionBy("variable").orderBy(score.desc(), *_by_count())
    ranked = _kept_values(stats, screen).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("variable", "value", F.col("rank").cast("int"))


def coverage_values(stats: DataFrame, screen: DataFrame, coverage: float = 0.8, limit: int = 50) -> DataFrame:
    """Commonest values up to the one whose running share reaches ``coverage``, at most ``limit``.

    Only the first ``limit`` values can qualify, so the rank limit is applied
    first (Spark keeps the top ranks per partition before shuffling); the
    previous value's running share is then read within those few rows.
    """
    base = _kept_values(stats, screen)
    if not 0.0 < coverage < 1.0:
        return base.select("variable", "value", F.lit(1).alias("rank")).limit(0)
    w = Window.partitionBy("variable").orderBy(*_by_count())
    top = base.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    prev = F.lag("cumsum_frac", 1, 0.0).over(Window.partitionBy("variable").orderBy("rank"))
    ranked = top.select("variable", "value", "rank", prev.alias("_prev"))
    return ranked.where(F.col("_prev") < coverage).select("variable", "value", F.col("rank").cast("int"))


def representative_values(frequent: DataFrame, risky: DataFrame, covering: DataFrame,
                          screen: DataFrame) -> DataFrame:
    """Union of the three selections with flags, plus one fallback row per kept variable."""
    tagged = (frequent.select("variable", "value", F.lit(1).alias("_f"), F.lit(0).alias("_r"), F.lit(0).alias("_c"))
              .unionByName(risky.select("variable", "value", F.lit(0).alias("_f"), F.lit(1).alias("_r"),
                                        F.lit(0).alias("_c")))
              .unionByName(covering.select("variable", "value", F.lit(0).alias("_f"), F.lit(0).alias("_r"),
                                           F.lit(1).alias("_c"))))
    values = tagged.groupBy("variable", "value").agg(
        F.lit(False).alias("is_unseen"), (F.max("_f") == 1).alias("by_frequency"),
        (F.max("_r") == 1).alias("by_rate"), (F.max("_c") == 1).alias("by_coverage"))
    fallback = screen.where("kept").select(
        "variable", F.lit(None).cast("string").alias("value"), F.lit(True).alias("is_unseen"),
        F.lit(False).alias("by_frequency"), F.lit(False).alias("by_rate"), F.lit(False).alias("by_coverage"))
    return values.unionByName(fallback)


def risk_table(representative: DataFrame, stats: DataFrame) -> DataFrame:
    """Retained values with their count ``f`` and fraud rate ``r``; fallback rows carry alpha."""
    s = stats.select("variable", "value", "is_unseen", F.col("counts").alias("f"), F.col("fraud_rate").alias("r"))
    rep = representative.select("variable", "value", "is_unseen")
    cond = ((rep["variable"] == s["variable"]) & rep["value"].eqNullSafe(s["value"])
            & (rep["is_unseen"] == s["is_unseen"]))
    return rep.join(s, cond, "inner").select(rep["variable"], rep["value"], rep["is_unseen"], "f", "r")


def nest_risk_table(table: DataFrame) -> DataFrame:
    """One record per variable: sorted retained values, value -> {f, r}, and the fallback rate.

    Each variable holds at most a few dozen retained values by construction,
    so collecting them per variable is bounded.
    """
    real = ~F.col("is_unseen")
    return table.groupBy("variable").agg(
        F.array_sort(F.collect_list(F.when(real, F.col("value")))).alias("retained"),
        F.map_from_entries(F.collect_list(F.when(real, F.struct(
            F.col("value"), F.struct(F.col("f").cast("bigint").alias("f"), F.col("r").cast("double").alias("r"))))))
        .alias("entries"),
        F.max(F.when(F.col("is_unseen"), F.col("r"))).alias("fallback_r"))


def unnest_risk_table(nested: DataFrame) -> DataFrame:
    """The long risk table back from nested records."""
    entries = nested.select("variable", F.explode("entries").alias("value", "fr")).select(
        "variable", "value", F.lit(False).alias("is_unseen"), F.col("fr.f").alias("f"), F.col("fr.r").alias("r"))
    fallback = nested.select("variable", F.lit(None).cast("string").alias("value"), F.lit(True).alias("is_unseen"),
                             F.lit(0).cast("bigint").alias("f"), F.col("fallback_r").alias("r"))
    return entries.unionByName(fallback)


class RiskLookup:
    """The risk table held as per-variable literal maps for projection-only encoding.

    The table is bounded (a few dozen values per variable), so it is read
    once and inlined into the plan; encoding then needs no join or shuffle.
    """

    def __init__(self, rows):
        self.variables: list[str] = []
        self.rates: dict[str, dict[str, float]] = {}
        self.fallback: dict[str, float | None] = {}
        for r in rows:
            v = r["variable"]
            if v not in self.rates:
                self.rates[v] = {}
                self.fallback[v] = None
            if r["is_unseen"]:
                self.fallback[v] = r["r"]
            else:
                self.rates[v][r["value"]] = r["r"]
        self.variables = sorted(self.rates, key=lambda name: (len(name), name))

    @classmethod
    def from_table(cls, table: DataFrame) -> "RiskLookup":
        return cls(table.collect())

    def _map(self, variable: str) -> F.Column:
        items = sorted(self.rates[variable].items())
        if not items:
            return F.create_map().cast("map<string,double>")
        return F.create_map(*[x for k, r in items for x in (F.lit(k), F.lit(float(r)))])

    def rate(self, variable: str, value: F.Column) -> F.Column:
        """The value's rate, or the variable's fallback when not retained."""
        fb = self.fallback[variable]
        return F.coalesce(F.try_element_at(self._map(variable), value),
                          F.lit(None if fb is None else float(fb)).cast("double"))

    def is_retained(self, variable: str, value: F.Column) -> F.Column:
        return F.try_element_at(self._map(variable), value).isNotNull()


def risk_table_drift(table: DataFrame, stats: DataFrame, modes: DataFrame) -> DataFrame:
    """How far the values of ``modes`` have moved from the ``stats`` that the table was learned from.

    Each retained value is a group, and all others together are one. ``drift``
    is half the sum of the groups' absolute differences in share, between 0
    (alike) and 1 (nothing in common); NULL without any modes. NULL counts as ''.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("variable"), F.coalesce(F.col(c), F.lit("")).alias("value"))
                      for c in modes.columns if c.startswith("cat_feat")])
    seen = modes.select(F.inline(pairs)).groupBy("variable", "value").agg(F.count(F.lit(1)).alias("keys"))
    none = F.lit(0).cast("bigint")
    values = (stats.where(~F.col("is_unseen")).select("variable", "value", F.col("counts").alias("sample"), none.alias("keys"))
              .unionByName(seen.withColumn("sample", none)).join(table.select("variable").distinct(), "variable", "left_semi"))
    retained = table.where(~F.col("is_unseen")).select("variable", "value", F.lit(True).alias("retained"))
    counts = values.join(retained, ["variable", "value"], "left").groupBy(
        "variable", F.when(F.col("retained"), F.col("value")).alias("group")).agg(
        F.sum("sample").alias("sample"), F.sum("keys").alias("keys"))
    total = lambda c: F.sum(c).over(Window.partitionBy("variable"))
    moved = F.abs(F.try_divide("keys", total("keys")) - F.try_divide("sample", total("sample")))
    return counts.withColumn("moved", moved).groupBy("variable").agg(
        F.sum("sample").alias("sample_rows"), F.sum("keys").alias("keys"), (F.sum("moved") / 2).alias("drift"))


def encode_categories(modes: DataFrame, lookup: RiskLookup, keep: list[str] | None = None) -> DataFrame:
    """Replace each risk-table variable's mode by its rate; other values get the prior."""
    keep = ["key"] if keep is None else keep
    return modes.select(*keep, *[lookup.rate(v, F.col(v)).alias(v) for v in lookup.variables])
