"""Model features: the ordered spec, training and scoring rows, split and scaling.

Training and scoring build features through the same functions, so a
session-day gets the same vector in both. The feature vector is an
``array<double>`` in spec order; missing numbers become -1 before scaling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions import hash_fraction, ts_on_days
from riskloom.operators import sessions as ses
from riskloom.operators.risk import RiskLookup, encode_categories
from riskloom.sources.tables import NUMERIC_COLUMNS, VECTOR_COLUMN, VECTOR_DIM

MISSING = -1.0

SPEC_SCHEMA = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("name", T.StringType()),
                            T.StructField("kind", T.StringType())])


def feature_spec(categorical: list[str]) -> list[tuple[int, str, str]]:
    """(position, name, kind): numeric columns, vector positions, then risk-table variables."""
    names = [(c, "numeric") for c in NUMERIC_COLUMNS]
    names += [(f"{VECTOR_COLUMN}_{i}", "numeric") for i in range(VECTOR_DIM)]
    ordered = sorted(categorical, key=lambda v: int(v.replace("cat_feat", "")) if v[8:].isdigit() else v)
    names += [(c, "categorical") for c in ordered]
    return [(i, n, k) for i, (n, k) in enumerate(names)]


def encoded_modes(categorical: DataFrame, lookup: RiskLookup) -> DataFrame:
    """Per session-day risk-encoded categorical modes, keyed by (sessionid, day)."""
    modes = ses.category_modes(categorical, lookup.variables)
    return encode_categories(modes, lookup, keep=["key", "sessionid", "day"])


def training_set(labels: DataFrame, numeric: DataFrame, categorical: DataFrame, lookup: RiskLookup,
                 start, end) -> DataFrame:
    """Labelled session-days in [start, end] present in labels, numeric means and categories.

    All three inputs are grouped by (sessionid, day), so the inner joins reuse
    that partitioning. Feed rows are filtered on the raw timestamp, which
    Parquet pushes down.
    """
    means = ses.numeric_means(numeric.where(ts_on_days("date", start, end)))
    cats = encoded_modes(categorical.where(ts_on_days("date", start, end)), lookup)
    tags = ses.session_labels(labels.where(ts_on_days("date", start, end)))
    out = (tags.select("sessionid", "day", "tag")
           .join(means.drop("key", "n_rows"), ["sessionid", "day"], "inner")
           .join(cats.drop("key"), ["sessionid", "day"], "inner"))
    return out.select(ses.key_of("sessionid", "day").alias("key"), "sessionid", "day", "tag",
                      *NUMERIC_COLUMNS, "vec", *lookup.variables)


def scoring_set(numeric: DataFrame, categorical: DataFrame, lookup: RiskLookup, first, last=None) -> DataFrame:
    """Every numeric session-day in [first, last] with its encoded categories.

    A session-day without categorical rows keeps NULL categories (imputed as
    the missing constant later), not the fallback rate.
    """
    last = first if last is None else last
    means = ses.numeric_means(numeric.where(ts_on_days("date", first, last)))
    cats = encoded_modes(categorical.where(ts_on_days("date", first, last)), lookup)
    out = means.drop("key", "n_rows").join(cats.drop("key"), ["sessionid", "day"], "left")
    return out.select(ses.key_of("sessionid", "day").alias("key"), "sessionid", "day",
                      *NUMERIC_COLUMNS, "vec", *lookup.variables)


def _feature_expr(df: DataFrame, name: str) -> F.Column:
    prefix = f"{VECTOR_COLUMN}_"
    if name in df.columns:
        return F.col(name).cast("double")
    if name.startswith(prefix) and "vec" in df.columns:
        return F.get(F.col("vec"), int(name[len(prefix):])).cast("double")
    raise ValueError(f"feature column {name!r} is missing")


def select_features(df: DataFrame, spec: list[tuple[int, str, str]], keep: list[str] | None = None) -> DataFrame:
    """``key`` plus ``features``: each spec feature as a double, in position order.

    Raises before planning anything when a spec feature is absent.
    """
    keep = ["key"] if keep is None else keep
    exprs = [_feature_expr(df, name) for _, name, _ in sorted(spec)]
    return df.select(*keep, F.array(*exprs).alias("features"))


def impute(features: F.Column | str, fill: float = MISSING) -> F.Column:
    col = F.col(features) if isinstance(features, str) else features
    return F.transform(col, lambda x: F.coalesce(x, F.lit(fill)))


def impute_means(means: DataFrame, fill: float = MISSING) -> DataFrame:
    """Numeric means with every missing value, vector elements included, set to ``fill``."""
    return means.select(*[F.coalesce(F.col(c), F.lit(fill)).alias(c) if c in NUMERIC_COLUMNS else
                          (impute("vec", fill).alias("vec") if c == "vec" else F.col(c)) for c in means.columns])


def split_keys(df: DataFrame, seed: int = 111, test_share: float = 0.25) -> DataFrame:
    """'test' with probability ``test_share`` from a hash of the seed and key alone."""
    return df.withColumn("split", F.when(hash_fraction(seed, F.col("key")) < test_share, F.lit("test"))
                         .otherwise(F.lit("train")))


def minmax_params(train: DataFrame, spec: list[tuple[int, str, str]], features: str = "features") -> DataFrame:
    """(position, name, min, max) of each feature over the imputed training vectors; nothing without any vector."""
    names = F.array(*[F.lit(name) for _, name, _ in sorted(spec)])
    values = train.select(F.posexplode(features)).select("pos", F.coalesce("col", F.lit(MISSING)).alias("value"))
    return values.groupBy(F.col("pos").alias("position")).agg(F.min("value").alias("min"), F.max("value").alias("max")).select(
        "position", F.get(names, F.col("position")).alias("name"), "min", "max")


def scale_expr(features: F.Column | str, mins: list[float], maxs: list[float]) -> F.Column:
    """Min-max scale an imputed vector with fixed bounds, no clipping; a flat feature maps to x - min.

    Written element by element with literal bounds, so it compiles into the
    projection's generated code.
    """
    col = F.col(features) if isinstance(features, str) else features
    out = []
    for i, (lo, hi) in enumerate(zip(mins, maxs)):
        span = (hi - lo) if hi != lo else 1.0
        x = F.coalesce(F.get(col, i), F.lit(MISSING))
        out.append((x - F.lit(float(lo))) / F.lit(float(span)))
    return F.array(*out)
