"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> _dt.date:
    """Parse ``YYYY-MM-DD`` strings (or pass dates through)."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def day_of(ts: Column | str) -> Column:
    """Calendar day of a timestamp without zone conversion."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def key_of(sessionid: Column | str, day: Column | str) -> Column:
    """Session-day key ``sessionid-YYYY-MM-DD``; NULL when either part is NULL."""
    sid = F.col(sessionid) if isinstance(sessionid, str) else sessionid
    d = F.col(day) if isinstance(day, str) else day
    return F.concat(sid, F.lit("-"), F.date_format(d, "yyyy-MM-dd"))


def _ntz(moment: _dt.datetime) -> Column:
    """A zone-free timestamp literal (built from text, so no time zone is applied)."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def ts_on_days(ts: str, first, last) -> Column:
    """``ts`` falls on a calendar day in [first, last].

    Written as a half-open range on the raw timestamp so Parquet can push it
    down to row-group statistics, unlike a predicate on ``to_date(ts)``.
    """
    lo = _dt.datetime.combine(as_date(first), _dt.time())
    hi = _dt.datetime.combine(as_date(last) + _dt.timedelta(days=1), _dt.time())
    return (F.col(ts) >= _ntz(lo)) & (F.col(ts) < _ntz(hi))


def ts_on_or_after(ts: str, first) -> Column:
    return F.col(ts) >= _ntz(_dt.datetime.combine(as_date(first), _dt.time()))


def nan_to_null(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def vector_text(c: Column | str) -> Column:
    """A packed vector in which every part with a character that no decimal number has is 'nan'.

    A cast would take '1d' or '0x1p3' for numbers.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike("[^ 0-9eE+.-]"), F.regexp_replace(col, r"(?<![^ ])[0-9eE+.-]*+[^ 0-9eE+.-][^ ]*+", "nan")).otherwise(col)


def vector_tokens(c: Column | str) -> Column:
    """Parts of a packed vector (see :func:`vector_text`) split on single spaces; none for NULL or ''."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull() | (col == ""), F.array().cast("array<string>")).otherwise(F.split(vector_text(col), " ", -1))


def parse_token(tok: Column) -> Column:
    """A token as a double; non-numbers and 'nan' become NULL."""
    return nan_to_null(tok.try_cast("double"))


def vector_from_tokens(tokens: Column, dim: int) -> Column:
    """``dim`` doubles from tokens: missing or bad tokens NULL; NULL if too many."""
    elems = [parse_token(F.get(tokens, i)) for i in range(dim)]
    return F.when(F.size(tokens) > dim, F.lit(None).cast("array<double>")).otherwise(F.array(*elems))


def with_vector(df, source: str, out: str, dim: int):
    """Add ``out`` = the parsed vector of column ``source``, splitting each string once.

    The split is a projection of its own: inlined into ``dim`` element
    lookups it would be recomputed for every element, since the optimizer
    does not collapse a non-trivial expression into many uses.
    """
    return (df.withColumn("_tok", vector_tokens(source))
              .withColumn(out, vector_from_tokens(F.col("_tok"), dim)).drop("_tok"))


def hash_fraction(seed, key: Column) -> Column:
    """A repeatable number in [0, 1) from a seed and a key.

    The first eight hex digits of ``md5('<seed>:<key>')`` divided by 2^32: the
    same in every engine, independent of partitioning and row order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def euclidean(point: Column, center: list[float]) -> Column:
    """Euclidean distance from an array column to a fixed centre."""
    diffs = [F.get(point, i) - F.lit(float(c)) for i, c in enumerate(center)]
    terms = [d * d for d in diffs]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return F.sqrt(total)


def nearest_center(point: Column, centers: list[list[float]], ids: list[int] | None = None) -> Column:
    """Struct(distance, cluster) of the nearest centre, ties to the smaller id."""
    ids = list(range(len(centers))) if ids is None else ids
    cands = [F.struct(euclidean(point, c).alias("distance"), F.lit(int(i)).alias("cluster"))
             for i, c in zip(ids, centers)]
    return cands[0] if len(cands) == 1 else F.least(*cands)


def row_digest(df) -> Column:
    """SHA-256 of a row's values; NULLs are alike, NaNs too, and -0.0 is 0.0."""
    texts = [(F.col(name) + 0.0 if kind == "double" else F.col(name)).cast("string").alias(name) for name, kind in df.dtypes]
    return F.unhex(F.sha2(F.to_json(F.struct(*texts)), 256))
