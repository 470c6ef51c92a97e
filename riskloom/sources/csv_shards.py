"""CSV export shards, from files or stored one physical line per row.

Every line is parsed on its own with JVM-side regular expressions (comma
separated, double-quote quoting with doubled quotes inside), so parsing
stays inside whole-stage code generation and a malformed line can never
swallow the lines after it. Each shard's first line is its header; columns
are matched by lower-cased header name, so shards with reordered or missing
columns line up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import day_of, key_of
from riskloom.session import absolute_path, path_exists
from riskloom.sources.tables import CATEGORICAL_COLUMNS

# One field: a quoted field with doubled quotes inside, or an unquoted field
# without quotes or commas. A line is valid CSV when it is a comma-separated
# sequence of such fields and nothing else.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
VALID_LINE = rf"^{_FIELD}(?:,{_FIELD})*+$"
# Applied to ',' + line, so every field match starts with a comma and is
# never empty (an empty first field would otherwise be skipped).
FIELD_PATTERN = rf',("(?:[^"]++|"")*+"|[^",]*+)'

LINE_CLASSES = ["header", "blank", "repeated_header", "bad_quote", "long", "short", "data"]
OUTPUT_COLUMNS = ["sessionid", "date", *CATEGORICAL_COLUMNS]


def split_fields(line) -> F.Column:
    """Fields of a valid CSV line, unquoted; empty fields become NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, lambda f: F.when((f == "") | (f == '""'), F.lit(None).cast("string")).otherwise(
        F.when(f.startswith('"'), F.regexp_replace(F.substring(f, 2, 1 << 30), '"$', "")).otherwise(f)))


def _clean_quotes(fields) -> F.Column:
    return F.transform(fields, lambda f: F.regexp_replace(f, '""', '"'))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each line with its shard's header, field count and class.

    A shard's header is its line with ``line_no`` 1. Headers are one row per shard and joined back by shard; AQE broadcasts
    them, as the shard count is far below the line count.
    """
    parsed = lines.select("shard", "line_no", "line",
                          F.col("line").rlike(VALID_LINE).alias("_valid"),
                          _clean_quotes(split_fields(F.col("line"))).alias("_fields"))
    headers = parsed.where(F.col("line_no") == 1).select(
        "shard", F.col("line").alias("_header_line"),
        F.transform("_fields", lambda f: F.lower(f)).alias("_names"))
    j = parsed.join(headers, "shard", "left")
    n = F.size("_fields")
    hn = F.size("_names")
    cls = (F.when(F.col("line_no") == 1, "header")
           .when(F.col("line") == "", "blank")
           .when(F.col("line") == F.col("_header_line"), "repeated_header")
           .when(~F.col("_valid"), "bad_quote")
           .when(n > hn, "long")
           .when(n < hn, "short")
           .otherwise("data"))
    return j.select("shard", "line_no", "line", "_fields", "_names", hn.cast("int").alias("header_fields"),
                    cls.alias("line_class"))


def kept_rows(classified: DataFrame, columns: list[str] = OUTPUT_COLUMNS, also: tuple[str, ...] = ()) -> DataFrame:
    """Rows of data and short lines with fields mapped to columns by header name."""
    kept = classified.where(F.col("line_class").isin("data", "short"))
    # First header position of each name (1-based; 0 when absent, which reads as NULL).
    cols = [F.get(F.col("_fields"), (F.array_position(F.col("_names"), c) - 1).cast("int")).alias(c)
            for c in columns]
    return kept.select("shard", "line_no", *also, *cols)


def shard_selector(prefix: str, day: str) -> F.Column:
    """Shards named ``<prefix><yyyy-MM-dd>.csv/...``."""
    return F.col("shard").startswith(f"{prefix}{day}.csv/")


def scan_dated_shards(lines: DataFrame, prefix: str, day: str, columns: list[str] = OUTPUT_COLUMNS) -> DataFrame:
    """Rows of the shards of one prefix and date, columns aligned by header name."""
    return kept_rows(classify_lines(lines.where(shard_selector(prefix, day))), columns)


def shard_accounts(classified: DataFrame) -> DataFrame:
    """Per shard: header field count, lines, and lines of each class."""
    return classified.groupBy("shard").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("header_fields"))).cast("int").alias("header_fields"),
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col("line_class") == c).alias(c)
          for c in ["data", "short", "long", "bad_quote", "blank", "repeated_header"]])


def quarantine(classified: DataFrame) -> DataFrame:
    """Skipped lines (not header, data or short) with their class."""
    return classified.where(~F.col("line_class").isin("header", "data", "short")).select(
        "shard", "line_no", "line", F.col("line_class").alias("reason"))


def read_lines(spark: SparkSession, folder: str, within: str = "") -> DataFrame:
    """(shard, line_no, line) of every text file below ``folder``; shard is the file's path from there.

    Only files below the subfolder ``within`` are listed and opened; there may be none.

    Spark splits large files, so only a file's first line has a number, 1; the
    others have 0. Both reads of the files below split them alike.
    """
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    if not path_exists(spark, f"{folder}/{within}"):
        return spark.createDataFrame([], "shard string, line_no int, line string")
    root = absolute_path(spark, folder) + "/"
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = (spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(f"{folder}/{within}")
             .select(F.substring(path, F.locate(root, path) + len(root), F.length(path)).alias("shard"), place.alias("place"), F.col("value").alias("line")))
    first = lines.where(F.col("place.block") == 0).groupBy("shard").agg(F.min("place").alias("first"))
    return lines.join(first, "shard").select("shard", (F.col("place") == F.col("first")).cast("int").alias("line_no"), "line")


def load_export_files(spark: SparkSession, folder: str, clean: str, quarantined: str, within: str = "") -> DataFrame:
    """Load every CSV export file below ``folder``, whatever its header, into one typed table at ``clean``.

    ``within`` restricts it to a subfolder, such as one day's exports.

    A row needs a sessionid and a date such as 2025-10-30 12:00:00, with a space
    or T before the time and with or without a fraction. Other lines go to
    ``quarantined`` as (shard, line, reason). Both outputs are replaced whole.
    """
    classified = classify_lines(read_lines(spark, folder, within))
    written = F.col("_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$")
    rows = kept_rows(classified, OUTPUT_COLUMNS, also=("line",)).withColumnRenamed("date", "_date").withColumn(
        "date", F.when(written, F.col("_date").try_cast("timestamp_ntz")))
    bad = F.when(F.col("sessionid").isNull(), "no_sessionid").when(F.col("date").isNull(), "bad_date")
    unusable = rows.select("shard", "line", bad.alias("reason")).where(F.col("reason").isNotNull())
    quarantine(classified).select("shard", "line", "reason").unionByName(unusable).write.mode("overwrite").parquet(quarantined)
    (rows.where(bad.isNull()).withColumn("day", day_of("date"))
     .select("shard", "sessionid", "date", "day", key_of("sessionid", "day").alias("key"), *CATEGORICAL_COLUMNS)
     .write.mode("overwrite").parquet(clean))
    return spark.read.parquet(clean)
