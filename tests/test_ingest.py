"""Export shard parsing and feed loads against SQL statements and hand-built lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.functions import with_vector
from riskloom.plans import ingest as jobs
from riskloom.sources import csv_shards as csv
from riskloom.sources import feeds
from tests.conftest import assert_same, duck

CASES = [
    ("scan_csv_tolerant", jobs.scan_csv_tolerant, jobs.SCAN_CSV_TOLERANT_SQL),
    ("scan_dated_shards", jobs.scan_dated_shards, jobs.SCAN_DATED_SHARDS_SQL),
    ("load_numeric_feed", jobs.load_numeric_feed, jobs.LOAD_NUMERIC_FEED_SQL),
    ("load_categorical_feed", jobs.load_categorical_feed, jobs.LOAD_CATEGORICAL_FEED_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, name, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql)


def test_line_classes_and_alignment(spark):
    # Made-up export lines for the test: two shards with different header orders.
    a = "cat_feat_daily_2025-10-30.csv/part-00000.csv"
    b = "cat_feat_daily_2025-10-30.csv/part-00001.csv"
    rows = [
        (a, 1, "SessionId,DATE,cat_feat1,cat_feat2"),
        (a, 2, 's1,2025-10-30 01:00:00,"x, y",b'),
        (a, 3, ",2025-10-30 02:00:00,,"),
        (a, 4, 's3,2025-10-30 03:00:00,"cut'),
        (a, 5, "s4,2025-10-30 04:00:00,a,b,extra"),
        (a, 6, "s5,2025-10-30 05:00:00"),
        (a, 7, ""),
        (a, 8, "SessionId,DATE,cat_feat1,cat_feat2"),
        (a, 9, 's6,2025-10-30 06:00:00,"say ""hi""",z'),
        (b, 1, "cat_feat2,sessionid,date"),
        (b, 2, "q,s7,2025-10-30T07:00:00.000001"),
        ("cat_feat_daily_2025-10-29.csv/part-00000.csv", 1, "sessionid,date"),
    ]
    lines = spark.createDataFrame(rows, "shard string, line_no int, line string")
    classes = {(r.shard, r.line_no): r.line_class for r in csv.classify_lines(lines).collect()}
    assert classes[(a, 1)] == "header" and classes[(a, 2)] == "data" and classes[(a, 3)] == "data"
    assert classes[(a, 4)] == "bad_quote" and classes[(a, 5)] == "long" and classes[(a, 6)] == "short"
    assert classes[(a, 7)] == "blank" and classes[(a, 8)] == "repeated_header" and classes[(a, 9)] == "data"
    got = {(r.shard[-5:], r.line_no): (r.sessionid, r.date, r.cat_feat1, r.cat_feat2, r.cat_feat3)
           for r in csv.scan_dated_shards(lines, "cat_feat_daily_", "2025-10-30").collect()}
    assert got == {
        ("0.csv", 2): ("s1", "2025-10-30 01:00:00", "x, y", "b", None),
        ("0.csv", 3): (None, "2025-10-30 02:00:00", None, None, None),
        ("0.csv", 6): ("s5", "2025-10-30 05:00:00", None, None, None),
        ("0.csv", 9): ("s6", "2025-10-30 06:00:00", 'say "hi"', "z", None),
        ("1.csv", 2): ("s7", "2025-10-30T07:00:00.000001", None, "q", None),
    }
    acc = {r.shard: r for r in csv.shard_accounts(csv.classify_lines(lines)).collect()}
    r = acc[a]
    assert (r.header_fields, r.lines, r.data, r.short, r.long, r.bad_quote, r.blank, r.repeated_header) == \
        (4, 9, 3, 1, 1, 1, 1, 1)


def test_repeated_or_empty_header_names_do_not_fail(spark):
    # Made-up export lines for the test: a header naming cat_feat1 twice and one empty name.
    s = "cat_feat_daily_2025-10-30.csv/part-00002.csv"
    rows = [(s, 1, "sessionid,date,cat_feat1,,CAT_FEAT1"), (s, 2, "s9,2025-10-30 09:00:00,first,x,second")]
    lines = spark.createDataFrame(rows, "shard string, line_no int, line string")
    got = csv.scan_dated_shards(lines, "cat_feat_daily_", "2025-10-30").collect()
    assert [(r.sessionid, r.cat_feat1, r.cat_feat2) for r in got] == [("s9", "first", None)]


def test_a_corrected_export_leaves_no_old_rows(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/session_categorical.parquet").where("sessionid is not null and date is not null")
    day, other = [r.export_date for r in raw.select("export_date").distinct().orderBy("export_date").limit(2).collect()]
    raw = raw.where(F.col("export_date").isin(day, other))
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    count = lambda path, date: spark.read.parquet(path).where(F.col("export_date") == date).count()
    feeds.load_feed(raw, "categorical", clean, quarantine)
    n, rest = count(clean, day), count(clean, other)
    assert n and rest
    none = raw.where(F.col("export_date") == day).withColumn("sessionid", F.lit(None).cast("string"))
    feeds.load_feed(none, "categorical", clean, quarantine)
    assert (count(clean, day), count(quarantine, day), count(clean, other)) == (0, n, rest)
    feeds.load_feed(raw.where(F.col("export_date") == day), "categorical", clean, quarantine)
    assert (count(clean, day), count(quarantine, day), count(clean, other)) == (n, 0, rest)


def test_only_decimal_numbers_are_numbers(spark):
    row = spark.createDataFrame([("1 1d 2f 0x1p3 nan -2.5e1  .5 x", )], "v string")
    got = with_vector(row, "v", "vec", 9).first().vec
    assert got == [1.0, None, None, None, None, -25.0, None, 0.5, None]


def test_export_files_load_whatever_their_header_and_split(spark, tmp_path):
    from riskloom.sources.csv_shards import load_export_files

    # Made-up exports: reordered and missing columns, repeated headers, unusable lines.
    one = ["date,SessionID,cat_feat2", *[f"2025-10-30 12:00:{i % 60:02d},s{i}, v{i} " for i in range(500)],
           "date,SessionID,cat_feat2", "", "2025-10-30 12:00:00,,x", "2025-10-30,s1,x", '2025-10-30 12:00:00,"s,x']
    two = ['cat_feat1,sessionid,date', '"a ""b"", c",s+1,2025-10-30T23:59:59.123456', "short,s2"]
    for name, lines in {"a b+c.csv/part-0.csv": one, "files/x.csv": two, "empty.csv": []}.items():
        path = tmp_path / "files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(line + "\n" for line in lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.files.openCostInBytes", "100")
    try:
        rows = load_export_files(spark, str(tmp_path / "files"), str(tmp_path / "clean"), str(tmp_path / "bad")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    first = {r.sessionid: r for r in rows if r.shard == "a b+c.csv/part-0.csv"}
    assert len(rows) == 501 and len(first) == 500 and first["s7"].cat_feat2 == " v7 " and first["s7"].cat_feat1 is None
    other = next(r for r in rows if r.shard == "files/x.csv")
    assert (other.sessionid, other.cat_feat1, other.key) == ("s+1", 'a "b", c', "s+1-2025-10-30")
    assert other.date.microsecond == 123456
    bad = sorted((r.shard, r.reason) for r in spark.read.parquet(str(tmp_path / "bad")).collect())
    assert bad == [("a b+c.csv/part-0.csv", x) for x in ["bad_date", "bad_quote", "blank", "no_sessionid", "repeated_header"]] + [
        ("files/x.csv", "bad_date")]


def test_a_day_is_profiled_from_its_own_files(spark, tmp_path):
    from riskloom.plans.ingest import profile_export_day

    # Made-up exports: a file of the day in two parts, and a damaged one of another day.
    (tmp_path / "day_2025-10-30.csv").mkdir()
    (tmp_path / "day_2025-10-29.csv").mkdir()
    header = "sessionid,date,cat_feat1\n"
    (tmp_path / "day_2025-10-30.csv" / "a.csv").write_text(header + "s1,2025-10-30 10:00:00,x\ns1,2025-10-30 10:00:00,y\n")
    (tmp_path / "day_2025-10-30.csv" / "b.csv").write_text(header + "s1,2025-10-30 23:00:00,y\ns1,2025-10-29 10:00:00,x\ns2,2025-10-30 10:00:00,\n")
    (tmp_path / "day_2025-10-29.csv" / "c.csv").write_bytes(b"\xff\x00sessionid,date\ns3,2025-10-30 10:00:00\n")
    rows = profile_export_day(spark, str(tmp_path), "day_", "2025-10-30", str(tmp_path / "out")).collect()
    assert sorted((r.key, r.n_rows, r.cat_feat1, r.cat_feat2) for r in rows) == [("s1-2025-10-30", 3, "y", ""), ("s2-2025-10-30", 1, "", "")]
    assert {r.shard for r in spark.read.parquet(str(tmp_path / "out" / "clean")).collect()} == {"day_2025-10-30.csv/a.csv", "day_2025-10-30.csv/b.csv"}
    assert profile_export_day(spark, str(tmp_path), "day_", "2025-10-28", str(tmp_path / "none")).count() == 0
