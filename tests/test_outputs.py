"""What jobs write can be read back unchanged, also after they have run again."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from riskloom.plans import features, risk
from riskloom.plans.schedule import DEFAULT_SCHEDULE
from riskloom.sources.feeds import load_feed
from riskloom.sources.tables import Tables
from tests.conftest import spark_rows

#: Made-up customer ids that a CSV file could change.
ODD_IDS = [" 123", "123 ", "123", "", " ", '"quoted"', 'a"b', "x,y", "back\\slash", "\\", "two\nlines", "0123", "NULL", "#1"]


@pytest.fixture
def copied_dir(odd_dir, tmp_path):
    """A data folder of links to the tables, which a test can put its own tables into."""
    folder = tmp_path / "data"
    folder.mkdir()
    for name in os.listdir(odd_dir):
        os.symlink(f"{odd_dir}/{name}", folder / name)
    return folder


def test_a_second_risk_table_leaves_the_first_readable(spark, small_dir, tmp_path):
    out = str(tmp_path / "risk")
    first = risk.build_risk_table(spark, small_dir, out_dir=out)
    before = spark_rows(first)
    second = risk.build_risk_table(spark, small_dir, out_dir=out, replace=True)
    assert spark_rows(first) == before == spark_rows(second)
    assert spark_rows(risk.build_risk_table(spark, small_dir, out_dir=out)) == before


def test_a_corrected_feed_replaces_its_snapshot(spark, odd_dir, copied_dir):
    day = DEFAULT_SCHEDULE.run_date
    first = features.audit_snapshot(spark, str(copied_dir))
    other = features.audit_snapshot(spark, str(copied_dir), DEFAULT_SCHEDULE.with_run_date("2025-10-29"))
    before, kept = spark_rows(first), spark_rows(other)
    (copied_dir / "session_categorical.parquet").unlink()
    Tables(spark, odd_dir).session_categorical.withColumn("cat_feat1", F.lit("corrected")).write.parquet(f"{copied_dir}/session_categorical.parquet")
    features.audit_snapshot(spark, str(copied_dir))
    out = features.snapshot_dir(spark, str(copied_dir))
    assert {r.cat_feat1 for r in features.read_snapshot(spark, out, day).collect()} == {"corrected"}
    assert spark_rows(first) == before and spark_rows(features.read_snapshot(spark, out, "2025-10-29")) == kept


def test_clean_feeds_lie_by_export_and_day_in_files_of_bounded_size(spark, odd_dir, tmp_path):
    raw = Tables(spark, odd_dir).session_categorical
    one = raw.withColumn("export_date", F.lit(dt.date(2025, 11, 1)))
    clean, size = str(tmp_path / "clean"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "1k")
        load_feed(one.where("date >= '2025-10-30' AND date < '2025-10-31'").repartition(16), "categorical", clean, str(tmp_path / "bad"))
    finally:
        spark.conf.set(size, before)
    assert len(list((tmp_path / "clean" / "export_date=2025-11-01" / "day=2025-10-30").glob("*.parquet"))) > 8
    # The same export again, now with other days: none of its former rows stay.
    load_feed(one.where("date < '2025-10-30'"), "categorical", clean, str(tmp_path / "bad"))
    found = spark.read.parquet(clean)
    assert found.count() == one.where("date < '2025-10-30' AND sessionid IS NOT NULL").count() and found.where("day = '2025-10-30'").count() == 0
