"""Physical plans: pushdown, pruning and shared partitioning stay as designed."""

from __future__ import annotations

import re

from riskloom.plans import features, sessions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _static(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")


def _restore(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(10 * 1024 * 1024))


def test_training_joins_reuse_rollup_partitioning(spark, small_dir):
    features.assemble_training_set(spark, small_dir).count()
    _static(spark)
    try:
        plan = _plan(features.assemble_training_set(spark, small_dir))
    finally:
        _restore(spark)
    exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    # One exchange per roll-up (labels, numeric means, two for modes); the joins add none.
    assert len(exchanges) == 4, plan
    assert plan.count("SortMergeJoin") == 2


def test_run_date_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(features.assemble_scoring_set(spark, small_dir))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line or "Scan parquet" in line]
    assert scans
    for line in scans:
        assert re.search(r"date#\d+ >= 2025-10-30 00:00:00", line), line


def test_categorical_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(features.assemble_scoring_set(spark, small_dir))
    cat_scan = [line for line in plan.split("\n") if "cat_feat1#" in line and "FileScan" in line]
    assert cat_scan and "cat_feat13" not in cat_scan[0] and "export_date" not in cat_scan[0]


def test_numeric_means_single_shuffle(spark, small_dir):
    _static(spark)
    try:
        plan = _plan(sessions.session_numeric_means(spark, small_dir))
    finally:
        _restore(spark)
    assert plan.count("Exchange hashpartitioning") == 1
