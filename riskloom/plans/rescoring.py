"""Scores kept up to date while late exports arrive.

Session-days are scored from the rows that came on time. When late rows arrive,
only the session-days that they belong to are scored again. Their new scores lie
beside the old ones, so it shows which flags appear or vanish, and no other score
is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import rollups as ru
from riskloom.operators.sessions import GROUP
from riskloom.plans.rollups import Rollups
from riskloom.plans.scoring import score_frame, scoring_features
from riskloom.session import scratch_path
from riskloom.sources.model_store import DetectorModel

SCORES = "key string, sessionid string, day date, cluster int, distance double, selected boolean, run int"


def is_late():
    """The part came with an export after its own day."""
    return F.coalesce(F.col("export_date") > F.col("day"), F.lit(False))


def _score(days: DataFrame, model: DetectorModel, path: str, run: int) -> None:
    score_frame(scoring_features(days, model), model).write.parquet(f"{path}/run={run}")


def score_on_time(store: Rollups, model: DetectorModel, path: str) -> None:
    """Score every session-day as if no late row had arrived, as the first run in ``path``.

    Session-days without late rows are read as the store has merged them; only the others are merged anew.
    """
    changed = late_rows(store)
    on_time = ru.merged_days(*(parts.where(~is_late()).join(changed, GROUP, "left_semi") for parts in (store.numeric, store.categories)))
    _score(store.days().join(changed, GROUP, "left_anti").unionByName(on_time), model, path, 0)


def late_rows(store: Rollups) -> DataFrame:
    """(sessionid, day, late_rows) of the session-days that late rows of either feed belong to."""
    return (store.numeric.where(is_late()).select(*GROUP, "n_rows")
            .unionAll(store.categories.where(is_late()).select(*GROUP, F.lit(1).cast("bigint")))
            .groupBy(*GROUP).agg(F.sum("n_rows").alias("late_rows")))


def rescore_late(store: Rollups, model: DetectorModel, path: str, run: int = 1) -> DataFrame:
    """Score the session-days with late rows again, as another run in ``path``.

    Returns each with its number of late rows, whether it was selected before
    (false where it had no numeric row) and its scores now. Session-days
    without any numeric row have none.
    """
    changed = late_rows(store)
    _score(store.days().join(changed, GROUP, "left_semi"), model, path, run)
    scores = store.spark.read.schema(SCORES).parquet(path)
    first = scores.where(F.col("run") < run).groupBy("key").agg(F.max_by("selected", "run").alias("first_selected"))
    return scores.where(F.col("run") == run).join(changed, GROUP).join(first, "key", "left").select(
        "key", *GROUP, "late_rows", F.coalesce("first_selected", F.lit(False)).alias("first_selected"), "cluster", "distance", "selected")


def current_scores(spark: SparkSession, path: str) -> DataFrame:
    """The latest score of every session-day in ``path``."""
    held = ["cluster", "distance", "selected"]
    return spark.read.schema(SCORES).parquet(path).groupBy("key", *GROUP).agg(F.max(F.struct("run", *held)).alias("s")).select(
        "key", *GROUP, *(f"s.{c}" for c in held))


def rescored_sessions(store: Rollups, model: DetectorModel) -> DataFrame:
    """Both runs in a new folder: the scores on time, then what :func:`rescore_late` returns."""
    path = scratch_path(store.spark, "late_scores")
    score_on_time(store, model, path)
    return rescore_late(store, model, path)
