"""The detector training job.

Steps: risk table; training session-days of the window (labels, numeric
means, encoded categories); repeatable 75/25 split; imputation and min-max
scaling fit on training keys only; a contrastive encoder trained with early
stopping; k-means on the embeddings of risky training keys;
hold-out purity per cluster and one distance guardrail. Intermediate tables
and every completed epoch are written below the shared folder, so a stopped
run resumes where it left off.
"""

from __future__ import annotations

import argparse
import dataclasses
import json
from functools import cached_property

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import clusters as cl
from riskloom.operators import encoder as enc
from riskloom.operators import features as ft
from riskloom.operators.risk import RiskLookup
from riskloom.operators.rollups import labelled_days
from riskloom.plans.risk import RISK_INPUTS, RiskParams, build_risk_table
from riskloom.plans.rollups import Rollups, stored_rollups
from riskloom.plans.schedule import DEFAULT_SCHEDULE, Schedule
from riskloom.plans.store import is_complete, job_dir, mark_complete
from riskloom.session import read_text, write_text
from riskloom.sources.model_store import DetectorModel, load_model, save_model
from riskloom.sources.tables import Tables

FEEDS = ("session_numeric", "session_categorical", "session_tags")
TRAIN_INPUTS = [*FEEDS, *RISK_INPUTS]

# Models already read in this process, by folder. Model folders are named by a
# fingerprint of their inputs and parameters and never change once complete.
_LOADED: dict[str, DetectorModel] = {}


@dataclasses.dataclass(frozen=True)
class DetectorParams:
    k: int = 20
    kmeans_seed: int = 42
    split_seed: int = 111
    test_share: float = 0.25
    neg_weight: float = 6.0
    purity_threshold: float = 0.99
    encoder: enc.EncoderConfig = enc.EncoderConfig()
    risk: RiskParams = RiskParams()


class DetectorTraining:
    """One training run over a data folder; every step is computed once and written.

    ``feeds`` names the tables with the numeric, categorical and label rows.
    """

    def __init__(self, spark: SparkSession, base_dir: str, schedule: Schedule = DEFAULT_SCHEDULE,
                 params: DetectorParams = DetectorParams(), work_dir: str | None = None,
                 feeds: tuple[str, str, str] = FEEDS):
        self.spark, self.base_dir, self.schedule, self.params = spark, base_dir, schedule, params
        self.feeds, self.tables = feeds, Tables(spark, base_dir, dict(zip(FEEDS, feeds)))
        self.work = work_dir or job_dir(spark, "detector", base_dir, [*feeds, *RISK_INPUTS],
                                        {"schedule": dataclasses.asdict(schedule),
                                         "params": dataclasses.asdict(params)})

    def _table(self, name: str, build) -> DataFrame:
        path = f"{self.work}/{name}"
        if not is_complete(self.spark, path):
            build().write.mode("overwrite").parquet(path)
            mark_complete(self.spark, path)
        return self.spark.read.parquet(path)

    @cached_property
    def risk_table(self) -> DataFrame:
        return build_risk_table(self.spark, self.base_dir, self.schedule, self.params.risk)

    @cached_property
    def lookup(self) -> RiskLookup:
        return RiskLookup.from_table(self.risk_table)

    @cached_property
    def spec(self) -> list[tuple[int, str, str]]:
        return ft.feature_spec(self.lookup.variables)

    @cached_property
    def rollups(self) -> Rollups:
        return stored_rollups(self.spark, self.base_dir, *self.feeds[:2])

    def labelled_features(self, first: str, last: str) -> DataFrame:
        """key, sessionid, day, tag, split and raw (unscaled) features of the labelled session-days in [first, last]."""
        rows = labelled_days(self.rollups.days(first, last), self.tables.session_tags, self.lookup, first, last)
        return ft.split_keys(ft.select_features(rows, self.spec, keep=["key", "sessionid", "day", "tag"]),
                             self.params.split_seed, self.params.test_share)

    @cached_property
    def features(self) -> DataFrame:
        """The training window's rows, the one wide table that a run writes; scaling happens on read."""
        return self._table("features", lambda: self.labelled_features(self.schedule.train_start, self.schedule.train_end))

    @cached_property
    def split(self) -> DataFrame:
        return self.features.select("key", "split")

    @cached_property
    def scaler(self) -> DataFrame:
        return ft.minmax_params(self.features.where(F.col("split") == "train"), self.spec)

    @cached_property
    def bounds(self) -> tuple[list[float], list[float]]:
        rows = sorted((r.position, r["min"], r["max"]) for r in self.scaler.collect())
        return [r[1] for r in rows], [r[2] for r in rows]

    def scaled(self, features: DataFrame) -> DataFrame:
        return features.withColumn("features", ft.scale_expr("features", *self.bounds))

    # Encoder training, a few epochs in each Spark job, resumable.

    def _epoch_path(self, epoch: int) -> str:
        return f"{self.work}/encoder/epoch-{epoch:04d}.json"

    def _read_epoch(self, epoch: int) -> tuple[float, np.ndarray, enc.AdamState] | None:
        text = read_text(self.spark, self._epoch_path(epoch))
        if not text:
            return None
        held = json.loads(text)
        return held["loss"], np.asarray(held["params"]), enc.AdamState(np.asarray(held["m"]), np.asarray(held["v"]), held["t"])

    def fit_encoder(self) -> tuple[list[tuple[int, float, bool]], dict[str, np.ndarray]]:
        """Train (or resume) the encoder; returns (epoch, loss, improved) per epoch and the best epoch's weights.

        An epoch improves on the latest improving one if its loss is lower by
        more than ``min_delta``; the last epoch that did is the best.
        """
        cfg = self.params.encoder
        train = self.scaled(self.features.where(F.col("split") == "train")).select("key", "features", "tag")
        n_rows = train.count()
        if n_rows == 0:
            raise ValueError("no training rows for the encoder")
        d_in = len(self.spec)
        sharded = enc.shard_rows(train, n_rows, cfg).persist(StorageLevel.MEMORY_AND_DISK)
        flat = best_params = enc.flatten(enc.init_weights(d_in, cfg))
        state = enc.AdamState(np.zeros_like(flat), np.zeros_like(flat), 0)
        history: list[tuple[int, float, bool]] = []
        progress = enc.Progress(cfg)
        while not progress.done:
            done = self._read_epoch(progress.epoch + 1)
            epochs = [done] if done else enc.run_epochs(sharded, flat, state, progress, d_in, cfg)
            for loss, flat, state in epochs:
                improved = progress.add(loss)
                history.append((progress.epoch, loss, improved))
                if improved:
                    best_params = flat
                if not done:
                    write_text(self.spark, self._epoch_path(progress.epoch), json.dumps(
                        {"loss": loss, "params": flat.tolist(), "m": state.m.tolist(), "v": state.v.tolist(), "t": state.t}))
        sharded.unpersist()
        return history, enc.unflatten(best_params, d_in, cfg)

    @cached_property
    def encoder_fit(self) -> tuple[list[tuple[int, float, bool]], dict[str, np.ndarray]]:
        return self.fit_encoder()

    def history_frame(self) -> DataFrame:
        hist = self.encoder_fit[0]
        best = max(e for e, _, improved in hist if improved)
        return self.spark.createDataFrame([(e, float(lo), e == best) for e, lo, _ in hist],
                                          "epoch int, loss double, best boolean")

    @cached_property
    def embedded(self) -> DataFrame:
        return self._table("embedded", lambda: self.embed(self.features))

    def embed(self, features: DataFrame) -> DataFrame:
        return enc.embed_frame(self.scaled(features), self.encoder_fit[1], keep=["key", "tag", "split"])

    @cached_property
    def kmeans(self) -> tuple[list[list[float]], list[int]]:
        positives = self.embedded.where((F.col("split") == "train") & (F.col("tag") == 1))
        if positives.limit(1).count() == 0:
            raise ValueError("no risky training keys to cluster")
        return cl.fit_kmeans(positives, self.params.k, self.params.kmeans_seed, "embedding")

    @cached_property
    def holdout(self) -> DataFrame:
        return cl.assign(self.embedded.where(F.col("split") == "test"), self.kmeans[0])

    @cached_property
    def purity(self) -> DataFrame:
        return cl.cluster_purity(self.holdout, self.params.neg_weight, self.params.purity_threshold)

    def confusion(self) -> DataFrame:
        return cl.confusion_table(self.holdout, self.purity)

    @cached_property
    def model(self) -> DetectorModel:
        path = f"{self.work}/model"
        if path in _LOADED and is_complete(self.spark, path):
            return _LOADED[path]
        if is_complete(self.spark, path):
            _LOADED[path] = load_model(self.spark, path)
            return _LOADED[path]
        centers, sizes = self.kmeans
        stats = {r.cluster: r for r in self.purity.collect()}
        pos = [int(stats[i].pos) if i in stats else 0 for i in range(len(centers))]
        neg = [int(stats[i].neg) if i in stats else 0 for i in range(len(centers))]
        pur = [float(stats[i].purity) if i in stats else 0.0 for i in range(len(centers))]
        risky = [bool(stats[i].is_risky) if i in stats else False for i in range(len(centers))]
        guard = cl.distance_guardrail(self.holdout, self.purity).first()["guardrail"]
        mins, maxs = self.bounds
        risk_rows = [tuple(r) for r in self.risk_table.select("variable", "value", "is_unseen", "f", "r").collect()]
        model = DetectorModel(spec=self.spec, mins=mins, maxs=maxs, weights=self.encoder_fit[1],
                              centroids=centers, sizes=sizes, holdout_pos=pos, holdout_neg=neg, purity=pur,
                              is_risky=risky, guardrail=guard, risk_rows=risk_rows, config=self.params.encoder)
        self.confusion().coalesce(1).write.mode("overwrite").parquet(f"{self.work}/holdout_confusion")
        save_model(self.spark, model, path)
        _LOADED[path] = load_model(self.spark, path)
        return _LOADED[path]

    @property
    def model_path(self) -> str:
        return f"{self.work}/model"


def trained_model(spark: SparkSession, base_dir: str, schedule: Schedule = DEFAULT_SCHEDULE,
                  params: DetectorParams = DetectorParams()) -> DetectorModel:
    """The detector for this data folder, trained on first use and reloaded afterwards."""
    return DetectorTraining(spark, base_dir, schedule, params).model


def train_detector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train (or reload) the detector; one row per centroid with hold-out calibration."""
    return trained_model(spark, base_dir).centroid_table(spark)


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m riskloom.plans.training DATA_DIR [--start ..] [--end ..]``."""
    from riskloom.session import build_session
    ap = argparse.ArgumentParser(description=main.__doc__)
    ap.add_argument("data_dir")
    ap.add_argument("--start", default=DEFAULT_SCHEDULE.train_start)
    ap.add_argument("--end", default=DEFAULT_SCHEDULE.train_end)
    args = ap.parse_args(argv)
    spark = build_session()
    sched = dataclasses.replace(DEFAULT_SCHEDULE, train_start=args.start, train_end=args.end)
    run = DetectorTraining(spark, args.data_dir, sched)
    run.model
    run.confusion().show()
    print(run.model_path)


if __name__ == "__main__":
    main()
