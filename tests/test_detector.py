"""Detector training and daily scoring end to end: laws, resume and round trips."""

from __future__ import annotations

import dataclasses
import datetime as dt
import tempfile

import numpy as np
import pytest

from riskloom.operators import encoder as enc
from riskloom.plans.training import DetectorTraining
from riskloom.sources.tables import Tables

RUN = "2025-10-30"


@pytest.fixture(scope="module")
def trained(spark, odd_dir):
    run = DetectorTraining(spark, odd_dir, work_dir=tempfile.mkdtemp(prefix="detector-"))
    return run, run.model


@pytest.fixture(scope="module")
def alarmed(trained):
    """The trained model with every cluster risky and no effective guardrail, so that sessions are flagged."""
    _, model = trained
    return dataclasses.replace(model, is_risky=[True] * len(model.centroids), guardrail=1e9)


def test_encoder_history_laws(trained):
    run, _ = trained
    hist = run.encoder_fit[0]
    cfg = run.params.encoder
    assert 1 <= len(hist) <= cfg.max_epochs
    mark, improved_at = float("inf"), 0
    for e, lo, improved in hist:
        assert improved == (lo < mark - cfg.min_delta)
        if improved:
            mark, improved_at = lo, e
    assert hist[-1][0] == cfg.max_epochs or hist[-1][0] == improved_at + cfg.patience
    assert mark < hist[0][1]
    assert [r.epoch for r in run.history_frame().collect() if r.best] == [improved_at]


def test_small_gains_do_not_move_the_mark(spark, odd_dir, trained, monkeypatch):
    run, _ = trained
    # Made-up losses: the first and third epochs improve, the second and the last five gain too little.
    losses = [1.0, 0.999, 0.9975] + [0.9956] * 5
    monkeypatch.setattr(enc, "run_epochs", lambda sharded, flat, state, progress, d_in, cfg: [
        (losses[progress.epoch], flat + progress.epoch + 1, state)])
    again = DetectorTraining(spark, odd_dir, work_dir=tempfile.mkdtemp(prefix="detector-losses-"))
    again.features = run.features
    hist, weights = again.fit_encoder()
    assert [e for e, _, improved in hist if improved] == [1, 3] and len(hist) == 8
    start = enc.flatten(enc.init_weights(len(again.spec), again.params.encoder))
    assert np.allclose(enc.flatten(weights), start + 1 + 2 + 3)


def test_training_writes_one_wide_table_and_splits_without_a_join(spark, odd_dir, trained):
    run, _ = trained
    plan = run.labelled_features("2025-10-01", "2025-10-02")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1  # the labels; means and categories are stored together
    shards = enc.shard_rows(run.features, 40, dataclasses.replace(run.params.encoder, batch_size=5, shard_batches=1))
    held = [sorted({r._shard for r in part}) for part in shards.select("_shard").rdd.glom().collect()]
    assert held == [[i, i + 4] for i in range(4)]  # eight shards for the session's four cores


def test_resume_after_stop_matches_uninterrupted(spark, odd_dir, trained, monkeypatch):
    run, _ = trained
    work = tempfile.mkdtemp(prefix="detector-resume-")
    stopped = DetectorTraining(spark, odd_dir, work_dir=work)
    original = enc.run_epochs

    def failing(sharded, flat, state, progress, d_in, cfg):
        if progress.epoch == 5:
            raise RuntimeError("stopped")
        return original(sharded, flat, state, progress, d_in, cfg)

    monkeypatch.setattr(enc, "run_epochs", failing)
    with pytest.raises(RuntimeError):
        stopped.fit_encoder()
    monkeypatch.setattr(enc, "run_epochs", original)
    resumed = DetectorTraining(spark, odd_dir, work_dir=work).fit_encoder()
    assert [e for e, *_ in resumed[0]] == [e for e, *_ in run.encoder_fit[0]]
    assert np.allclose([x[1] for x in resumed[0]], [x[1] for x in run.encoder_fit[0]])


def test_no_risky_training_keys_fails(spark, odd_dir):
    from riskloom.operators import clusters as cl
    empty = spark.createDataFrame([], "key string, embedding array<double>")
    with pytest.raises(ValueError):
        cl.fit_kmeans(empty, 20, 42)
