"""Supervised contrastive encoder trained data-parallel on Spark.

The encoder is a two-layer network: a hidden ReLU layer and a ReLU projection
head whose output is the embedding. The loss of a batch, with unit vectors
u_i = z_i / max(|z_i|, 1e-6) and s_ij = u_i . u_j / temperature, is the mean
over i of logsumexp_j s_ij minus the mean of s_ij over j sharing i's label;
both sums run over the whole batch, j = i included.

Training is data-parallel: rows are hashed once into bounded shards that stay
in place. The tasks of a barrier stage run together for several epochs; in each,
every shard runs Adam over its mini-batches from the same weights, and the tasks
then exchange what their shards arrived at and take the average by row count.
Only weights and optimiser moments (a few thousand numbers) travel; training
rows are never shuffled again.
"""

from __future__ import annotations

import base64
import dataclasses
import math
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark import BarrierTaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.session import ship_package

NORM_FLOOR = 1e-6
#: So few shards are left to one task, which trains them sooner than several tasks exchange their weights.
LONE_TASK_SHARDS = 3


@dataclasses.dataclass(frozen=True)
class EncoderConfig:
    hidden: int = 64
    projection: int = 16
    temperature: float = 0.2
    learning_rate: float = 0.001
    batch_size: int = 516
    max_epochs: int = 100
    patience: int = 5
    min_delta: float = 0.002
    seed: int = 111
    shard_batches: int = 32  # mini-batches per shard per epoch; bounds a shard's rows
    group_shards: int = 32  # shards whose results are summed before the exchange; bounds what a task holds
    epochs_at_once: int = 5  # epochs of one barrier stage; a stopped run loses no more

    @property
    def shard_rows(self) -> int:
        return self.batch_size * self.shard_batches


LAYERS = ("w1", "b1", "w2", "b2")


def init_weights(d_in: int, cfg: EncoderConfig = EncoderConfig()) -> dict[str, np.ndarray]:
    """Glorot-uniform weights and zero biases from a fixed seed."""
    rng = np.random.default_rng(cfg.seed)

    def glorot(n_in, n_out):
        lim = math.sqrt(6.0 / (n_in + n_out))
        return rng.uniform(-lim, lim, size=(n_in, n_out))

    return {"w1": glorot(d_in, cfg.hidden), "b1": np.zeros(cfg.hidden),
            "w2": glorot(cfg.hidden, cfg.projection), "b2": np.zeros(cfg.projection)}


def flatten(w: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([w[k].ravel() for k in LAYERS])


def unflatten(flat: np.ndarray, d_in: int, cfg: EncoderConfig) -> dict[str, np.ndarray]:
    shapes = {"w1": (d_in, cfg.hidden), "b1": (cfg.hidden,), "w2": (cfg.hidden, cfg.projection),
              "b2": (cfg.projection,)}
    out, i = {}, 0
    for k in LAYERS:
        n = int(np.prod(shapes[k]))
        out[k] = np.asarray(flat[i:i + n], dtype=float).reshape(shapes[k])
        i += n
    return out


def forward(w: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    h = np.maximum(x @ w["w1"] + w["b1"], 0.0)
    return np.maximum(h @ w["w2"] + w["b2"], 0.0)


TILE_ROWS = 512


def embed_rows(w: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """What :func:`forward` gives, to the last digit the same for a row whatever rows are beside it.

    A matrix product adds up in an order that depends on its number of rows,
    so all products are of ``TILE_ROWS`` rows, the last ones filled up.
    """
    out = np.empty((len(x), len(w["b2"])))
    tile = np.zeros((TILE_ROWS, x.shape[1]))
    for at in range(0, len(x), TILE_ROWS):
        rows = x[at:at + TILE_ROWS]
        tile[:len(rows)] = rows
        out[at:at + TILE_ROWS] = forward(w, tile)[:len(rows)]
    return out


def batch_loss(z: np.ndarray, y: np.ndarray, temperature: float = 0.2) -> tuple[float, np.ndarray]:
    """Contrastive loss of one batch and its gradient with respect to ``z``.

    The three matrices of all pairs are reused from step to step: making new ones takes longer than most of the sums.
    """
    norms = np.linalg.norm(z, axis=1)
    den = np.maximum(norms, NORM_FLOOR)
    u = z / den[:, None]
    s = u @ u.T
    s /= temperature
    m = s.max(axis=1, keepdims=True)
    same = (y[:, None] == y[None, :]).astype(float)
    cnt = same.sum(axis=1)
    spare = s * same
    pos = spare.sum(axis=1) / cnt
    s -= m
    e = np.exp(s, out=s)
    total = e.sum(axis=1)
    lse = np.log(total) + m[:, 0]
    loss = float(np.mean(lse - pos))
    e /= total[:, None]
    same /= cnt[:, None]
    e -= same
    e /= len(y)
    du = np.add(e, e.T, out=spare) @ u / temperature
    big = norms > NORM_FLOOR
    dz = np.where(big[:, None], (du - u * (u * du).sum(axis=1, keepdims=True)) / den[:, None], du / NORM_FLOOR)
    return loss, dz


def loss_and_grads(w: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray,
                   temperature: float) -> tuple[float, dict[str, np.ndarray]]:
    pre1 = x @ w["w1"] + w["b1"]
    h = np.maximum(pre1, 0.0)
    pre2 = h @ w["w2"] + w["b2"]
    z = np.maximum(pre2, 0.0)
    loss, dz = batch_loss(z, y, temperature)
    d2 = dz * (pre2 > 0)
    dh = d2 @ w["w2"].T
    d1 = dh * (pre1 > 0)
    return loss, {"w1": x.T @ d1, "b1": d1.sum(axis=0), "w2": h.T @ d2, "b2": d2.sum(axis=0)}


@dataclasses.dataclass
class AdamState:
    m: np.ndarray
    v: np.ndarray
    t: int = 0


def adam_step(params: np.ndarray, grad: np.ndarray, state: AdamState, lr: float,
              b1: float = 0.9, b2: float = 0.999, eps: float = 1e-7) -> np.ndarray:
    state.t += 1
    state.m = b1 * state.m + (1 - b1) * grad
    state.v = b2 * state.v + (1 - b2) * grad * grad
    lr_t = lr * math.sqrt(1 - b2 ** state.t) / (1 - b1 ** state.t)
    return params - lr_t * state.m / (np.sqrt(state.v) + eps)


@dataclasses.dataclass
class Progress:
    """Losses so far: an epoch improves if its loss is below that of the latest improving one by more than ``min_delta``."""

    cfg: EncoderConfig
    mark: float = math.inf
    epoch: int = 0
    waited: int = 0

    def add(self, loss: float) -> bool:
        improved = loss < self.mark - self.cfg.min_delta
        self.mark, self.waited = (loss, 0) if improved else (self.mark, self.waited + 1)
        self.epoch += 1
        return improved

    @property
    def done(self) -> bool:
        return self.epoch >= self.cfg.max_epochs or self.waited >= self.cfg.patience


def _train_shard(keys: pd.Series, x: np.ndarray, y: np.ndarray, flat: np.ndarray, state: AdamState, epoch: int,
                 d_in: int, cfg: EncoderConfig) -> np.ndarray:
    """Adam over one shard's mini-batches, rows in an order fixed by (seed, epoch, key).

    Returns rows, loss, steps, weights and moments as one vector, all but the
    steps multiplied by the number of rows, ready to be summed over shards.
    """
    order = np.lexsort((keys.to_numpy(), pd.util.hash_pandas_object(keys + f"|{cfg.seed}|{epoch}", index=False).to_numpy()))
    params, state = flat.copy(), AdamState(state.m.copy(), state.v.copy(), state.t)
    loss_sum, steps = 0.0, 0
    for lo in range(0, len(order), cfg.batch_size):
        batch = order[lo:lo + cfg.batch_size]
        loss, grads = loss_and_grads(unflatten(params, d_in, cfg), x[batch], y[batch], cfg.temperature)
        params = adam_step(params, flatten(grads), state, cfg.learning_rate)
        loss_sum += loss * len(batch)
        steps += 1
    n = len(order)
    return np.concatenate([[n, loss_sum, steps], params * n, state.m * n, state.v * n])


def _summed(results: list[np.ndarray]) -> np.ndarray:
    """The sum of shard results, but the largest number of steps."""
    total = np.sum(results, axis=0)
    total[2] = max(r[2] for r in results)
    return total


def shard_rows(train: DataFrame, n_rows: int, cfg: EncoderConfig) -> DataFrame:
    """Training rows hashed once into bounded shards, and these into groups that stay together in one partition.

    The numbers of shards and groups come from the row count, never from the
    cores, so the result does not depend on the cluster. There are no more
    partitions than tasks can run at the same time, and one for up to
    ``LONE_TASK_SHARDS`` shards. The caller persists the frame: every epoch then
    trains on the resident shards.
    """
    n_shards = max(1, math.ceil(n_rows / cfg.shard_rows))
    n_groups = max(min(n_shards, 16), math.ceil(n_shards / cfg.group_shards))
    tasks = 1 if n_shards <= LONE_TASK_SHARDS else min(n_groups, train.sparkSession.sparkContext.defaultParallelism)
    shard = F.pmod(F.xxhash64(F.lit(cfg.seed), F.col("key")), F.lit(n_shards)).cast("int")
    df = train.select("key", "features", "tag", shard.alias("_shard")).withColumn("_group", F.col("_shard") % n_groups)
    return df.repartitionById(tasks, F.col("_group") % tasks)


EPOCH_RESULT = T.StructType([
    T.StructField("epoch", T.IntegerType()), T.StructField("loss", T.DoubleType()), T.StructField("t", T.LongType()),
    T.StructField("params", T.ArrayType(T.DoubleType())), T.StructField("m", T.ArrayType(T.DoubleType())),
    T.StructField("v", T.ArrayType(T.DoubleType())),
])


def run_epochs(sharded: DataFrame, flat: np.ndarray, state: AdamState, progress: Progress, d_in: int,
               cfg: EncoderConfig) -> list[tuple[float, np.ndarray, AdamState]]:
    """The next ``epochs_at_once`` epochs over pre-sharded rows, fewer if training is done before.

    Returns each epoch's mean loss, weights and moments. All tasks run at the
    same time (a barrier stage, which needs a fixed number of executors). After
    an epoch each sends the sums of its groups to the others, and all add them
    up in the order of the groups, so they go on from the same weights and
    decide alike when to stop. If a task is lost, Spark runs the stage again.
    """
    ship_package(sharded.sparkSession)

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = BarrierTaskContext.get()
        alone = len(context.getTaskInfos()) == 1  # an exchange takes a second, whatever its size
        parts = [b for b in batches if len(b)]
        shards = [(group, g["key"].reset_index(drop=True), np.stack(g["features"].to_numpy()).astype(float), g["tag"].to_numpy())
                  for (group, _), g in (pd.concat(parts).groupby(["_group", "_shard"], sort=True) if parts else ())]
        del parts
        now, seen, params = dataclasses.replace(state), dataclasses.replace(progress), flat
        for _ in range(cfg.epochs_at_once):
            if seen.done:
                return
            groups: dict[int, list[np.ndarray]] = {}
            for group, keys, x, y in shards:
                groups.setdefault(group, []).append(_train_shard(keys, x, y, params, now, seen.epoch + 1, d_in, cfg))
            sums = b"".join(np.concatenate([[group], _summed(found)]).tobytes() for group, found in groups.items())
            told = sums if alone else b"".join(map(base64.b64decode, context.allGather(base64.b64encode(sums).decode())))
            rows = np.frombuffer(told).reshape(-1, 4 + 3 * len(flat))
            n, loss_sum, steps, *numbers = _summed(list(rows[np.argsort(rows[:, 0]), 1:]))
            params, m, v = np.split(np.asarray(numbers) / n, 3)
            now = AdamState(m, v, now.t + int(steps))
            seen.add(loss_sum / n)
            if context.partitionId() == 0:
                yield pd.DataFrame({"epoch": [seen.epoch], "loss": [loss_sum / n], "t": [now.t], "params": [params], "m": [m], "v": [v]})

    rows = sorted(sharded.mapInPandas(train, EPOCH_RESULT, barrier=True).collect(), key=lambda r: r.epoch)
    return [(r.loss, np.asarray(r.params), AdamState(np.asarray(r.m), np.asarray(r.v), r.t)) for r in rows]


def embed_frame(df: DataFrame, weights: dict[str, np.ndarray], features: str = "features",
                keep: list[str] | None = None) -> DataFrame:
    """Add ``embedding``: the projection head's output (not normalised), in Arrow batches."""
    ship_package(df.sparkSession)
    keep = [c for c in df.columns if c != features] if keep is None else keep
    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField("embedding", T.ArrayType(T.DoubleType()))])
    w = {k: np.asarray(a, dtype=float) for k, a in weights.items()}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf[features].to_numpy()).astype(float)
            out = pdf[keep].copy()
            out["embedding"] = list(embed_rows(w, x))
            yield out

    return df.select(*keep, features).mapInPandas(run, schema)


LOSS_RESULT = T.StructType([T.StructField("batch", T.IntegerType()), T.StructField("n", T.LongType()),
                            T.StructField("loss", T.DoubleType())])


def batch_losses(df: DataFrame, vector: str = "z", label: str = "tag", temperature: float = 0.2) -> DataFrame:
    """Loss per ``batch`` group of (vector, label) rows; each group is one bounded batch."""
    ship_package(df.sparkSession)
    def one(pdf: pd.DataFrame) -> pd.DataFrame:
        z = np.stack(pdf[vector].to_numpy()).astype(float)
        loss, _ = batch_loss(z, pdf[label].to_numpy(), temperature)
        return pd.DataFrame({"batch": [int(pdf["batch"].iloc[0])], "n": [len(pdf)], "loss": [loss]})
    return df.select("batch", vector, label).groupBy("batch").applyInPandas(one, LOSS_RESULT)
