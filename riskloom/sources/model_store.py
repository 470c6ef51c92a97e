"""Save and load the trained detector as a folder of small Parquet tables.

Parts: ``feature_spec`` (position, name, kind), ``scaler`` (position, name,
min, max), ``encoder`` (layer, shape, values), ``centroids`` (cluster,
centroid, size), ``clusters`` (cluster, hold-out counts, purity, is_risky)
and ``guardrail`` (one row). Every part is bounded by the feature count or
k, never by the number of sessions.
"""

from __future__ import annotations

import dataclasses
import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskloom.operators.encoder import EncoderConfig
from riskloom.plans.store import is_complete, mark_complete


@dataclasses.dataclass
class DetectorModel:
    spec: list[tuple[int, str, str]]
    mins: list[float]
    maxs: list[float]
    weights: dict[str, np.ndarray]
    centroids: list[list[float]]
    sizes: list[int]
    holdout_pos: list[int]
    holdout_neg: list[int]
    purity: list[float]
    is_risky: list[bool]
    guardrail: float | None
    risk_rows: list[tuple] = dataclasses.field(default_factory=list)
    config: EncoderConfig = dataclasses.field(default_factory=EncoderConfig)

    @property
    def risky_clusters(self) -> list[int]:
        return [i for i, r in enumerate(self.is_risky) if r]

    @property
    def categorical(self) -> list[str]:
        return [n for _, n, k in self.spec if k == "categorical"]

    @property
    def lookup(self):
        from riskloom.operators.risk import RiskLookup
        return RiskLookup([dict(zip(["variable", "value", "is_unseen", "f", "r"], r)) for r in self.risk_rows])

    def centroid_table(self, spark: SparkSession) -> DataFrame:
        rows = [(i, [float(x) for x in c], int(self.holdout_pos[i]), int(self.holdout_neg[i]),
                 float(self.purity[i]), bool(self.is_risky[i]), self.guardrail)
                for i, c in enumerate(self.centroids)]
        schema = T.StructType([
            T.StructField("cluster", T.IntegerType()), T.StructField("centroid", T.ArrayType(T.DoubleType())),
            T.StructField("holdout_pos", T.LongType()), T.StructField("holdout_neg", T.LongType()),
            T.StructField("purity", T.DoubleType()), T.StructField("is_risky", T.BooleanType()),
            T.StructField("guardrail", T.DoubleType())])
        return spark.createDataFrame(rows, schema)


def save_model(spark: SparkSession, model: DetectorModel, path: str) -> None:
    """Write every part, then the completion marker (overwrites an earlier model at ``path``)."""
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/{name}")

    write("feature_spec", [(int(p), n, k) for p, n, k in model.spec],
          "position int, name string, kind string")
    write("scaler", [(int(p), n, float(lo), float(hi)) for (p, n, _), lo, hi in zip(model.spec, model.mins, model.maxs)],
          "position int, name string, min double, max double")
    write("encoder", [(k, [int(s) for s in v.shape], [float(x) for x in np.ravel(v)]) for k, v in model.weights.items()],
          "layer string, shape array<int>, values array<double>")
    write("centroids", [(i, [float(x) for x in c], int(s)) for i, (c, s) in enumerate(zip(model.centroids, model.sizes))],
          "cluster int, centroid array<double>, size bigint")
    write("clusters", [(i, int(p), int(n), float(u), bool(r)) for i, (p, n, u, r) in
                       enumerate(zip(model.holdout_pos, model.holdout_neg, model.purity, model.is_risky))],
          "cluster int, holdout_pos bigint, holdout_neg bigint, purity double, is_risky boolean")
    write("guardrail", [(model.guardrail,)], "guardrail double")
    write("risk_table", [tuple(r) for r in model.risk_rows],
          "variable string, value string, is_unseen boolean, f bigint, r double")
    mark_complete(spark, path, {"config": dataclasses.asdict(model.config)})


def load_model(spark: SparkSession, path: str) -> DetectorModel:
    if not is_complete(spark, path):
        raise FileNotFoundError(f"no complete model at {path}")
    from riskloom.plans.store import completion_info
    cfg = EncoderConfig(**completion_info(spark, path).get("config", {}))
    spec = sorted((r.position, r.name, r.kind) for r in spark.read.parquet(f"{path}/feature_spec").collect())
    scaler = sorted((r.position, r["min"], r["max"]) for r in spark.read.parquet(f"{path}/scaler").collect())
    weights = {r.layer: np.asarray(r["values"], dtype=float).reshape(r.shape)
               for r in spark.read.parquet(f"{path}/encoder").collect()}
    cents = sorted((r.cluster, r.centroid, r["size"]) for r in spark.read.parquet(f"{path}/centroids").collect())
    clus = sorted((r.cluster, r.holdout_pos, r.holdout_neg, r.purity, r.is_risky)
                  for r in spark.read.parquet(f"{path}/clusters").collect())
    guard = spark.read.parquet(f"{path}/guardrail").first()["guardrail"]
    risk = [tuple(r) for r in spark.read.parquet(f"{path}/risk_table").collect()]
    return DetectorModel(spec=spec, mins=[s[1] for s in scaler], maxs=[s[2] for s in scaler], weights=weights,
                         centroids=[list(c[1]) for c in cents], sizes=[c[2] for c in cents],
                         holdout_pos=[c[1] for c in clus], holdout_neg=[c[2] for c in clus],
                         purity=[c[3] for c in clus], is_risky=[c[4] for c in clus], guardrail=guard,
                         risk_rows=risk, config=cfg)


def describe_model(spark: SparkSession, path: str) -> DataFrame:
    """One row per saved part with its row count, read back from ``path``."""
    parts = ["feature_spec", "scaler", "encoder", "centroids", "clusters", "guardrail", "risk_table"]
    rows = [(p, spark.read.parquet(f"{path}/{p}").count()) for p in parts]
    return spark.createDataFrame(rows, "part string, rows bigint")


def model_fingerprint(model: DetectorModel) -> str:
    blob = json.dumps({"spec": model.spec, "mins": model.mins, "maxs": model.maxs,
                       "centroids": model.centroids, "guardrail": model.guardrail,
                       "risky": model.is_risky}, default=float)
    import hashlib
    return hashlib.sha256(blob.encode()).hexdigest()[:16]
