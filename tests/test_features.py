"""Feature vectors: selection, imputation, split and scaling."""

from __future__ import annotations

import pytest

from riskloom.operators import features as ft
from riskloom.operators import risk as rk

SPEC = [(0, "a", "numeric"), (1, "_200_vec_1", "numeric"), (2, "b", "numeric")]


def _rows(spark):
    return spark.createDataFrame([("x", 1.0, [9.0, 4.0], None), ("y", 3.0, [9.0, None], 7.0), ("z", 2.0, [9.0, 0.0], 7.0)],
                                 "key string, a double, vec array<double>, b double")


def test_features_follow_the_spec_and_missing_columns_fail(spark):
    got = {r.key: r.features for r in ft.select_features(_rows(spark), SPEC).collect()}
    assert got == {"x": [1.0, 4.0, None], "y": [3.0, None, 7.0], "z": [2.0, 0.0, 7.0]}
    with pytest.raises(ValueError, match="'c' is missing"):
        ft.select_features(_rows(spark), [*SPEC, (3, "c", "numeric")])


def test_scaling_uses_imputed_bounds_without_clipping(spark):
    rows = ft.select_features(_rows(spark), SPEC)
    bounds = sorted(tuple(r) for r in ft.minmax_params(rows.where("key != 'z'"), SPEC).collect())
    assert bounds == [(0, "a", 1.0, 3.0), (1, "_200_vec_1", -1.0, 4.0), (2, "b", -1.0, 7.0)]
    scaled = rows.select("key", ft.scale_expr("features", [1.0, 0.0, 7.0], [3.0, 2.0, 7.0]).alias("f")).collect()
    # A flat feature keeps its distance from the minimum.
    assert {r.key: r.f for r in scaled} == {"x": [0.0, 2.0, -8.0], "y": [1.0, -0.5, 0.0], "z": [0.5, 0.0, 0.0]}


def test_split_depends_on_the_key_alone(spark):
    keys = spark.range(20_000).selectExpr("concat('k', id) AS key")
    split = {r.key: r.split for r in ft.split_keys(keys).collect()}
    share = sum(s == "test" for s in split.values()) / len(split)
    assert abs(share - 0.25) <= 1.5 / len(split) ** 0.5 and set(split.values()) == {"train", "test"}
    some = ft.split_keys(keys.where("key LIKE '%7'").repartition(5)).collect()
    assert all(split[r.key] == r.split for r in some)
    assert any(split[r.key] != r.split for r in ft.split_keys(keys, seed=5).collect())


def test_drift_worked_case(spark):
    v = "cat_feat1"
    table = spark.createDataFrame([(v, "a", False, 5, 0.1), (v, "b", False, 3, 0.2), (v, None, True, 0, 0.1)], rk.RISK_SCHEMA)
    counts = [(v, "a", 5), (v, "b", 3), (v, "", 1), (v, "z", 1), ("cat_feat2", "a", 10)]
    stats = spark.createDataFrame(counts, "variable string, value string, counts bigint").selectExpr("*", "false AS is_unseen")
    modes = spark.createDataFrame([(x, "a") for x in ["a", "a", "b", "b", "b", "c", "c", "A", None, "unseen"]],
                                  "cat_feat1 string, cat_feat2 string")
    assert [tuple(r) for r in rk.risk_table_drift(table, stats, modes).collect()] == [(v, 10, 10, pytest.approx(0.3))]
    assert [tuple(r) for r in rk.risk_table_drift(table, stats, modes.limit(0)).collect()] == [(v, 10, 0, None)]
