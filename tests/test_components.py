"""Connected components against a plain union-find."""

import random

from riskloom.operators.components import connected_components


def _reference(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(parent)}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(1000, 1100)]
    hub = [(5000, 5000 + i) for i in range(1, 400)]
    loose = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)]
    edges = chain + hub + loose + hub[:5]
    df = spark.createDataFrame([*edges, (None, 3), (7777, 7777)], "x long, y long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _reference([(a, b) for a, b in edges if a != b])


def test_components_of_nothing(spark):
    assert connected_components(spark.createDataFrame([], "x string, y string")).count() == 0
