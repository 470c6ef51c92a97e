"""Conversation tries and subtree totals against plain Python. Chat turns are made up for these tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from riskloom.llm import prefix_trie as trie
from riskloom.llm.tree_contraction import subtree_totals

TURNS = "conv_id bigint, turn bigint, role string, text string"


@pytest.mark.parametrize("shape", ["random", "chain", "star", "caterpillar", "forest", "empty"])
def test_subtree_totals(spark, shape):
    draw, n = random.Random(shape), 300
    parent = {"random": lambda i: draw.randrange(i), "chain": lambda i: i - 1, "star": lambda i: 0, "caterpillar": lambda i: max(0, i - 1 - i % 2),
              "forest": lambda i: draw.randrange(i) if draw.random() < 0.9 else None, "empty": lambda i: 0}[shape]
    above = [None] + [parent(i) for i in range(1, n)]
    depth, held = [], [draw.randrange(50) for _ in range(n)]
    for p in above:
        depth.append(0 if p is None else depth[p] + 1)
    total, size = held[:], [1] * n
    for i in reversed(range(n)):
        if above[i] is not None:
            total[above[i]] += total[i]
            size[above[i]] += size[i]
    rows = [] if shape == "empty" else [(i, above[i], depth[i], 1, held[i], "x") for i in range(n)]
    nodes = spark.createDataFrame(rows, "node bigint, parent bigint, depth bigint, size bigint, held bigint, own_held string")
    found = {r.node: (r["size"], r.held) for r in subtree_totals(nodes, ["size", "held"]).collect()}
    assert found == ({} if shape == "empty" else {i: (size[i], total[i]) for i in range(n)})


def _trie(turns, more=()):
    told = {c: [] for c in more}
    for r in sorted(turns, key=lambda r: (r[1] is not None, r[1] or 0)):
        told.setdefault(r[0], []).append((r[2] or "", r[3] or ""))
    members, children = defaultdict(list), defaultdict(set)
    for c, t in told.items():
        for d in range(len(t) + 1):
            members[tuple(t[:d])].append(c)
            if d:
                children[tuple(t[:d - 1])].add(tuple(t[:d]))
    leaves, saved, name = Counter(), Counter(), lambda node: min((c for c in members[node] if c is not None), default=None)
    for node in members:
        gain = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += gain
    return Counter((name(node), len(node), name(node[:-1]) if node else None, len(m), len(children[node]), leaves[node], saved[node], hashlib.sha256(
        ",".join(str(c) for c in sorted(c for c in m if c is not None and len(told[c]) == len(node))).encode()).hexdigest()) for node, m in members.items())


def test_small_tries(spark, monkeypatch):
    cases = {
        "copies and branches": ([(c, t, "user", "ab"[t % 2] * (t + (c % 3 == 2 and t > 1))) for c in range(40) for t in range(c % 5 + 1)], []),
        "no turns": ([(1, 0, "user", "hi"), (3, 0, "user", "hi")], [1, 2, 3, -4]),
        "odd": ([(None, 2, None, "x"), (None, None, "a", None), (5, None, "a", ""), (5, 2, "", "x"), (6, 0, "a", ""), (6, 0, "a", ""), (7, 0, "a", "")], [None, 7]),
        "only turnless": ([], [2, 1]),
        "long": ([(c, t, "user", str(min(t, 17 + c))) for c in range(3) for t in range(40)], []),
        "nothing": ([], []),
    }
    monkeypatch.setattr(trie, "BLOCK_TURNS", 7)
    monkeypatch.setattr(trie, "PIECE_IDS", 4)
    for name, (turns, more) in cases.items():
        ids = spark.createDataFrame([(c,) for c in more], "conv_id bigint")
        got = trie.prefix_trie(spark.createDataFrame(turns, TURNS), ids if more else None)
        assert Counter(map(tuple, got.collect())) == _trie(turns, more), name


def test_conversations(spark, small_dir):
    turns = spark.read.parquet(f"{small_dir}/conversations.parquet")
    assert Counter(map(tuple, trie.prefix_trie(turns).collect())) == _trie([tuple(r) for r in turns.select("conv_id", "turn", "role", "text").collect()])
