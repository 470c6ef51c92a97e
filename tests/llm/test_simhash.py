"""Near-duplicate groups against comparing every pair."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
from xxhash import xxh64_intdigest

from riskloom.llm import simhash


def _print(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _parts(prints, bits=4):
    """Sets of places in ``prints`` that links connect, by breadth-first search over all pairs."""
    out, seen = [], set()
    for i in range(len(prints)):
        if i in seen:
            continue
        group, todo = {i}, [i]
        while todo:
            a = todo.pop()
            new = {b for b in range(len(prints)) if b not in group and (prints[a] ^ prints[b]).bit_count() <= bits}
            group |= new
            todo += new
        seen |= group
        out.append(group)
    return out


def _groups(rows):
    """For each group that links connect, its smallest doc_id and the (doc_id, fingerprint) of its rows (doc_id, text)."""
    prints = [_print(t) for _, t in rows]
    return [(min((rows[k][0] for k in group if rows[k][0] is not None), default=None),
             [(rows[k][0], f"{prints[k]:016x}") for k in group]) for group in _parts(prints)]


def test_groups_match_all_pairs(documents, odd_docs, no_docs):
    for docs in (documents, odd_docs, no_docs):
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        want = Counter((*row, least) for least, group in _groups(rows) for row in group)
        assert Counter(map(tuple, simhash.simhash_groups(docs).collect())) == want


def test_key_sets_cover_all_close_pairs():
    for bits in range(8):
        sets = simhash.key_positions(bits)
        assert all(any(set(s) <= set(equal) for s in sets) for equal in combinations(range(8), 8 - bits))
    assert len(simhash.key_positions(4)) < 30


def test_links_connect_what_is_close_also_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 20)
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(5)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for c in centres for _ in range(60)}
    signed = [int(v) for v in np.array(sorted(values), dtype=np.uint64).view(np.int64)]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fp bigint")).collect()
    mask = (1 << 64) - 1
    assert all(((a ^ b) & mask).bit_count() <= 4 for a, b in links)

    def parts(pairs):
        root = {v: v for v in signed}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in pairs:
            root[find(a)] = find(b)
        groups = {}
        for v in signed:
            groups.setdefault(find(v), set()).add(v)
        return sorted(map(sorted, groups.values()))

    assert parts(links) == parts((a, b) for a, b in combinations(signed, 2) if ((a ^ b) & mask).bit_count() <= 4)


def test_one_document_of_each_group_stays(documents, odd_docs, no_docs):
    for docs in (documents, odd_docs, no_docs):
        groups = [least for least, _ in _groups([(r.doc_id, r.text) for r in docs.collect()])]
        kept = simhash.without_near_duplicates(docs)
        assert kept.columns == docs.columns
        assert sorted(map(str, groups)) == sorted(str(r.doc_id) for r in kept.collect())


def test_groups_go_by_links_not_by_ids(spark):
    # Made-up texts: two unlike ones, and for each a copy with a word changed.
    first, second = (" ".join(f"{name}{i}" for i in range(400)) for name in ("left", "right"))
    near = {text: next(t for i in range(400) if 0 < (_print(t := text.replace(f"{i} ", f"{i}x ", 1)) ^ _print(text)).bit_count() <= 4)
            for text in (first, second)}
    for ids in ((7, 7, 7, 7), (None, None, None, None), (7, None, 7, 8)):
        rows = list(zip(ids, (first, near[first], second, near[second])))
        kept = [tuple(r) for r in simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()]
        assert len(kept) == 2 and set(kept) <= set(rows)
        assert len({text in (first, near[first]) for _, text in kept}) == 2
