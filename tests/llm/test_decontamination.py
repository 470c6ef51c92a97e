"""Benchmark passages against comparing every window with every place."""

import hashlib
import random
import re
from collections import Counter

from riskloom.llm import decontamination as dc

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _expected(docs, items, window=10):
    out = Counter()
    for doc_id, text in docs:
        words, hit, found = _words(text), set(), set()
        for item, pattern in items:
            pattern = _words(pattern)
            size = min(window, len(pattern))
            windows = {tuple(pattern[i:i + size]) for i in range(len(pattern) - size + 1)} if pattern else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
        ids = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[doc_id, len(words), len(hit), len(found), ids, bool(hit)] += 1
    return out


def test_documents_match_brute_force(spark, small_dir, documents):
    benchmark = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    want = _expected([(r.doc_id, r.text) for r in documents.collect()], [(r.item_id, r.text) for r in benchmark.collect()])
    assert any(row[-1] for row in want)
    assert Counter(map(tuple, dc.contamination(documents, benchmark).collect())) == want


def test_few_words_in_many_combinations(spark, odd_docs, no_docs):
    # Made-up texts over a tiny vocabulary, so that windows overlap and nearly match in every way.
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice(["A", "b", "é"]) for _ in range(n))
    items = [(i, text(rng.randrange(1, 16))) for i in range(12)] + [(2, text(11)), (50, None), (51, ""), (None, "a")]
    docs = [(i, text(rng.randrange(200))) for i in range(40)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    named = [x for x in items if x[0] is not None]
    for frame in (spark.createDataFrame(docs, "doc_id bigint, text string"), odd_docs, no_docs):
        want = _expected([(r.doc_id, r.text) for r in frame.collect()], named)
        assert Counter(map(tuple, dc.contamination(frame, benchmark).collect())) == want
        hits = dc.benchmark_hits(frame, benchmark, block_chars=20).collect()
        assert Counter((r.doc_id, len(r["items"])) for r in hits) == Counter(
            row[0:4:3] for row in want.elements())
        clean = dc.without_contaminated(frame, benchmark)
        assert clean.columns == frame.columns and clean.count() == sum(n for row, n in want.items() if not row[-1])


def test_empty_benchmark(odd_docs, spark):
    found = dc.contamination(odd_docs, spark.createDataFrame([], "item_id bigint, text string"))
    assert found.where("contaminated").count() == 0 and found.count() == odd_docs.count()
