"""Fill-in-the-middle documents against plain Python."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from riskloom.llm.fill_in_middle import Units, WaveletMatrix, fill_in_middle, fill_in_middle_digests

WORDS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
LINES = re.compile(r"[^\n]*\n|[^\n]+")


def _expected(doc_id, text, unit=WORDS):
    text = text or ""
    units = unit.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    form, out = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 80 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return doc_id, len(units), form, len(prefix), len(middle), out


def test_wavelet_ranks():
    symbols = np.array(random.Random(1).choices(range(8), k=1000), np.uint8)
    matrix, places = WaveletMatrix(symbols, 3), np.arange(1001)
    for s in range(8):
        assert (matrix.rank(s, places) == np.concatenate([[0], np.cumsum(symbols == s)])).all()


def test_every_cut_of_a_text():
    texts = ["", "one", " two  words\n", "\n\n", "a\nb c\n d ", "\x1c \x85"]
    for unit, pattern in (("words", WORDS), ("lines", LINES)):
        units = Units(texts, unit)
        found = [pattern.findall(t) for t in texts]
        assert units.counts.tolist() == [len(f) for f in found]
        for k in range(8):
            take = np.minimum(k, units.counts)
            assert units.cut(take).tolist() == [len("".join(f[:k])) for f in found]


@pytest.mark.parametrize("table", ["documents", "odd_docs", "no_docs", "marked"])
def test_documents_and_back(request, spark, table):
    if table == "marked":  # made-up texts that hold a mark
        docs = spark.createDataFrame([(i, f"some text with <{m}> in it") for i, m in enumerate("PSMpsm" * 5)], "doc_id bigint, text string")
    else:
        docs = request.getfixturevalue(table)
    rearranged = fill_in_middle(docs)
    rows = [_expected(r.doc_id, r.text) for r in docs.collect()]
    assert Counter(map(tuple, rearranged.collect())) == Counter(rows)
    sha = lambda s: hashlib.sha256((s or "").encode()).hexdigest()
    want = Counter((*row[:5], sha(row[5]), sha(r.text)) for row, r in zip(rows, docs.collect()))
    assert Counter(map(tuple, fill_in_middle_digests(rearranged).collect())) == want


def test_lines_as_units(spark, odd_docs):
    assert Counter(map(tuple, fill_in_middle(odd_docs, unit="lines").collect())) == Counter(
        _expected(r.doc_id, r.text, LINES) for r in odd_docs.collect())
