"""Benchmark passages in documents, by Wu-Manber search for many patterns at once.

The patterns are the benchmark's windows of words, and the search steps over
words. A shift table says, for the block of words at which the search stands,
how far it may move on without missing a window; where it says zero, the block
ends some window, and the windows that share this suffix are compared.
"""

from __future__ import annotations

import pickle
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.texts import BATCH_ROWS, filter_texts, map_texts

WINDOW_WORDS = 10
BLOCK_WORDS = 3
MAX_BENCHMARK_CHARS = 500_000_000
BLOCK_CHARS = 2_000_000
#: UTF-8 bytes to words: A-Z in lower case, a-z, 0-9 and all beyond ASCII as they are, the rest separates.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(FOLD).split()


class Patterns:
    """Shift table and suffix buckets for the windows of one length."""

    def __init__(self, length: int, items: list[tuple[str, list[bytes]]]):
        self.length, self.block = length, min(BLOCK_WORDS, length)
        self.widest = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list] = defaultdict(list)
        for item, words in items:
            for end in range(self.block, len(words) + 1):
                key = tuple(words[end - self.block:end])
                # The nearest window end at or after this block; blocks near the item's start lie before all ends.
                self.shifts[key] = min(max(0, length - end), self.shifts.get(key, self.widest))
                if end >= length:
                    self.buckets[key].append((item, words, end - length))

    def search(self, words: list[bytes]) -> Iterator[tuple[int, str]]:
        """(first word, item) of every occurrence of a window, from left to right."""
        end, n, block, length = self.length, len(words), self.block, self.length
        shift, widest = self.shifts.get, self.widest
        while end <= n:
            key = tuple(words[end - block:end])
            if step := shift(key, widest):
                end += step
                continue
            found = words[end - length:end]
            for item, pattern, at in self.buckets[key]:
                if pattern[at:at + length] == found:
                    yield end - length, item
            end += 1


def pattern_tables(items: list[tuple[str, str]], window_words: int = WINDOW_WORDS) -> list[Patterns]:
    """A table for each length that the windows of ``items`` (id, text) have."""
    by_length: dict[int, list[tuple[str, list[bytes]]]] = defaultdict(list)
    for item, text in items:
        if words := words_of(text):
            by_length[min(window_words, len(words))].append((item, words))
    return [Patterns(length, found) for length, found in sorted(by_length.items())]


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[bytes]:
    """The benchmark's items, packed in blocks of about ``block_chars`` characters."""
    block, size, total = [], 0, 0
    rows = benchmark.select(F.col("item_id").cast("string"), "text").dropna()
    for item, text in rows.toLocalIterator():
        block.append((item, text))
        size, total = size + len(text), total + len(text)
        if total > MAX_BENCHMARK_CHARS:
            raise ValueError("the benchmark is too large to send to every worker; search for it in parts")
        if size >= block_chars:
            yield zlib.compress(pickle.dumps(block))
            block, size = [], 0
    yield zlib.compress(pickle.dumps(block))


def _searcher(benchmark: DataFrame, window_words: int, block_chars: int):
    """What starts a search: a function of texts that gives (words, hit ranges, items) for each."""
    shared = benchmark.sparkSession.sparkContext.broadcast(list(_blocks(benchmark, block_chars)))

    def start():
        @lru_cache(maxsize=1)
        def tables(k: int) -> list[Patterns]:
            return pattern_tables(pickle.loads(zlib.decompress(shared.value[k])), window_words)

        def run(texts: list[str]) -> list[tuple]:
            split = [words_of(text) for text in texts]
            spans: list[list[tuple[int, int]]] = [[] for _ in texts]
            items: list[set[str]] = [set() for _ in texts]
            for k in range(len(shared.value)):
                for table in tables(k):
                    for i, words in enumerate(split):
                        for at, item in table.search(words):
                            spans[i].append((at, at + table.length))
                            items[i].add(item)
            return [(len(words), merged(found), sorted(ids)) for words, found, ids in zip(split, spans, items)]

        return run

    return start


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                   block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(doc_id, n_words, hits, items): each document's words that lie in benchmark windows.

    ``hits`` lists the hit ranges as first word, end, first word, end ..., in
    order and without overlap; ``items`` the ids of the items found. A window
    is ``window_words`` consecutive words of an item, or the whole item if it
    is shorter. The benchmark goes to every worker, packed and up to a fixed
    size; a worker holds the tables of ``block_chars`` characters of it at a
    time. NULL and empty documents have no words; items without id or words
    are ignored; repeated rows stay repeated.
    """
    return map_texts(docs, _searcher(benchmark, window_words, block_chars),
                     {"n_words": "bigint", "hits": "array<int>", "items": "array<string>"}, slice_rows=BATCH_ROWS)


def merged(spans: list[tuple[int, int]]) -> list[int]:
    """Starts and ends of the union of ``spans``, in order."""
    places: list[int] = []
    for start, end in sorted(spans):
        if places and start <= places[-1]:
            places[-1] = max(places[-1], end)
        else:
            places += start, end
    return places


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated) for every document.

    Rows are treated as in :func:`benchmark_hits`. ``items_sha256`` is the
    lower-case hex digest of the item ids, sorted as strings and joined by commas.
    """
    # Starts and ends alternate, so this sums up end - start.
    hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda total, place: place - total)
    return benchmark_hits(docs, benchmark, window_words).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                         block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents, with all their columns, that have no word in a benchmark window."""
    search = _searcher(benchmark, window_words, block_chars)

    def start():
        run = search()
        return lambda texts: [not hits for _, hits, _ in run(texts)]

    return filter_texts(docs, start)
