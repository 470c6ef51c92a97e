"""Documents rearranged so that a model learns to fill in their middle.

A text is cut at two unit boundaries (words or lines) and its parts are put in
the order in which a model sees them. A wavelet matrix over character classes
finds the cuts: the ranks of the classes that end a unit add up to the number
of units before any position, and bisection on that number locates the end of
the k-th unit. One matrix serves a batch of texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.texts import SLICE_ROWS, map_batches

PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
#: Character classes; LAST is the last character of a text, whatever it is.
INSIDE, WORD_END, SPACE, LINE_FEED, LAST = range(5)
CLASS_BITS = 3
UNIT_ENDS = {"words": (WORD_END, LAST), "lines": (LINE_FEED, LAST)}


class BitVector:
    """Bits with the number of ones before each position, at little more than a bit a position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, place: np.ndarray) -> np.ndarray:
        word, bit = place >> 6, (place & 63).astype(np.uint64)
        below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below)


class WaveletMatrix:
    """Ranks of the symbols of a sequence, one bit vector for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, BitVector(ones)))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, place: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each place."""
        start = np.zeros(1, np.int64)
        for bit, level in self.levels:
            if symbol >> bit & 1:
                start, place = level.zeros + level.ones(start), level.zeros + level.ones(place)
            else:
                start, place = start - level.ones(start), place - level.ones(place)
        return place - start


def character_classes(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The class of every code point; ``ends`` are the places after each text's last one."""
    space = (codes == 0x20) | (codes - np.uint32(9) < 5)
    classes = np.where(space, SPACE, INSIDE).astype(np.uint8)
    classes[:-1][space[1:] & ~space[:-1]] = WORD_END
    classes[codes == 0x0A] = LINE_FEED
    classes[ends - 1] = LAST
    return classes


class Units:
    """The units of a batch of texts: how many each has, and where the k-th ends."""

    def __init__(self, texts: list[str], unit: str = "words"):
        sizes = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        self.matrix = WaveletMatrix(character_classes(codes, self.ends[sizes > 0]), CLASS_BITS)
        self.symbols = UNIT_ENDS[unit]
        self.first = self.before(self.starts)
        self.counts = self.before(self.ends) - self.first

    def before(self, place: np.ndarray) -> np.ndarray:
        return sum(self.matrix.rank(s, place) for s in self.symbols)

    def cut(self, units: np.ndarray) -> np.ndarray:
        """For each text, the number of characters in its first ``units`` units."""
        low, high, wanted = self.starts.copy(), self.ends.copy(), self.first + units
        while (low < high).any():
            middle = (low + high) >> 1
            enough = self.before(middle) >= wanted
            low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
        return low - self.starts


def draws(seed: int, doc_id) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and doc_id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4)]


def rearrange(ids: list, texts: list[str], unit: str, share: int, suffix_first: int, seed: int) -> list[tuple]:
    """(units, form, prefix length, middle length, output) for each text."""
    numbers = np.array([draws(seed, i) for i in ids], np.int64)
    units = Units(texts, unit)
    cuts = np.sort(numbers[:, :2] % (units.counts[:, None] + 1), axis=1)
    rows = []
    for text, n, chance, order, a, b in zip(texts, units.counts.tolist(), numbers[:, 2] % 100, numbers[:, 3] % 100,
                                            units.cut(cuts[:, 0]).tolist(), units.cut(cuts[:, 1]).tolist()):
        if not text or chance >= share or any(mark in text for mark in MARKS):
            rows.append((n, "plain", None, None, text))
        elif order < suffix_first:
            rows.append((n, "spm", a, b - a, "".join((SUFFIX, text[b:], PREFIX, text[:a], MIDDLE, text[a:b]))))
        else:
            rows.append((n, "psm", a, b - a, "".join((PREFIX, text[:a], SUFFIX, text[b:], MIDDLE, text[a:b]))))
    return rows


def fill_in_middle(docs: DataFrame, unit: str = "words", share: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output): every whole text, some of them rearranged.

    ``share`` percent of the texts are rearranged, ``suffix_first`` percent of
    these with the suffix before the prefix (form ``spm``), the others as
    prefix, suffix, middle (``psm``). ``n`` is the number of units, ``words``
    (with the white space before them) or ``lines``. Empty texts and those that
    contain a mark stay as they are (``plain``), so every output can be read
    back. NULL is the empty text; a missing doc_id draws like an empty one;
    rows that share a doc_id draw alike, each for its own text.
    """
    added = T.StructType.fromDDL("n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                rows = rearrange(part.column(0).to_pylist(), [t or "" for t in part.column(1).to_pylist()],
                                 unit, share, suffix_first, seed)
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, zip(*rows), types)],
                                                 ["doc_id", *added.names])

    return map_batches(docs.select("doc_id", "text"), work, T.StructType([docs.schema["doc_id"], *added.fields]))


def restored(form, output):
    """The original text as a column, from the columns of its form and output."""
    parts = F.split(output, "<[PSM]>", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def fill_in_middle_digests(rearranged: DataFrame) -> DataFrame:
    """What :func:`fill_in_middle` returns, with digests of the output and of the text restored from it."""
    return rearranged.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                             F.sha2(restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"))
