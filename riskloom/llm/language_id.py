"""The languages of a text, inferred as a mixture.

Every language is a distribution over character n-grams. A document is taken
for a mixture of languages: expectation-maximisation finds the proportions
under which its n-grams are likeliest, and a penalty for each language decides
how many it really has. So a page in two languages is reported as such, and a
few foreign words don't make a second language.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.texts import map_batches, map_texts

UNDETERMINED = "und"
BUCKETS = 1 << 15
BLOCK = 1 << 20
LETTER = regex.compile(r"\p{L}")
_SPREAD = np.uint32(2654435761)


@cache
def in_words() -> np.ndarray:
    """For every code point, whether it is a letter or a mark on one."""
    return np.array([c.isalpha() or unicodedata.category(c)[0] == "M" for c in map(chr, range(0x110000))])


def gram_counts(text: str) -> np.ndarray:
    """How often each bucket of pairs and triples of letters occurs in the text, counted block by block.

    What lies between two words counts as one space.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    letters = in_words()[codes]
    kept = letters.copy()
    kept[0] = True
    kept[1:] |= letters[:-1]
    codes = np.where(letters, codes, np.uint32(32))[kept]
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(codes) - 1, BLOCK):
        one = codes[at:at + BLOCK + 2]
        two = one[:-1] * _SPREAD + one[1:]
        mixed = np.concatenate([two[:BLOCK], (two[:-1] ^ two[:-1] >> np.uint32(15)) * _SPREAD + one[2:]]) * _SPREAD
        counts += np.bincount((mixed ^ mixed >> np.uint32(16)) & np.uint32(BUCKETS - 1), minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    """Languages and the log-probability of every n-gram bucket (rows) in each (columns)."""

    languages: list[str]
    logs: np.ndarray

    @classmethod
    def fit(cls, counts: dict[str, np.ndarray], smoothing: float = 0.5) -> "LanguageModel":
        languages = sorted(counts)
        table = np.array([counts[name] for name in languages], float).reshape(-1, BUCKETS).T + smoothing
        return cls(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def fit_shares(table: np.ndarray, weights: np.ndarray, steps: int) -> tuple[np.ndarray, float]:
    """The proportions of the columns under which the weighted rows are likeliest, and their log-likelihood.

    Each step shares every n-gram out among the languages by their present
    proportions and likelihoods, then takes the sums as new proportions.
    """
    shares = np.full(table.shape[1], 1 / table.shape[1], np.float32)
    total = weights.sum()
    for _ in range(steps):
        shares *= (weights / (table @ shares)) @ table / total
    return shares, float(weights @ np.log(table @ shares))


def infer_shares(model: LanguageModel, counts: np.ndarray, steps: int = 15, penalty: float = 3.0) -> np.ndarray:
    """The proportions of the languages (0 for most) in a text with these n-gram counts.

    Languages join the text's set from the likeliest down, as long as the
    log-likelihood grows by more than ``penalty`` times the logarithm of the
    text's length.
    """
    grams = np.flatnonzero(counts)
    weights, logs = counts[grams].astype(np.float32), model.logs[grams]
    # Likelihoods relative to the n-gram's best language don't underflow and have the same optimum.
    table = np.exp(logs - logs.max(axis=1, keepdims=True))
    price = penalty * np.log(weights.sum() + 1)
    shares, limit = fit_shares(table, weights, steps)
    order = np.argsort(-shares, kind="stable")
    chosen, best, fit = order[:1], np.ones(1, np.float32), float(weights @ np.log(table[:, order[0]]))
    while len(chosen) < len(order) and limit - fit > price:  # no set is likelier than that of all languages
        more = order[:len(chosen) + 1]
        shares, more_fit = fit_shares(table[:, more], weights, steps)
        if more_fit - fit <= price:
            break
        chosen, best, fit = more, shares, more_fit
    found = np.zeros(len(order))
    found[chosen] = best
    return found


def train(docs: DataFrame, rows_per_language: int = 2_000) -> LanguageModel:
    """Learn each value of ``lang`` from at most ``rows_per_language`` texts, chosen by a hash of doc_id.

    Rows without lang, text or doc_id teach nothing.
    """
    known = docs.select("doc_id", "lang", "text").where("doc_id IS NOT NULL AND lang IS NOT NULL AND text IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (known.select("doc_id", "lang").distinct().withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= rows_per_language).select("doc_id", "lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if LETTER.search(text):
                    found[lang] += gram_counts(text)
        for lang, counts in found.items():
            bucket = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(bucket)), "bucket": pa.array(bucket, pa.int32()),
                                              "n": pa.array(counts[bucket], pa.int64())})

    counted = map_batches(known.join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text"), count,
                          T.StructType.fromDDL("lang string, bucket int, n bigint"))
    table: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
    for lang, buckets, n in (counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).groupBy("lang")
                             .agg(F.collect_list("bucket"), F.collect_list("n")).collect()):
        table[lang][buckets] = n
    return LanguageModel.fit(table)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, languages, shares) of every whole text.

    ``languages`` are those that the text is found to have, the largest share
    first (ties by name), and ``lang_pred`` and ``score`` are the first and its
    share. Texts without any letter, NULL among them, are ``und`` alone, with
    score 0, and so is every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        known = shared.value

        def run(texts: list[str]) -> list[tuple]:
            rows = []
            for text in texts:
                ranked = [(0.0, UNDETERMINED)]
                if known.languages and LETTER.search(text):
                    shares = np.minimum(infer_shares(known, gram_counts(text)), 1).tolist()
                    ranked = sorted((-share, name) for share, name in zip(shares, known.languages) if share > 0)
                rows.append((ranked[0][1], -ranked[0][0], [name for _, name in ranked], [-share for share, _ in ranked]))
            return rows

        return run

    return map_texts(docs, start, {"lang_pred": "string", "score": "double", "languages": "array<string>", "shares": "array<double>"})
