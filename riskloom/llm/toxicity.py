"""Toxic documents by a classifier chain.

Linear models predict the categories one after another, each from the words of
a document and the probabilities of the categories before it. In training,
these probabilities come from models that haven't seen the document (out of
fold), so that later models learn to trust them as far as they deserve.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.texts import filter_texts, map_batches, map_texts, staged

#: Labels say only whether a document is toxic. A toxic one with a word of a list counts as of that category in training.
CATEGORY_WORDS = {
    "insult": {"clown", "dumb", "fool", "idiot", "loser", "moron", "stupid"},
    "contempt": {"disgusting", "filth", "garbage", "pathetic", "scum", "trash", "worthless"},
}
CATEGORIES = (*CATEGORY_WORDS, "toxic")
WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5)
CACHED_WORDS = 400_000
EMPTY_TEXTS = 20


def word_features(word: str) -> list[str]:
    """The word and its stems, which inflected forms share."""
    return [word, *(word[:k] + "-" for k in PREFIXES if len(word) >= k)]


def words_in(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.03, steps: int = 25) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method, the intercept (unpenalised) last."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = probability(x @ w)
        change = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += np.clip(change, -5, 5)
        if np.abs(change).max() < 1e-4:
            break
    return w


def probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


@dataclass
class Chain:
    """One weight vector for each category: features, earlier categories, intercept."""

    features: list[str]
    weights: list[np.ndarray]

    @classmethod
    def fit(cls, features: list[str], x: np.ndarray, labels: np.ndarray, folds: int = 5) -> "Chain":
        """``x``: a row of 0 and 1 for each document; ``labels``: a column of 0 and 1 for each category."""
        fold, weights = np.arange(len(x)) % folds, []
        for y in labels.T:
            weights.append(fit_logistic(x, y))
            unseen = np.zeros(len(x))
            for k in range(folds if len(weights) < labels.shape[1] else 0):
                out = fold == k
                w = fit_logistic(x[~out], y[~out])
                unseen[out] = probability(x[out] @ w[:-1] + w[-1])
            x = np.column_stack([x, unseen])
        return cls(features, weights)

    def predict(self, present: frozenset[int]) -> tuple[float, ...]:
        """Each category's probability for a document with these features."""
        at, n, earlier = list(present), len(self.features), []
        for w in self.weights:
            earlier.append(float(probability(w[at].sum() + w[n:-1] @ np.array(earlier) + w[-1])))
        return tuple(earlier)

    def scorer(self):
        """A function of a text that gives what :meth:`predict` does."""
        number, known, results = {f: i for i, f in enumerate(self.features)}, _Known(), {}
        known.number = number

        def score(text: str) -> tuple[float, ...]:
            present = frozenset().union(*map(known.__getitem__, words_in(text)))
            if present not in results:
                if len(results) >= CACHED_WORDS:
                    results.clear()
                results[present] = self.predict(present)
            return results[present]

        return score


class _Known(dict):
    """The numbers of a word's features, by word; forgets everything when it is full."""

    number: dict[str, int]

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = tuple(self.number[f] for f in word_features(word) if f in self.number)
        return found


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, max_features: int = 250) -> Chain:
    """Fit a chain to at most ``max_rows`` labelled documents, chosen by a hash of doc_id.

    Its features are the ``max_features`` words and stems most typical of the
    toxic ones. Labels other than 0 and 1 and ids without a document are
    ignored; an id with several labels is toxic if one says so. Without any
    toxic document the chain finds none.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    sample = staged(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
                    .select("doc_id", "toxic", F.coalesce("text", F.lit("")).alias("text")), "toxicity_sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(), Counter()
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[toxic].update({f for w in words_in(text) for f in word_features(w)})
            found = list(counts[1])
            yield pa.RecordBatch.from_pydict({"feature": pa.array(found, pa.string()),
                                              "toxic": pa.array([counts[1][f] for f in found], pa.int64()),
                                              "clean": pa.array([counts[0][f] for f in found], pa.int64())})

    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    seen = map_batches(sample.select("toxic", "text"), count,
                       T.StructType.fromDDL("feature string, toxic bigint, clean bigint"))
    share = (F.col("toxic") + F.col("clean")) / (toxic + clean or 1)
    lift = (F.col("toxic") / (toxic or 1) - F.col("clean") / (clean or 1)) / F.sqrt(share * (1.001 - share))
    features = [r.feature for r in seen.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                .where(F.col("toxic") > 1).orderBy(lift.desc(), "feature").limit(max_features).collect()]
    number = {f: i for i, f in enumerate(features)}

    def start():
        def run(texts: list[str]) -> list[tuple]:
            rows = []
            for words in map(words_in, texts):
                present = {number[f] for w in words for f in word_features(w) if f in number}
                rows.append((sorted(present), [int(not words.isdisjoint(x)) for x in CATEGORY_WORDS.values()]))
            return rows
        return run

    rows = map_texts(sample, start, {"present": "array<int>", "hints": "array<int>"},
                     ("doc_id", "toxic")).orderBy("doc_id").collect()
    # A few empty texts, which are clean, keep a chain with few labels or none from blaming anybody.
    x, y = np.zeros((len(rows) + EMPTY_TEXTS, len(features))), np.zeros((len(rows) + EMPTY_TEXTS, len(CATEGORIES)))
    for i, row in enumerate(rows):
        x[i, row.present] = 1
        y[i] = [*(hint * row.toxic for hint in row.hints), row.toxic]
    return Chain.fit(features, x, y)


def toxicity(docs: DataFrame, chain: Chain, threshold: float = 0.3) -> DataFrame:
    """(doc_id, p_<category> ..., toxic) for every document; toxic if the last category's probability exceeds ``threshold``.

    The last category is toxicity as a whole. NULL and empty texts get the
    probabilities of a text without any telling word; repeated rows stay repeated.
    """
    def start():
        score = chain.scorer()
        return lambda texts: [(*p, p[-1] > threshold) for p in map(score, texts)]

    return map_texts(docs, start, {**{f"p_{c}": "double" for c in CATEGORIES}, "toxic": "boolean"})


def without_toxic(docs: DataFrame, chain: Chain, threshold: float = 0.3) -> DataFrame:
    """The documents, with all their columns, that :func:`toxicity` doesn't call toxic."""
    def start():
        score = chain.scorer()
        return lambda texts: [score(t)[-1] <= threshold for t in texts]

    return filter_texts(docs, start)
