"""Quality rules with thresholds that adapt to each language and source.

Besides two fixed rules, a document is judged by how unusual its measures are
for its language and source. Quantile sketches, which merge across tasks,
give each group's middle and spread; joining these to the documents filters
them. All of it is Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.texts import staged

WHITE = "\x20\x09\x0A\x0B\x0C\x0D"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3
#: How many times the distance between its group's quartiles a measure may lie from the middle.
SPREAD = 8.0
#: Each measure and the least distance from the middle that can count as unusual, for groups in which most documents are alike.
MEASURES = {"chars_per_word": 1.0, "symbols_per_word": 0.2, "repeated_lines": 0.6, "repeated_words": 0.4}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` has it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a window of three that occurs at least twice."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS),
                          lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW_WORDS))))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW_WORDS)),
                                                         F.lit(WINDOW_WORDS)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda w, i: (w["hash"] == F.get(ordered, i - 1)["hash"])
                         | (w["hash"] == F.get(ordered, i + 1)["hash"]))
        return _let(F.sort_array(F.transform(twice, lambda w: w["at"])), covered)

    def count(hashes: Column) -> Column:
        located = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(F.sort_array(located), repeats))

    return F.when(F.size(words) < WINDOW_WORDS, 0).otherwise(_let(windows, count))


def text_measures(docs: DataFrame, keep: tuple[str, ...] = ("doc_id", "lang", "source")) -> DataFrame:
    """The ``keep`` columns and n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words of every whole text."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+", -1))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    without = lambda characters: F.length(F.translate(text, characters, ""))
    counted = _let(words, lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    lined = _let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    return docs.select(*keep, counted.alias("w"), lined.alias("l"), without(WHITE).alias("word_chars"),
                       (F.length(text) - without(SYMBOLS)).alias("n_symbols")).select(
        *keep, *(F.col(c).cast("bigint").alias(c.split(".")[-1]) for c in
                 ("w.n_words", "word_chars", "n_symbols", "l.n_lines", "l.n_dup_lines", "w.n_repeat_words")))


def _measures() -> dict[str, Column]:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {"chars_per_word": F.col("word_chars") / words, "symbols_per_word": F.col("n_symbols") / words,
            "repeated_lines": F.col("n_dup_lines") / lines, "repeated_words": F.col("n_repeat_words") / words}


def group_limits(measured: DataFrame, spread: float = SPREAD) -> DataFrame:
    """(lang, source, <measure>_low, <measure>_high ...) from a sketch of each measure in each group.

    The limits lie ``spread`` times the distance between the quartiles from the
    median, and never closer to it than the measure's least distance.
    """
    sketches = measured.groupBy("lang", "source").agg(
        *(F.kll_sketch_agg_double(value.cast("double")).alias(name) for name, value in _measures().items()))
    quartiles = sketches.select("lang", "source", *(
        F.kll_sketch_get_quantile_double(name, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(name) for name in MEASURES))
    limits = []
    for name, least in MEASURES.items():
        q = F.col(name)
        away = F.greatest(spread * (q[2] - q[0]), F.lit(least))
        limits += (q[1] - away).alias(f"{name}_low"), (q[1] + away).alias(f"{name}_high")
    return quartiles.select("lang", "source", *limits)


def judge_quality(docs: DataFrame, spread: float = SPREAD, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept) for every document.

    A document fails the fixed rules with fewer than ``least_words`` words or
    more than ``most_repeated`` per cent repeated ones. Others are kept unless
    a measure lies beyond the limits of their language and source; the limits
    come from all documents that pass the fixed rules. NULL and empty texts
    have no words; a NULL language or source is a group like any other;
    repeated rows stay repeated.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    measured = staged(text_measures(docs).withColumn("base_failed", failed), "text_measures")
    limits = group_limits(measured.where(~F.col("base_failed")), spread).withColumnsRenamed(
        {"lang": "of_lang", "source": "of_source"})
    usual = F.lit(True)
    for name, value in _measures().items():
        usual &= value.between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"))
