"""Language identification: accuracy on documents it hasn't learned from, and mixtures made of two languages."""

import numpy as np
from pyspark.sql import functions as F

from riskloom.llm.language_id import BUCKETS, BLOCK, LanguageModel, gram_counts, identify_languages, infer_shares, train

HELD_OUT = "crc32(string(doc_id)) % 3 = 1"


def test_held_out_accuracy(documents):
    model = train(documents.where(f"NOT {HELD_OUT}"))
    rows = identify_languages(documents.where(HELD_OUT), model).join(documents.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) > 0.97 * len(rows)
    assert all(0 <= r.score <= 1 and r.score == max(r.shares) and r.lang_pred == r.languages[0] for r in rows)


def test_texts_in_two_languages(spark, documents):
    model = train(documents)
    texts = {lang: "\n".join(r.text for r in documents.where((F.col("lang") == lang) & (F.length("text") > 200)).orderBy("doc_id").limit(20).collect())
             for lang in ("de", "fr")}
    mixed = spark.createDataFrame([(1, texts["de"][:4000]), (2, texts["de"][:3000] + texts["fr"][:3000]), (3, texts["de"][:1500] + texts["fr"][:4500])],
                                  "doc_id bigint, text string")
    found = {r.doc_id: r for r in identify_languages(mixed, model).collect()}
    assert found[1].languages == ["de"]
    assert set(found[2].languages) == {"de", "fr"} and abs(found[2].score - 0.5) < 0.1
    assert found[3].languages == ["fr", "de"] and abs(found[3].score - 0.75) < 0.1


def test_proportions_maximise_the_likelihood():
    rng = np.random.default_rng(3)
    model = LanguageModel.fit({"x": rng.integers(0, 9, BUCKETS) * (np.arange(BUCKETS) < 60), "y": rng.integers(0, 9, BUCKETS) * (np.arange(BUCKETS) < 90)})
    counts = [rng.integers(0, 40, BUCKETS) * (np.arange(BUCKETS) < 90) for _ in range(5)]
    found = [infer_shares(model, c, steps=2000) for c in counts]
    grid = np.linspace(0, 1, 2001)
    table = np.exp(model.logs.astype(float))
    for c, shares in zip(counts, found):
        fits = [(c * np.log(table @ np.array([g, 1 - g]))).sum() for g in grid]
        assert abs(grid[int(np.argmax(fits))] - shares[0]) < 0.002


def test_long_texts_count_like_short_ones():
    times = BLOCK // 9
    whole = gram_counts("Größe ist relativ, " * times)
    length = len(" größe ist relativ") * times + 1
    assert length > BLOCK and whole.sum() == 2 * length - 3
    few = gram_counts("Größe ist relativ, " * 3)
    assert (np.flatnonzero(whole) == np.flatnonzero(few)).all()


def test_odd_texts_and_no_knowledge(odd_docs, no_docs):
    known = train(odd_docs)
    assert known.languages == ["en"]
    for r in identify_languages(odd_docs.withColumn("score", F.lit("x")), known).collect():
        assert (r.lang_pred, r.score) in {("und", 0.0), ("en", 1.0)}
    assert identify_languages(no_docs, known).count() == 0
    nothing = train(no_docs)
    assert {tuple(r)[1:3] for r in identify_languages(odd_docs, nothing).collect()} == {("und", 0.0)}
