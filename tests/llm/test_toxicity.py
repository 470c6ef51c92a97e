"""The classifier chain on documents that it wasn't trained on."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import toxicity


def test_held_out_accuracy(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0
    chain = toxicity.train(docs, labels.where(~held))
    rows = toxicity.toxicity(docs, chain).join(labels.where(held).select("doc_id", F.col("toxic").alias("label")), "doc_id").collect()
    caught = [r.toxic for r in rows if r.label == 1]
    blamed = [r.toxic for r in rows if r.label == 0]
    # About a tenth of the rows that are labelled toxic have nothing toxic in them.
    assert len(caught) > 50 and np.mean(caught) > 0.85 and np.mean(blamed) < 0.005
    assert toxicity.without_toxic(docs, chain).count() == toxicity.toxicity(docs, chain).where("not toxic").count()


def test_later_models_use_earlier_categories():
    rng = np.random.default_rng(0)
    first = rng.random(2000) < 0.3
    x = np.column_stack([np.where(rng.random(2000) < 0.9, first, ~first), rng.random(2000) < 0.5]).astype(float)
    chain = toxicity.Chain.fit(["a", "b"], x, np.column_stack([first, first]).astype(float))
    assert [len(w) for w in chain.weights] == [3, 4]
    assert chain.predict(frozenset({0}))[1] > 0.5 > chain.predict(frozenset())[1]


@pytest.mark.parametrize("labelled", [[], [(1, 0, 0), (None, 1, 1), (99, 1, 1), (3, 1, None)], [(3, 0, 1), (3, 0, 0), (4, 0, 1)]])
def test_odd_rows(spark, odd_docs, no_docs, labelled):
    labels = spark.createDataFrame(labelled, "doc_id bigint, quality int, toxic int")
    chain = toxicity.train(odd_docs, labels)
    for docs in (odd_docs, no_docs):
        rows = toxicity.toxicity(docs, chain).collect()
        assert len(rows) == docs.count() and all(0 <= r.p_toxic <= 1 for r in rows)
        assert toxicity.without_toxic(docs, chain).columns == docs.columns
    assert toxicity.train(no_docs, labels).predict(frozenset())[-1] <= 0.3
