"""The whole corpus pipeline on small tables, ordinary and odd ones."""

import os
from collections import Counter

import corpus_pipeline
from riskloom.llm import bpe, decontamination, toxicity
from riskloom.llm.jobs import read_table


def test_documents_become_token_ids(spark, small_dir):
    docs = {r.doc_id: r for r in read_table(spark, small_dir, "documents").collect()}
    codec = bpe.Codec(bpe.read_ranks())
    out = corpus_pipeline.run(spark, small_dir)
    assert out.columns == ["doc_id", "lang", "source", "ids"]
    texts = {r.doc_id: codec.decode(r.ids).decode() for r in out.collect()}
    assert out.count() == len(texts) > len(docs) / 2
    same = [i for i, t in texts.items() if t == docs[i].text]
    assert len(same) > 0.8 * len(texts) and len({texts[i] for i in texts}) == len(texts)  # the others have personal data
    benchmark = read_table(spark, small_dir, "benchmark")
    hit = {r.doc_id for r in decontamination.contamination(read_table(spark, small_dir, "documents"), benchmark).where("contaminated").collect()}
    chain = toxicity.train(read_table(spark, small_dir, "documents"), read_table(spark, small_dir, "labels"))
    toxic = {r.doc_id for r in toxicity.toxicity(read_table(spark, small_dir, "documents"), chain).where("toxic").collect()}
    assert hit and toxic and not texts.keys() & (hit | toxic)


def test_odd_documents_pass_once(spark, small_dir, odd_docs, tmp_path):
    for name in ("labels", "benchmark"):
        os.symlink(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    ids = Counter(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert ids and set(ids) <= {r.doc_id for r in odd_docs.collect()} and ids[1] <= 1
