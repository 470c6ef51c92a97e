"""From raw documents to token ids for training: filter, deduplicate, decontaminate, redact, encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import bpe, decontamination, pii, simhash, toxicity
from riskloom.llm.jobs import read_table
from riskloom.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier chain, trained on the labelled ones, doesn't reject.

    NULL and empty texts stay; repeated rows share their fate.
    """
    return toxicity.without_toxic(docs, toxicity.train(docs, read_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, of ties the one with the smallest doc_id.

    Repeated rows are duplicates, and so are all texts without words, NULL among them.
    """
    return simhash.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark.

    NULL and empty texts stay, and so does everything if the benchmark is empty.
    """
    return decontamination.without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with tags in the place of personal data; NULL stays NULL."""
    return pii.without_pii(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, lang, source and token ids of all documents; NULL and empty texts have no ids."""
    return bpe.encode_documents(docs, bpe.read_ranks(), ("doc_id", "lang", "source"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents of ``data_dir``, each to what the one before has written."""
    docs = read_table(spark, data_dir, "documents")
    path = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
