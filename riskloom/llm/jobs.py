"""The operators of this package on the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (bpe, decontamination, fill_in_middle, language_id, pii, quality, secret_scan, simhash, token_counts,
                          toxicity)
from riskloom.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document has e-mail and IP addresses, card and phone numbers."""
    return pii.pii_spans(read_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability for every category of toxicity."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.toxicity(docs, toxicity.train(docs, read_table(spark, data_dir, "labels")))


def secrets_by_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document has secrets, and how many of them look live or copied."""
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash and the group of near duplicates that it belongs to."""
    return simhash.simhash_groups(read_table(spark, data_dir, "documents"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality measures and whether it is kept."""
    return quality.judge_quality(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each document's words lie in passages of the benchmark."""
    return decontamination.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's size in tokens."""
    return token_counts.token_counts(read_table(spark, data_dir, "documents"), token_counts.read_tokenizer())


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of what they decode to."""
    return bpe.round_trip_digests(read_table(spark, data_dir, "documents"), bpe.read_ranks())


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document is cut for fill-in-the-middle training, with digests of the result and of the text read back."""
    return fill_in_middle.fill_in_middle_digests(fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The languages of each document, learned from two thirds of the documents; ``held_out`` marks the last third."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    found = language_id.identify_languages(docs, language_id.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages", "shares")
