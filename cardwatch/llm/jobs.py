"""The operators applied to the tables of a data folder, one job each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.llm import (
    bpe, classifier, collocations, exact, fm_index, packing, positional_index, quality_rules, run_length_index, secret_scan,
    simhash, source_divergence, urls,
)
from cardwatch.llm.common import read_documents


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages of 35 words or more that occur more than once."""
    return fm_index.remove_repeated_passages(read_documents(spark, tables_dir))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, symbol, line and repetition measures of each document, and whether it passes the rules."""
    return quality_rules.quality_rules(read_documents(spark, tables_dir))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of each document and digests of its token ids and of the text decoded from them."""
    return bpe.encode_documents(read_documents(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences packed from all documents."""
    return packing.pack_documents(read_documents(spark, tables_dir))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of each document and the class of near duplicates it belongs to."""
    return simhash.near_duplicates(read_documents(spark, tables_dir))


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in each document, with those that a single owner has."""
    return secret_scan.scan_secrets(read_documents(spark, tables_dir))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the strings of 400 bytes or more that occur more than once."""
    return run_length_index.remove_repeated_bytes(read_documents(spark, tables_dir))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that decided."""
    return urls.filter_urls(spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet"))


def equal_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to and the document that stays."""
    return exact.exact_duplicates(read_documents(spark, tables_dir))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of each document as scored by a classifier trained on the labelled ones."""
    return classifier.train_and_score(read_documents(spark, tables_dir), read_labels(spark, tables_dir))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words meet far more often than chance would have it."""
    return collocations.collocations(read_documents(spark, tables_dir))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain passages of benchmark items, and how many of their words."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return positional_index.contamination(read_documents(spark, tables_dir), items)


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in vocabulary, and the terms that mark each of them."""
    return source_divergence.source_divergence(read_documents(spark, tables_dir))
