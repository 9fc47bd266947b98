"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before it kept. Its result is
written to the shared folder and read again, so a lost machine costs at most
the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.llm import classifier, exact, packing, secret_scan, simhash
from cardwatch.llm.common import read_documents, saved
from cardwatch.llm.jobs import read_labels


def keep_good_pages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects: junk and toxic text."""
    return classifier.drop_low_quality(docs, classifier.train(docs, read_labels(spark, sf_dir)))


def drop_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact.drop_exact_duplicates(docs)


def drop_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates: three-word shingles, at most two bits apart."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=2)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_pages),
    ("exact_dedup", drop_equal_texts),
    ("simhash_near_dedup", drop_similar_texts),
    ("secret_scans", redact_credentials),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
