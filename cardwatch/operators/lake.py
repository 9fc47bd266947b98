"""Operators over archived transactions: hour ranges, backfill, dedup, snapshots, JSON.

``lake_store`` holds the layout of a lake with several writers. An export of a
lake is a flat table with the same columns; both are read by filtering on
``ingest_hour``, which prunes folders or row groups.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.functions.json_write import integer_text, number_text, object_text, string_text
from cardwatch.operators.history import finite_rows
from cardwatch.operators.lake_store import write_unit
from cardwatch.operators.rules import rule_filter

LAKE_COLUMNS = S.TRANSACTION_FIELDS + [S.INGEST_HOUR]


def hour_range(df: DataFrame, first_hour: str | None = None, last_hour: str | None = None) -> DataFrame:
    """Rows whose ``ingest_hour`` lies in the inclusive range; text order is time order."""
    h = F.col(S.INGEST_HOUR)
    if first_hour is not None:
        df = df.where(h >= F.lit(first_hour))
    if last_hour is not None:
        df = df.where(h <= F.lit(last_hour))
    return df


def read_lake(spark: SparkSession, path: str, first_hour: str | None = None, last_hour: str | None = None) -> DataFrame:
    """Rows of a flat lake export (all 32 columns) archived within the hour range."""
    df = spark.read.parquet(path)
    return hour_range(df, first_hour, last_hour).select(*LAKE_COLUMNS)


def as_lake_rows(history: DataFrame, ingest_hour: str) -> DataFrame:
    """History rows in the lake schema under one ingest hour; values unchanged, label as int."""
    return history.select(
        *[F.col(c).cast("double").alias(c) for c in S.NUMERIC_FIELDS],
        F.col(S.LABEL).cast("int").alias(S.LABEL),
        F.lit(ingest_hour).alias(S.INGEST_HOUR),
    )


def backfill_history(history: DataFrame, lake_path: str, ingest_hour: str = "2026-03-01--00") -> None:
    """Append the history to a shared lake under ``ingest_hour``; other rows stay untouched."""
    write_unit(as_lake_rows(history, ingest_hour), lake_path, f"backfill-{uuid.uuid4().hex}")


def lake_dedup(df: DataFrame) -> DataFrame:
    """One row per distinct transaction (31 fields, null and NaN matching themselves).

    Keeps the earliest ``ingest_hour`` and counts the copies. Grouping uses
    partial aggregation, so a heavily replayed row is reduced map-side.
    """
    return df.groupBy(*S.TRANSACTION_FIELDS).agg(
        F.min(S.INGEST_HOUR).alias(S.INGEST_HOUR), F.count(F.lit(1)).alias("copies")
    )


def retrain_snapshot(df: DataFrame, first_hour: str | None = None, last_hour: str | None = None) -> DataFrame:
    """Rows usable for training: 29 finite features and a label of 0 or 1."""
    rows = finite_rows(hour_range(df, first_hour, last_hour))
    return rows.where(F.col(S.LABEL).isin(0, 1)).select(*S.FEATURES, S.LABEL)


def lake_rule_alerts(
    df: DataFrame, threshold: float = S.AMOUNT_THRESHOLD, first_hour: str | None = None, last_hour: str | None = None
) -> DataFrame:
    return rule_filter(hour_range(df, first_hour, last_hour), threshold)


def lake_json_text(columns: Sequence[str] = LAKE_COLUMNS):
    """JSON object text of a lake row: every key present, null as null, NaN and infinities bare."""
    pairs = []
    for c in columns:
        if c == S.LABEL:
            pairs.append((c, integer_text(F.col(c))))
        elif c == S.INGEST_HOUR:
            pairs.append((c, string_text(F.col(c))))
        else:
            pairs.append((c, number_text(F.col(c))))
    return object_text(pairs)


def encode_rows_json(df: DataFrame) -> DataFrame:
    return df.select(lake_json_text().alias("value"))


def hourly_partition_counts(df: DataFrame) -> DataFrame:
    """Rows per ``ingest_hour``."""
    return df.groupBy(S.INGEST_HOUR).agg(F.count(F.lit(1)).alias("rows"))
