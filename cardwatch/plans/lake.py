"""Jobs over the transaction lake: range reads, dedup, snapshots, balance, rule backfill, re-scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.operators import history as H
from cardwatch.operators import lake as L
from cardwatch.operators import messages as M
from cardwatch.operators.drift import feature_drift as drift_by_day
from cardwatch.operators.forest import PREDICTION, PROBABILITY, load_forest
from cardwatch.operators.lake_store import read_units, write_unit
from cardwatch.session import Workspace
from cardwatch.sources.tables import FOREST_NODES, HISTORY, LAKE, SCALER_STATS, read_messages, read_table, table_path


# Expected results as DuckDB SQL, for the queries whose results SQL states exactly.
HOURS_IN_RANGE_SQL = """
SELECT * FROM lake_archive WHERE ingest_hour BETWEEN '2026-03-05--00' AND '2026-03-05--23'
"""

DISTINCT_TRANSACTIONS_SQL = """
SELECT Time, V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, Amount, Class, min(ingest_hour) AS ingest_hour, count(*) AS copies
FROM lake_archive GROUP BY ALL
"""

RETRAINABLE_ROWS_SQL = """
SELECT V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, Amount, Class FROM lake_archive
WHERE isfinite(V1) AND isfinite(V2) AND isfinite(V3) AND isfinite(V4) AND isfinite(V5) AND isfinite(V6) AND isfinite(V7) AND isfinite(V8) AND isfinite(V9) AND isfinite(V10) AND isfinite(V11) AND isfinite(V12) AND isfinite(V13) AND isfinite(V14) AND isfinite(V15) AND isfinite(V16) AND isfinite(V17) AND isfinite(V18) AND isfinite(V19) AND isfinite(V20) AND isfinite(V21) AND isfinite(V22) AND isfinite(V23) AND isfinite(V24) AND isfinite(V25) AND isfinite(V26) AND isfinite(V27) AND isfinite(V28) AND isfinite(Amount) AND Class IN (0, 1)
"""

HOURLY_CLASS_SHARES_SQL = """
SELECT ingest_hour, Class, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY ingest_hour) AS share
FROM lake_archive GROUP BY ingest_hour, Class
"""

LAKE_AMOUNTS_ABOVE_THRESHOLD_SQL = """
SELECT * FROM lake_archive WHERE Amount > 2000 AND NOT isnan(Amount)
"""


def _lake(spark: SparkSession, tables_dir: str, first_hour: str | None = None, last_hour: str | None = None) -> DataFrame:
    return L.read_lake(spark, table_path(tables_dir, LAKE), first_hour, last_hour)


def lake_hour_range_read(spark: SparkSession, tables_dir: str, first_hour: str = "2026-03-05--00",
                         last_hour: str = "2026-03-05--23") -> DataFrame:
    """Lake rows archived within an inclusive range of ingest hours."""
    return _lake(spark, tables_dir, first_hour, last_hour)


def encode_rows_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.encode_rows_json(_lake(spark, tables_dir))


def lake_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lake_dedup(_lake(spark, tables_dir))


def lake_retrain_snapshot(spark: SparkSession, tables_dir: str, first_hour: str | None = None,
                          last_hour: str | None = None) -> DataFrame:
    return L.retrain_snapshot(_lake(spark, tables_dir), first_hour, last_hour)


def lake_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.class_balance(_lake(spark, tables_dir), S.LABEL, by=[S.INGEST_HOUR])


def lake_rule_alerts(spark: SparkSession, tables_dir: str, threshold: float = S.AMOUNT_THRESHOLD,
                     first_hour: str | None = None, last_hour: str | None = None) -> DataFrame:
    return L.lake_rule_alerts(_lake(spark, tables_dir), threshold, first_hour, last_hour)


def lake_model_scores(spark: SparkSession, tables_dir: str, model_id: str = "sampled_100") -> DataFrame:
    """Lake rows re-scored with a frozen forest: probability and prediction per scorable row."""
    forest = load_forest(read_table(spark, tables_dir, FOREST_NODES), read_table(spark, tables_dir, SCALER_STATS), model_id)
    scored = forest.score(_lake(spark, tables_dir), keep=["Time", "Amount", S.LABEL, S.INGEST_HOUR, *S.FEATURES])
    return scored.select("Time", "Amount", S.LABEL, S.INGEST_HOUR, PROBABILITY, PREDICTION)


def lake_hourly_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the captured topic into a new lake, one partition per ingest hour, and count each partition."""
    ws = Workspace(spark, "lake_hourly_partitions")
    split = M.archive_split(read_messages(spark, tables_dir))
    write_unit(M.archived_rows(split), ws.path("lake"), "messages")
    return L.hourly_partition_counts(read_units(spark, ws.path("lake")))


def history_to_lake_backfill(spark: SparkSession, tables_dir: str, ingest_hour: str = "2026-03-01--00",
                             lake_path: str | None = None) -> DataFrame:
    """Append the history to a lake under one ingest hour; returns that partition as written."""
    lake_path = lake_path or Workspace(spark, "history_to_lake_backfill").path("lake")
    L.backfill_history(read_table(spark, tables_dir, HISTORY), lake_path, ingest_hour)
    return L.hour_range(read_units(spark, lake_path), ingest_hour, ingest_hour).select(*L.LAKE_COLUMNS)


def hourly_score_drift(spark: SparkSession, tables_dir: str, model_id: str = "sampled_100") -> DataFrame:
    """Per lake hour: rows, rows scored, mean fraud probability, alerts and alert share.

    Watches the model over the archive: a shift in the mean score or the alert
    share from hour to hour points at drift in the incoming transactions.
    """
    forest = load_forest(read_table(spark, tables_dir, FOREST_NODES), read_table(spark, tables_dir, SCALER_STATS), model_id)
    scored = forest.score(_lake(spark, tables_dir), keep=[S.INGEST_HOUR, *S.FEATURES], keep_unscorable=True)
    return scored.groupBy(S.INGEST_HOUR).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(PROBABILITY).alias("scored"),
        F.avg(PROBABILITY).alias("mean_probability"),
        F.count(F.when(F.col(PROBABILITY) > 0.5, 1)).alias("alerts"),
        F.try_divide(F.count(F.when(F.col(PROBABILITY) > 0.5, 1)), F.count(PROBABILITY)).alias("alert_share"),
    )


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature and day, how far archived transactions have drifted from the labelled history."""
    return drift_by_day(read_table(spark, tables_dir, HISTORY), _lake(spark, tables_dir))
