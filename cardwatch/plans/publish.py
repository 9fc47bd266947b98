"""Publishing the history to the transactions topic, and the object-store round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.operators import lake as L
from cardwatch.operators.publish import history_messages, write_messages_text
from cardwatch.operators.training import load_model, train_full
from cardwatch.session import Workspace
from cardwatch.sources.tables import HISTORY, LAKE, read_table


def publish_history_messages(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write every history row as a message text into a folder; returns the messages written."""
    folder = folder or Workspace(spark, "publish_history_messages").path("topic")
    write_messages_text(history_messages(read_table(spark, tables_dir, HISTORY)), folder)
    return spark.read.text(folder)


def object_store_io(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Write the history, the lake and a forest trained on the stored history to a store URI, and read all back.

    ``store`` is an ``s3a://bucket/prefix`` URI on a session built with
    ``cardwatch.sources.object_store.s3a_settings()``; without one, the shared
    checkpoint folder stands in, through the same Hadoop file system calls.
    Returns per table the rows written and read back, and for the model its tree nodes.
    """
    store = store or Workspace(spark, "object_store_io").path("store")
    history = read_table(spark, tables_dir, HISTORY)
    history.write.mode("errorifexists").parquet(f"{store}/history")
    lake = read_table(spark, tables_dir, LAKE).select(*L.LAKE_COLUMNS)
    lake.hint("rebalance", S.INGEST_HOUR).write.partitionBy(S.INGEST_HOUR).parquet(f"{store}/lake")
    fitted = train_full(spark.read.parquet(f"{store}/history"), f"{store}/model").model
    loaded = load_model(spark, f"{store}/model")
    counts = [
        ("txn_history", history.count(), spark.read.parquet(f"{store}/history").count()),
        ("lake_archive", lake.count(), spark.read.parquet(f"{store}/lake").count()),
        ("model", fitted.stages[-1].totalNumNodes, loaded.stages[-1].totalNumNodes),
    ]
    return spark.createDataFrame(counts, "table string, rows_written bigint, rows_read bigint").withColumn(
        "location", F.lit(store)
    )
