"""Read the named Parquet tables of a data folder.

A data folder holds one ``NAME.parquet`` per table: the labelled history
(``txn_history``), captures of the transaction and alert topics
(``txn_messages``, ``alert_messages``), the archived lake rows
(``lake_archive``) and the two frozen models (``scaler_stats``,
``forest_nodes``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.session import tune

HISTORY = "txn_history"
MESSAGES = "txn_messages"
ALERTS = "alert_messages"
LAKE = "lake_archive"
SCALER_STATS = "scaler_stats"
FOREST_NODES = "forest_nodes"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    tune(spark)
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream: every file becomes part of some micro-batch.

    A table may be one file or a folder of part files. File stream sources
    list folders, so a single file is selected by name within its folder.
    """
    tune(spark)
    schema = spark.read.parquet(table_path(folder, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(folder, name)
    if _is_single_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    files = spark.read.parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1])


def read_messages(spark: SparkSession, folder: str, name: str = MESSAGES, tasks: int | None = None) -> DataFrame:
    """A captured topic. ``tasks`` deals its rows to so many tasks first, for a small capture in a single row group."""
    messages = read_table(spark, folder, name)
    return messages if tasks is None else messages.repartition(tasks)
