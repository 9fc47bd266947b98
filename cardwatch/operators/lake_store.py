"""One lake that the archive stream and backfills write side by side: plain Parquet, partitioned.

Layout: ``<lake>/unit=<name>/ingest_hour=yyyy-MM-dd--HH/part-*.parquet``. A
unit is what one writer wrote in one go: a micro-batch of a stream or a
backfill. A repeated micro-batch replaces its own unit and nothing else.

Compaction is a job between two runs of the writers. It writes the lake to a
new folder, which readers and writers are then given. Readers of the old folder
see it unchanged for as long as it is kept.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch import schema as S

UNIT = "unit"
COMPACTED = "compacted"
BATCH_UNIT = r"^(.*)\.\d{12}$"

STORED = T.StructType(
    [T.StructField(S.SOURCE_PARTITION, T.IntegerType()), T.StructField(S.SOURCE_OFFSET, T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in S.NUMERIC_FIELDS]
    + [T.StructField(S.LABEL, T.IntegerType()), T.StructField(UNIT, T.StringType()), T.StructField(S.INGEST_HOUR, T.StringType())]
)

# Bytes of a stored row before encoding and compression: two positions, 30 doubles and a label.
ROW_BYTES = 4 + 8 + 8 * len(S.NUMERIC_FIELDS) + 4

# Rows of one hour that a task passes on in one piece, about 64 MB.
BLOCK_ROWS = 1 << 18


def rows_within(file_bytes: int) -> int:
    """How many rows a file may have so that its data never exceed ``file_bytes``, however badly they compress."""
    return max(1, file_bytes // ROW_BYTES)


def _rebalanced(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by ``keys``: few files for each, while adaptive execution splits a hot one over several tasks.

    It can only split between what different tasks, or different blocks of a
    task, have written. A well compressed file gives one task very many rows,
    so each ``BLOCK_ROWS`` rows of a task are a block.
    """
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    blocks = rows.withColumn("block", F.floor(row_in_task / BLOCK_ROWS))
    return blocks.hint("rebalance", *keys, "block").drop("block")


def write_unit(
    rows: DataFrame, lake: str, unit: str, replace: bool = False, max_records_per_file: int | None = None
) -> None:
    """Write rows with ``ingest_hour`` as one unit; ``replace`` is for a writer that repeats its own unit.

    Each hour gets few files, and a hot one is split over several tasks.
    """
    known = [c for c in STORED.names if c in rows.columns and c != UNIT]
    writer = _rebalanced(rows.select(*known), S.INGEST_HOUR).write.mode("overwrite" if replace else "errorifexists")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.partitionBy(S.INGEST_HOUR).parquet(f"{lake}/{UNIT}={unit}")


def read_units(spark: SparkSession, lake: str) -> DataFrame:
    """All rows of the lake with the ``unit`` they are stored in; filters on the hour prune folders."""
    return spark.read.schema(STORED).option("basePath", lake).parquet(lake)


def compact(
    spark: SparkSession, lake: str, target: str, hours: Iterable[str] | None = None, max_records_per_file: int | None = None
) -> None:
    """Write the lake anew to the folder ``target``, the chosen hours (default: all) in few large files.

    Every row and column stays as it is. The newest micro-batch of each stream
    stays a unit of its own, since the stream may still repeat it.
    """
    rows = read_units(spark, lake)
    writer = F.regexp_extract(UNIT, BATCH_UNIT, 1)
    newest = rows.select(UNIT).distinct().where(writer != "").groupBy(writer.alias("writer")).agg(F.max(UNIT).alias("newest"))
    # One row for each stream. Without the broadcast, a large lake would be shuffled by unit, each whole unit to one task.
    rows = rows.join(F.broadcast(newest.select("newest")), F.col(UNIT) == F.col("newest"), "left")
    chosen = F.col("newest").isNull()
    if hours is not None:
        chosen = chosen & F.col(S.INGEST_HOUR).isin(sorted(set(hours)))
    rows = rows.withColumn(UNIT, F.when(chosen, COMPACTED).otherwise(F.col(UNIT))).drop("newest")
    writer = _rebalanced(rows, UNIT, S.INGEST_HOUR).write
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.partitionBy(UNIT, S.INGEST_HOUR).parquet(target)


def batch_unit(writer: str, batch_id: int) -> str:
    """The unit of a stream's micro-batch; names sort in batch order."""
    return f"{writer}.{batch_id:012d}"
