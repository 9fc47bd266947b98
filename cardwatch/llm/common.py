"""What several operators share: reading the tables, saving intermediate results, Arrow text access."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.session import Workspace

# A word is a run of characters other than space, tab, newline, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The written copy cuts the lineage and is visible to every executor, so
    later steps survive the loss of the machines that computed it.
    """
    path = Workspace(df.sparkSession, job).path("part")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


ROW = "__row"


def numbered(docs: DataFrame, job: str) -> DataFrame:
    """``docs`` with a number of its own for each row in ``ROW``, as ids can repeat or be missing.

    The table is written once, so every later read sees the same numbers.
    """
    return saved(docs.withColumn(ROW, F.monotonically_increasing_id()), job)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def text_slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``most_bytes`` of text, or of one longer text.

    Working arrays are many times the size of the text, so their memory follows
    the slice and not the batch.
    """
    ends = np.cumsum(text_lengths(batch.column(column)))
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield batch.slice(first, last - first)
        first = last


def text_lengths(column: pa.Array) -> np.ndarray:
    return np.diff(text_buffers(column)[1])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of an Arrow column, one after another, and where each text begins and the last ends.

    A null counts as an empty text.
    """
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]
