"""The labelled history as exported: CSV with a header row.

Inferring types costs an extra pass over the files; ``sampling_ratio`` bounds
that pass on large exports, and a known schema skips it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

CSV_OPTIONS = {"header": "true", "nanValue": "NaN", "nullValue": "", "mode": "FAILFAST"}


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, sampling_ratio: float = 1.0
) -> DataFrame:
    """Read CSV files with a header; types are inferred unless a schema is given."""
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true").option("samplingRatio", str(sampling_ratio))
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as a new CSV folder with a header: null as an empty cell, NaN as ``NaN``."""
    df.write.mode("errorifexists").options(header="true", nullValue="", emptyValue="").csv(path)


class NoReadableSource(RuntimeError):
    pass


def read_csv_with_fallback(
    spark: SparkSession, locations: Sequence[str], schema: StructType | None = None, source_names: Sequence[str] | None = None
) -> DataFrame:
    """Read the first location that can be read, adding a ``source`` column naming it.

    Any failure (missing path, missing connector, bad address, a row that can't
    be parsed) moves on to the next one, so every location is read through
    before it is chosen; if none can be read the job fails.
    """
    names = list(source_names or ["primary", "fallback", *[f"location_{i}" for i in range(2, len(locations))]])
    errors = []
    for name, path in zip(names, locations):
        try:
            df = read_csv(spark, path, schema)
            df.write.format("noop").mode("overwrite").save()  # a row that can't be parsed fails here, not in a later job
            log.info("reading the history from %s (%s)", name, path)
            return df.withColumn("source", F.lit(name))
        except (PySparkException, Py4JError, OSError) as err:
            log.warning("cannot read %s (%s): %s", name, path, str(err).splitlines()[0] if str(err) else err)
            errors.append(f"{name}: {err}")
    raise NoReadableSource("no location could be read: " + "; ".join(errors))
