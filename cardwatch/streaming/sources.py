"""Message sources: a Kafka topic, or a captured topic table read as a file stream.

Both give ``topic, partition, offset, timestamp, value``, so every job runs
unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.sources.tables import stream_table

KAFKA_COLUMNS = ["topic", "partition", "offset", "timestamp", "value"]


def kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = "transactions",
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Subscribe to a topic from its earliest offset (needs the Kafka connector on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*KAFKA_COLUMNS)


def captured_topic(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A captured topic table in ``folder`` read as a stream, oldest files first."""
    return stream_table(spark, folder, name, max_files_per_trigger).select(*KAFKA_COLUMNS)
