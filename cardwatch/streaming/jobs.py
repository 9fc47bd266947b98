"""The streaming detectors, archive, readers and counters."""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch import schema as S
from cardwatch.functions import json_read as J
from cardwatch.functions.text import trim_json_space
from cardwatch.operators import messages as M
from cardwatch.operators.forest import PREDICTION, PROBABILITY, FrozenForest
from cardwatch.operators.lake_store import batch_unit, rows_within, write_unit
from cardwatch.operators.rules import amount_alerts, message_rule_alerts
from cardwatch.operators.topics import hour_of

# The detectors save their progress every 5 s.
RULE_TRIGGER = {"processingTime": "5 seconds"}

# The archive starts new files at this size and after this time.
MAX_FILE_BYTES = 1 << 30
MAX_FILE_AGE = "15 minutes"


@dataclass
class Sink:
    """Where a streaming query writes and keeps its progress."""

    path: str
    checkpoint: str
    format: str = "parquet"
    trigger: dict = field(default_factory=lambda: dict(RULE_TRIGGER))
    partition_by: tuple[str, ...] = ()
    options: dict = field(default_factory=dict)
    query_name: str | None = None


def start(df: DataFrame, sink: Sink, output_mode: str = "append") -> StreamingQuery:
    writer = (
        df.writeStream.format(sink.format)
        .outputMode(output_mode)
        .option("checkpointLocation", sink.checkpoint)
        .trigger(**sink.trigger)
    )
    if sink.format not in ("kafka", "console", "memory"):
        writer = writer.option("path", sink.path)
    if sink.partition_by:
        writer = writer.partitionBy(*sink.partition_by)
    for k, v in sink.options.items():
        writer = writer.option(k, v)
    if sink.query_name:
        writer = writer.queryName(sink.query_name)
    return writer.start()


def kafka_channel(alerts: DataFrame, column: str = "alert") -> DataFrame:
    """The alert bodies as the ``value`` column a Kafka sink writes (keyless)."""
    return alerts.select(F.col(column).cast("string").alias("value"))


def publish_alerts(alerts: DataFrame, bootstrap_servers: str, checkpoint: str, topic: str = "fraud_alerts") -> StreamingQuery:
    """Write a detector's alert bodies, and nothing else, to a Kafka topic."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
    return start(kafka_channel(alerts), Sink("", checkpoint, "kafka", options=options))


def finish(*queries: StreamingQuery) -> None:
    """Wait for bounded queries (``availableNow``) and raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")


# Detectors ------------------------------------------------------------------

def rule_alerts(messages: DataFrame, threshold: float = S.AMOUNT_THRESHOLD) -> DataFrame:
    """``partition, offset, Amount, alert`` for messages whose Amount is above the threshold."""
    return message_rule_alerts(messages, threshold)


def _scored_messages(messages: DataFrame, forest: FrozenForest) -> DataFrame:
    body = J.with_body(M.with_text(messages), M.TEXT, forest.features)
    scorable = J.project(
        body.where(J.all_finite(forest.features)),
        ["partition", "offset", M.TEXT],
        {f: J.typed_value(f) for f in forest.features},
    )
    return forest.score(scorable, keep=["partition", "offset", M.TEXT])


def message_scores(messages: DataFrame, forest: FrozenForest) -> DataFrame:
    """``partition, offset, fraud_probability, prediction`` for every scorable message."""
    return _scored_messages(messages, forest).select("partition", "offset", PROBABILITY, PREDICTION)


def model_alerts(messages: DataFrame, forest: FrozenForest) -> DataFrame:
    """``partition, offset, fraud_probability, alert`` for messages the forest predicts as fraud.

    The alert is the input object with ``"is_fraud": true`` appended.
    """
    scored = _scored_messages(messages, forest)
    return scored.where(F.col(PROBABILITY) > F.lit(0.5)).select(
        "partition", "offset", PROBABILITY, M.annotated_text(F.col(M.TEXT)).alias("alert")
    )


def pipeline_model_alerts(messages: DataFrame, model, features=S.FEATURES) -> DataFrame:
    """Alerts from a trained ``PipelineModel`` (either preset) loaded once before the stream starts.

    Scorable messages get the model's probability; those above 0.5 become the
    input object with ``"is_fraud": true`` appended.
    """
    from pyspark.ml.functions import vector_to_array

    body = J.with_body(M.with_text(messages), M.TEXT, features)
    scorable = J.project(
        body.where(J.all_finite(features)), ["partition", "offset", M.TEXT], {f: J.typed_value(f) for f in features}
    )
    prob = vector_to_array(F.col("probability")).getItem(1)
    scored = model.transform(scorable).select("partition", "offset", M.TEXT, prob.alias(PROBABILITY))
    return scored.where(F.col(PROBABILITY) > F.lit(0.5)).select(
        "partition", "offset", PROBABILITY, M.annotated_text(F.col(M.TEXT)).alias("alert")
    )


def merged_alerts(messages: DataFrame, forest: FrozenForest, threshold: float = S.AMOUNT_THRESHOLD) -> DataFrame:
    """Both detectors' alerts as one channel: ``partition, offset, kind, alert``; no deduplication.

    Each body is parsed once and gives an alert for each detector that fires.
    """
    body = J.with_body(M.with_text(messages), M.TEXT, list(dict.fromkeys([*forest.features, "Amount"]))).where(J.parsed())
    values = J.project(body, ["partition", "offset", M.TEXT], {f: J.number(f) for f in dict.fromkeys([*forest.features, "Amount"])})
    scored = forest.score(values, keep=["partition", "offset", M.TEXT, "Amount"], keep_unscorable=True)
    rule = F.when(amount_alerts(F.col("Amount"), threshold), F.struct(F.lit("rule").alias("kind"), trim_json_space(F.col(M.TEXT)).alias("alert")))
    model = F.when(F.col(PROBABILITY) > 0.5, F.struct(F.lit("model").alias("kind"), M.annotated_text(F.col(M.TEXT)).alias("alert")))
    return scored.select("partition", "offset", F.inline(F.array_compact(F.array(rule, model))))


def start_channel_writer(
    alerts: DataFrame, channel: str, writer: str, checkpoint: str, trigger: dict | None = None, log: str | None = None
) -> StreamingQuery:
    """Write a detector's alert bodies, and nothing else, to a channel folder that several detectors share.

    With ``log``, the alerts go there with all their columns, such as the
    positions of their messages. Each micro-batch has folders of its own, which
    it replaces when it is repeated.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        kafka_channel(batch).write.mode("overwrite").parquet(f"{channel}/writer={writer}/batch={batch_id}")
        if log:
            batch.write.mode("overwrite").parquet(f"{log}/batch={batch_id}")
        batch.unpersist()

    return (
        alerts.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or dict(RULE_TRIGGER)))
        .start()
    )


def read_channel(spark: SparkSession, channel: str) -> DataFrame:
    """All alert bodies of a channel folder as ``value``."""
    return spark.read.schema("value string").parquet(channel).select("value")


# Readers --------------------------------------------------------------------

def source_rows(messages: DataFrame) -> DataFrame:
    """``partition, offset, timestamp, text``: each message's position, broker time and UTF-8 text."""
    return M.with_text(messages).select("partition", "offset", "timestamp", M.TEXT)


def alert_records(alerts: DataFrame) -> DataFrame:
    """Alerts decoded into typed records, with ``ok`` and an ``error`` for undecodable ones."""
    body = J.with_body(M.with_text(alerts), M.TEXT, S.TRANSACTION_FIELDS, ["is_fraud"])
    error = (
        F.when(F.col("value").isNull(), "null message value")
        .when(F.col(M.TEXT).isNull(), "message value is not valid UTF-8")
        .when(~J.parsed(), "body is not exactly one JSON object")
    )
    return body.select(
        "partition",
        "offset",
        J.parsed().alias("ok"),
        *[J.number(f).alias(f) for f in S.TRANSACTION_FIELDS],
        J.boolean("is_fraud").alias("is_fraud"),
        error.alias("error"),
    )


# Archive --------------------------------------------------------------------

def start_archive(
    messages: DataFrame,
    lake_path: str,
    rejects_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
    max_file_age: str = MAX_FILE_AGE,
    hour_from: str = "broker",
    max_records_per_file: int | None = None,
) -> StreamingQuery:
    """Archive kept rows to a shared lake and rejects to their own table, parsing each message once.

    A micro-batch writes one unit of the lake and one folder of rejects, both
    named for the stream and the batch, so a batch repeated after a failure
    replaces exactly what it wrote before.

    A file is closed before its data exceed ``max_file_bytes`` or its rows
    ``max_records_per_file``. A micro-batch starts every ``max_file_age`` and
    closes all its files, so rows never wait longer for theirs; another
    ``trigger`` takes the place of that interval.
    """
    most_rows = min(rows_within(max_file_bytes), max_records_per_file or sys.maxsize)
    writer = "archive-" + hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def write(batch: DataFrame, batch_id: int) -> None:
        split = M.archive_split(batch, hour_from).persist()
        unit = batch_unit(writer, batch_id)
        kept = split.where(F.col("reason").isNull()).withColumnsRenamed({"partition": S.SOURCE_PARTITION, "offset": S.SOURCE_OFFSET})
        write_unit(kept, lake_path, unit, replace=True, max_records_per_file=most_rows)
        M.rejected_rows(split).write.mode("overwrite").parquet(f"{rejects_path}/unit={unit}")
        split.unpersist()

    return (
        messages.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": max_file_age}))
        .start()
    )


REJECTS_SCHEMA = "partition int, offset bigint, value string, reason string"


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REJECTS_SCHEMA).parquet(path)


def start_console_tap(df: DataFrame, trigger: dict | None = None, rows: int = 20) -> StreamingQuery:
    """Print a stream's rows beside its real sink, for watching a job; not for production volume.

    A separate query without a checkpoint of its own, so stopping it never
    affects the job it watches.
    """
    return (
        df.writeStream.format("console")
        .option("truncate", "false")
        .option("numRows", str(rows))
        .trigger(**(trigger or dict(RULE_TRIGGER)))
        .start()
    )


# Counters -------------------------------------------------------------------

def start_batch_counts(
    stream: DataFrame, count: Callable[[DataFrame], DataFrame], path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write ``count(micro-batch)`` under ``path/batch_id=N``, replacing that batch's folder.

    Every micro-batch's partial counts land in their own folder; a batch
    replayed after a failure overwrites its folder, so summing all folders
    counts each message exactly once. No state is kept between batches, and
    out-of-order event times cannot be dropped as late.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        count(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or dict(RULE_TRIGGER)))
        .start()
    )


def message_volume_counts(messages: DataFrame, threshold: float = S.AMOUNT_THRESHOLD) -> DataFrame:
    """Per broker hour: messages, unparseable bodies, archive rejects and rule alerts."""
    split = M.archive_split(messages)
    amount = F.col("Amount")
    flagged = split.select(
        hour_of("timestamp").alias("hour"),
        F.col("reason"),
        # Kept messages have no reason; they are parseable, not unknown.
        F.coalesce(F.col("reason").isin("null_value", "bad_utf8", "not_json", "not_object"), F.lit(False)).alias(
            "unparseable"
        ),
        amount_alerts(amount, threshold).alias("rule"),
    )
    return flagged.groupBy("hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("unparseable"), 1)).alias("unparseable"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejects"),
        F.count(F.when(F.col("rule") & ~F.col("unparseable"), 1)).alias("rule_alerts"),
    )


def alert_kind_counts(alerts: DataFrame) -> DataFrame:
    """Per broker hour: model alerts (``is_fraud`` true), rule alerts (other readable ones), unreadable."""
    body = J.with_body(M.with_text(alerts), M.TEXT, [], ["is_fraud"])
    model = J.parsed() & F.coalesce(J.boolean("is_fraud"), F.lit(False))
    flagged = body.select(hour_of("timestamp").alias("hour"), J.parsed().alias("ok"), model.alias("model"))
    return flagged.groupBy("hour").agg(
        F.count(F.when(F.col("model"), 1)).alias("model_alerts"),
        F.count(F.when(F.col("ok") & ~F.col("model"), 1)).alias("rule_alerts"),
        F.count(F.when(~F.col("ok"), 1)).alias("unreadable"),
    )


def total_counts(partials: DataFrame, key: str = "hour") -> DataFrame:
    """Sum the per-batch partial counts written by ``start_batch_counts``."""
    measures = [c for c in partials.columns if c not in (key, "batch_id")]
    return partials.groupBy(key).agg(*[F.sum(c).cast("bigint").alias(c) for c in measures])


# Cases ----------------------------------------------------------------------

def transaction_values(messages: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, the 31 fields and ``model`` (a true ``is_fraud``) of every readable body; a field is null unless a number."""
    body = J.with_body(M.with_text(messages), M.TEXT, S.TRANSACTION_FIELDS, ["is_fraud"]).where(J.parsed())
    values = {f: J.number(f) for f in S.TRANSACTION_FIELDS} | {"model": F.coalesce(J.boolean("is_fraud"), F.lit(False))}
    return J.project(body, keep, values)


def alert_case_parts(alerts: DataFrame) -> DataFrame:
    """One row per transaction among the readable alerts: its 31 fields, alerts by kind, first and last broker time.

    Equal fields make a transaction; nulls match nulls and NaN matches NaN.
    """
    return transaction_values(alerts, ["timestamp"]).groupBy(*S.TRANSACTION_FIELDS).agg(
        F.count_if(~F.col("model")).alias("rule_alerts"),
        F.count_if(F.col("model")).alias("model_alerts"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def alert_cases(parts: DataFrame) -> DataFrame:
    """The cases as they stand: what all micro-batches so far have found of each transaction."""
    return parts.groupBy(*S.TRANSACTION_FIELDS).agg(
        F.sum("rule_alerts").alias("rule_alerts"),
        F.sum("model_alerts").alias("model_alerts"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def alert_sources(messages: DataFrame, alerts: DataFrame) -> DataFrame:
    """``partition, offset, rule_alerts, model_alerts`` of the messages that alerts (``value``) tell of, by content.

    An alert belongs to every message with the same 31 fields; nulls match
    nulls and NaN matches NaN. Alerts are counted before the join, so resends
    don't multiply.
    """
    fields = F.struct(*S.TRANSACTION_FIELDS).alias("transaction")
    told = transaction_values(alerts, []).groupBy(fields).agg(
        F.count_if(~F.col("model")).alias("rule_alerts"), F.count_if(F.col("model")).alias("model_alerts")
    )
    sent = transaction_values(messages, ["partition", "offset"]).select("partition", "offset", fields)
    return sent.join(told, "transaction").select("partition", "offset", "rule_alerts", "model_alerts")
