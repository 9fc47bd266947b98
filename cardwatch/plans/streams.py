"""Streaming jobs run over captured topic tables.

Each job reads a captured topic as a file stream, runs to the end of the
available input (``availableNow``) with its own checkpoint, and returns what
its sink holds. Run again on the same folders, a job resumes from its
checkpoint and adds nothing for messages it has already processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch import schema as S
from cardwatch.operators.forest import FrozenForest, load_forest
from cardwatch.operators.lake import LAKE_COLUMNS
from cardwatch.operators.lake_store import read_units
from cardwatch.operators.training import load_model, train_full
from cardwatch.session import Workspace
from cardwatch.sources.tables import ALERTS, FOREST_NODES, HISTORY, MESSAGES, SCALER_STATS, read_messages, read_table
from cardwatch.streaming import jobs
from cardwatch.streaming.sources import captured_topic, kafka_topic

ONCE = {"availableNow": True}


def _forest(spark: SparkSession, tables_dir: str, model_id: str) -> FrozenForest:
    # Loaded once, before the stream starts; the compiled model ships with the plan.
    return load_forest(read_table(spark, tables_dir, FOREST_NODES), read_table(spark, tables_dir, SCALER_STATS), model_id)


def _run(spark, df: DataFrame, ws: Workspace, name: str, partition_by=()) -> DataFrame:
    sink = jobs.Sink(ws.path(name), ws.path("checkpoints", name), trigger=ONCE, partition_by=partition_by)
    jobs.finish(jobs.start(df, sink))
    return spark.read.parquet(sink.path)


def detect_by_amount(spark: SparkSession, bootstrap_servers: str, checkpoint: str, source: str = "transactions",
                     target: str = "fraud_alerts", threshold: float = S.AMOUNT_THRESHOLD) -> StreamingQuery:
    """Run the amount rule from one Kafka topic to another until stopped; ``checkpoint`` keeps its progress."""
    alerts = jobs.rule_alerts(kafka_topic(spark, bootstrap_servers, source), threshold)
    return jobs.publish_alerts(alerts, bootstrap_servers, checkpoint, target)


def detect_by_model(spark: SparkSession, bootstrap_servers: str, checkpoint: str, model_path: str,
                    source: str = "transactions", target: str = "fraud_alerts") -> StreamingQuery:
    """Run a saved forest from one Kafka topic to another until stopped; ``checkpoint`` keeps its progress."""
    model = load_model(spark, model_path)
    alerts = jobs.pipeline_model_alerts(kafka_topic(spark, bootstrap_servers, source), model)
    return jobs.publish_alerts(alerts, bootstrap_servers, checkpoint, target)


def _detect(spark: SparkSession, alerts: DataFrame, ws: Workspace) -> DataFrame:
    """Run a detector to the end: bodies go to its channel; returns its log, the alerts with their positions."""
    jobs.finish(jobs.start_channel_writer(alerts, ws.path("channel"), "detector", ws.path("checkpoint"), ONCE, ws.path("log")))
    return spark.read.schema(alerts.schema).parquet(ws.path("log")).select(alerts.columns)


def rule_alert_stream(spark: SparkSession, tables_dir: str, threshold: float = S.AMOUNT_THRESHOLD,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    ws = Workspace(spark, "rule_alert_stream")
    src = captured_topic(spark, tables_dir, MESSAGES, max_files_per_trigger)
    return _detect(spark, jobs.rule_alerts(src, threshold), ws)


def model_alert_stream(spark: SparkSession, tables_dir: str, model_id: str = "sampled_100") -> DataFrame:
    forest = _forest(spark, tables_dir, model_id)
    ws = Workspace(spark, "model_alert_stream")
    return _detect(spark, jobs.model_alerts(captured_topic(spark, tables_dir, MESSAGES), forest), ws)


def message_scores_stream(spark: SparkSession, tables_dir: str, model_id: str = "sampled_100") -> DataFrame:
    forest = _forest(spark, tables_dir, model_id)
    ws = Workspace(spark, "message_scores_stream")
    return _run(spark, jobs.message_scores(captured_topic(spark, tables_dir, MESSAGES), forest), ws, "scores")


def merged_alert_stream(spark: SparkSession, tables_dir: str, model_id: str = "sampled_100",
                        threshold: float = S.AMOUNT_THRESHOLD) -> DataFrame:
    forest = _forest(spark, tables_dir, model_id)
    ws = Workspace(spark, "merged_alert_stream")
    merged = jobs.merged_alerts(captured_topic(spark, tables_dir, MESSAGES), forest, threshold)
    return _run(spark, merged, ws, "channel")


def message_stream_source(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    ws = Workspace(spark, "message_stream_source")
    src = captured_topic(spark, tables_dir, MESSAGES, max_files_per_trigger)
    return _run(spark, jobs.source_rows(src), ws, "messages")


def alert_reader_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, "alert_reader_stream")
    return _run(spark, jobs.alert_records(captured_topic(spark, tables_dir, ALERTS)), ws, "alerts")


def _archive(spark: SparkSession, tables_dir: str, ws: Workspace, max_file_bytes: int = jobs.MAX_FILE_BYTES) -> None:
    src = captured_topic(spark, tables_dir, MESSAGES)
    jobs.finish(jobs.start_archive(
        src, ws.path("lake"), ws.path("rejects"), ws.path("checkpoints", "archive"), ONCE, max_file_bytes
    ))


def lake_archive_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the stream to an hourly lake (rejects to their own table); returns the lake rows."""
    ws = Workspace(spark, "lake_archive_stream")
    _archive(spark, tables_dir, ws)
    return read_units(spark, ws.path("lake")).select(
        F.col(S.SOURCE_PARTITION).alias("partition"), F.col(S.SOURCE_OFFSET).alias("offset"), *LAKE_COLUMNS
    )


def lake_file_sizing(spark: SparkSession, tables_dir: str, max_file_bytes: int = jobs.MAX_FILE_BYTES) -> DataFrame:
    """Archive with a limit on the size of files; returns the ``rows`` and ``bytes`` of each written file."""
    ws = Workspace(spark, "lake_file_sizing")
    _archive(spark, tables_dir, ws, max_file_bytes)
    files = read_units(spark, ws.path("lake")).select(S.INGEST_HOUR, "_metadata.file_path", "_metadata.file_size")
    return files.groupBy(S.INGEST_HOUR, F.col("file_path").alias("file"), F.col("file_size").alias("bytes")).agg(F.count(F.lit(1)).alias("rows"))


def detection_fanout(spark: SparkSession, tables_dir: str, model_id: str = "sampled_100",
                     threshold: float = S.AMOUNT_THRESHOLD) -> DataFrame:
    """Rule alerts, model alerts and the archive as three queries over one source, each with its own progress."""
    forest = _forest(spark, tables_dir, model_id)
    ws = Workspace(spark, "detection_fanout")
    rule = jobs.start(
        jobs.rule_alerts(captured_topic(spark, tables_dir, MESSAGES), threshold),
        jobs.Sink(ws.path("rule"), ws.path("checkpoints", "rule"), trigger=ONCE),
    )
    model = jobs.start(
        jobs.model_alerts(captured_topic(spark, tables_dir, MESSAGES), forest),
        jobs.Sink(ws.path("model"), ws.path("checkpoints", "model"), trigger=ONCE),
    )
    archive = jobs.start_archive(
        captured_topic(spark, tables_dir, MESSAGES), ws.path("lake"), ws.path("rejects"),
        ws.path("checkpoints", "archive"), ONCE,
    )
    jobs.finish(rule, model, archive)

    def pick(rows: DataFrame, job: str, p: str = "partition", o: str = "offset") -> DataFrame:
        return rows.select(F.lit(job).alias("job"), F.col(p).alias("partition"), F.col(o).alias("offset"))

    return (
        pick(spark.read.parquet(ws.path("rule")), "rule")
        .unionByName(pick(spark.read.parquet(ws.path("model")), "model"))
        .unionByName(pick(read_units(spark, ws.path("lake")), "archive", S.SOURCE_PARTITION, S.SOURCE_OFFSET))
    )


def hourly_message_volume(spark: SparkSession, tables_dir: str, threshold: float = S.AMOUNT_THRESHOLD) -> DataFrame:
    ws = Workspace(spark, "hourly_message_volume")
    src = captured_topic(spark, tables_dir, MESSAGES)
    q = jobs.start_batch_counts(
        src, lambda b: jobs.message_volume_counts(b, threshold), ws.path("partials"), ws.path("checkpoint"), ONCE
    )
    jobs.finish(q)
    return jobs.total_counts(spark.read.parquet(ws.path("partials")))


def hourly_alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, "hourly_alert_counts")
    src = captured_topic(spark, tables_dir, ALERTS)
    q = jobs.start_batch_counts(src, jobs.alert_kind_counts, ws.path("partials"), ws.path("checkpoint"), ONCE)
    jobs.finish(q)
    return jobs.total_counts(spark.read.parquet(ws.path("partials")))


def alert_cases(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Alerts gathered into one case per transaction, however late or often they come.

    Run again with the same ``work_dir``, the job adds the alerts that have arrived since.
    """
    work_dir = work_dir or Workspace(spark, "alert_cases").path("cases")
    src = captured_topic(spark, tables_dir, ALERTS)
    jobs.finish(jobs.start_batch_counts(src, jobs.alert_case_parts, f"{work_dir}/parts", f"{work_dir}/checkpoint", ONCE))
    return jobs.alert_cases(spark.read.parquet(f"{work_dir}/parts"))


def trained_model_alert_stream(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the full preset on the history, save it, load it back, and stream-score the topic with it.

    The detector loads the saved ``PipelineModel`` once before its stream
    starts, as a deployment would after either trainer has run.
    """
    ws = Workspace(spark, "trained_model_alert_stream")
    model_path = model_path or ws.path("model")
    train_full(read_table(spark, tables_dir, HISTORY), model_path)
    model = load_model(spark, model_path)
    alerts = jobs.pipeline_model_alerts(captured_topic(spark, tables_dir, MESSAGES), model)
    return _detect(spark, alerts, ws)


def alert_source_trace(spark: SparkSession, tables_dir: str, model_id: str = "sampled_100",
                       threshold: float = S.AMOUNT_THRESHOLD, work_dir: str | None = None) -> DataFrame:
    """Run both detectors from topic to channel, then find the messages that each alert on the channel tells of.

    The channel has alert bodies only, so alerts are matched by content. Run
    again with the same ``work_dir``, the detectors go on where they stopped.
    """
    forest = _forest(spark, tables_dir, model_id)
    work_dir = work_dir or Workspace(spark, "alert_source_trace").path("detectors")
    found = {
        "rule": jobs.rule_alerts(captured_topic(spark, tables_dir, MESSAGES), threshold),
        "model": jobs.model_alerts(captured_topic(spark, tables_dir, MESSAGES), forest),
    }
    jobs.finish(*[
        jobs.start_channel_writer(alerts, f"{work_dir}/channel", name, f"{work_dir}/progress/{name}", ONCE) for name, alerts in found.items()
    ])
    channel = jobs.read_channel(spark, f"{work_dir}/channel")
    return jobs.alert_sources(read_messages(spark, tables_dir), channel)
