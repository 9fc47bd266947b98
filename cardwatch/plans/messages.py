"""Jobs over a captured transaction topic: decoding, parsing, conforming, rejects and topic checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.functions import json_read as J
from cardwatch.operators import messages as M
from cardwatch.operators import topics
from cardwatch.operators.forest import PREDICTION, PROBABILITY, load_forest
from cardwatch.operators.rules import amount_alerts
from cardwatch.session import Workspace
from cardwatch.sources.tables import ALERTS, FOREST_NODES, MESSAGES, SCALER_STATS, read_messages, read_table
from cardwatch.streaming.jobs import read_rejects


# Expected results as DuckDB SQL, for the queries whose results SQL states exactly.
OUT_OF_ORDER_MESSAGES_SQL = """
WITH m AS (
  SELECT partition, "offset", timestamp,
         max(timestamp) OVER (PARTITION BY partition ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM txn_messages)
SELECT partition, "offset", timestamp, epoch_ms(prior_max) - epoch_ms(timestamp) AS lag_ms
FROM m WHERE timestamp < prior_max
"""

RESENT_BODIES_SQL = """
SELECT value, count(*) AS copies, min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM txn_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_messages(spark, tables_dir)


def message_text_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.decode_messages(_messages(spark, tables_dir))


def parse_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.parse_messages(_messages(spark, tables_dir))


def conform_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.conform_messages(_messages(spark, tables_dir))


def label_default_coerce(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.label_default_coerce(_messages(spark, tables_dir))


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the messages the archive can't store to a table of their own, and return what was written."""
    path = Workspace(spark, "message_rejects").path("rejects")
    M.message_rejects(_messages(spark, tables_dir)).write.parquet(path)
    return read_rejects(spark, path)


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rejects per reason, with their share of all messages."""
    split = M.archive_split(_messages(spark, tables_dir)).select("reason")
    agg = split.groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))
    total = F.sum("messages").over(Window.partitionBy())
    return agg.select("reason", "messages", (F.col("messages") / total).alias("share")).where(
        F.col("reason").isNotNull()
    )


def feature_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.feature_projection(_messages(spark, tables_dir))


def scorable_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.scorable_messages(_messages(spark, tables_dir))


def alert_annotation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.alert_annotation(_messages(spark, tables_dir))


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The captured topic as stored, for jobs that do not parse bodies."""
    return read_table(spark, tables_dir, MESSAGES)


def message_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.message_resends(_topic(spark, tables_dir))


def approx_distinct_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.approx_distinct_bodies(_topic(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.late_messages(_topic(spark, tables_dir))


def rule_model_overlap(spark: SparkSession, tables_dir: str, model_id: str = "sampled_100",
                       threshold: float = S.AMOUNT_THRESHOLD) -> DataFrame:
    """Messages counted by which detectors would flag them: both, rule_only, model_only or neither."""
    forest = load_forest(read_table(spark, tables_dir, FOREST_NODES), read_table(spark, tables_dir, SCALER_STATS), model_id)
    body = J.with_body(M.with_text(_messages(spark, tables_dir)), M.TEXT, S.FEATURES)
    values = {"rule": J.parsed() & amount_alerts(J.number("Amount"), threshold)}
    values.update({f: F.when(J.parsed(), J.typed_value(f)) for f in S.FEATURES})
    flagged = J.project(body, ["partition", "offset"], values)
    scored = forest.score(flagged, keep=["rule"], keep_unscorable=True)
    model = F.coalesce(F.col(PROBABILITY) > F.lit(0.5), F.lit(False))
    rule = F.col("rule")
    counts = scored.agg(
        F.count(F.when(rule & model, 1)).alias("both"),
        F.count(F.when(rule & ~model, 1)).alias("rule_only"),
        F.count(F.when(~rule & model, 1)).alias("model_only"),
        F.count(F.when(~rule & ~model, 1)).alias("neither"),
    )
    return counts.select(
        F.expr("stack(4, 'both', both, 'rule_only', rule_only, 'model_only', model_only, 'neither', neither)").alias(
            "grp", "messages"
        )
    )


def alert_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert bodies that appear more than once on the alert channel, by kind, with their first and last broker time."""
    return topics.alert_resends(read_table(spark, tables_dir, ALERTS))


def message_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key that transaction messages carry, by value type, to notice new, misspelt or retyped fields."""
    return topics.key_inventory(_topic(spark, tables_dir))


def alert_explanations(spark: SparkSession, tables_dir: str, model_id: str = "sampled_100") -> DataFrame:
    """How much every feature raised or lowered the fraud probability of each message that the model alerts."""
    forest = load_forest(read_table(spark, tables_dir, FOREST_NODES), read_table(spark, tables_dir, SCALER_STATS), model_id)
    position = ["partition", "offset"]
    scored = forest.score(M.scorable_messages(_messages(spark, tables_dir)), keep=[*position, *S.FEATURES])
    return forest.explain(scored.where(F.col(PREDICTION) == 1), position)
