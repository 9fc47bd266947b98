"""Checks over a captured topic: resent bodies, distinct bodies and out-of-order broker times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.functions import json_read as J
from cardwatch.operators import messages as M



def message_resends(df: DataFrame) -> DataFrame:
    """Bodies held by two or more messages, byte for byte, with copy count and first and last time.

    Grouping by the body itself would shuffle every message's bytes, though
    few are resent. Instead, messages are first counted by a 96-bit
    fingerprint (two hashes and the length), which shuffles a few bytes per
    message; only messages whose fingerprint occurs twice or more are kept
    (a semi-join, planned by adaptive execution) and grouped exactly by their
    bytes. Every copy of a repeated body shares its fingerprint, so
    nothing is missed, and the exact grouping drops any fingerprint collision.
    """
    bodies = df.where(F.col("value").isNotNull()).select("value", "timestamp")
    fingerprint = [
        F.xxhash64("value").alias("_h1"),
        F.hash("value").alias("_h2"),
        F.length("value").alias("_len"),
    ]
    keyed = bodies.select("*", *fingerprint)
    repeated = (
        keyed.groupBy("_h1", "_h2", "_len").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_h1", "_h2", "_len")
    )
    candidates = keyed.join(repeated, ["_h1", "_h2", "_len"], "left_semi")
    return (
        candidates.groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
        .where(F.col("copies") >= 2)
    )


def approx_distinct_bodies(df: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Exact count of non-null bodies and a HyperLogLog++ estimate of the distinct ones."""
    v = F.col("value")
    return df.agg(
        F.count(v).alias("messages"),
        F.approx_count_distinct(v, rsd=relative_error).cast("bigint").alias("distinct_bodies"),
    )


def late_messages(df: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Messages whose broker time is earlier than a message before them in the same partition.

    ``prior_max`` is the latest time among lower offsets of the partition. A
    single window over a topic partition would put the whole partition in one
    task, so offsets are cut into blocks: a max per block (partial aggregation),
    a running max over the small block table, and a running max within each
    block of at most ``block_size`` offsets.
    """
    blocked = df.select("partition", "offset", "timestamp").withColumn(
        "_block", F.floor(F.col("offset") / F.lit(block_size)).cast("bigint")
    )
    per_block = blocked.groupBy("partition", "_block").agg(F.max("timestamp").alias("_block_max"))
    earlier_blocks = Window.partitionBy("partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select("partition", "_block", F.max("_block_max").over(earlier_blocks).alias("_carry"))
    within = Window.partitionBy("partition", "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("_local", F.max("timestamp").over(within))
    joined = local.join(carried, ["partition", "_block"], "left")
    prior = F.greatest(F.col("_local"), F.col("_carry"))
    lag_ms = (F.unix_micros(prior) - F.unix_micros(F.col("timestamp"))) / F.lit(1000)
    return (
        joined.withColumn("_prior", prior)
        .where(F.col("timestamp") < F.col("_prior"))
        .select("partition", "offset", "timestamp", F.floor(lag_ms).cast("bigint").alias("lag_ms"))
    )


def hour_of(ts_col: str = "timestamp"):
    """The instant truncated to its UTC hour, independent of the session time zone."""
    secs = F.unix_seconds(F.col(ts_col))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def alert_resends(df: DataFrame) -> DataFrame:
    """Alert bodies held by two or more messages, with the detector that wrote them: model, rule or unreadable."""
    body = J.with_body(M.with_text(message_resends(df)), M.TEXT, [], ["is_fraud"])
    kind = (
        F.when(~J.parsed(), "unreadable")
        .when(F.coalesce(J.boolean("is_fraud"), F.lit(False)), "model")
        .otherwise("rule")
    )
    return body.select("value", kind.alias("kind"), "copies", "first_ts", "last_ts")


def key_inventory(df: DataFrame) -> DataFrame:
    """Every top-level key of the parsed messages by the type of its value.

    One row per ``key`` and ``json_type``: ``in_schema``, the number of
    ``messages`` and their first and last broker time. A key that a body
    repeats counts once, with its last value.
    """
    text = F.col(M.TEXT)
    bodies = M.with_text(df).where(J.is_object(text)).select("timestamp", J.typed_entries(text).alias("entries"))
    keys = bodies.select("timestamp", F.inline("entries"))
    return keys.groupBy("key", "json_type").agg(
        F.first("key").isin(S.TRANSACTION_FIELDS).alias("in_schema"),
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
