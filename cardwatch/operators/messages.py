"""Transaction messages: decode, parse, conform, label and sort out rejects.

Input frames have the columns a Kafka source gives: ``partition``, ``offset``,
``timestamp`` and ``value`` (bytes). Every function here is a narrow
transformation (no shuffle) and works on streams as well as tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.functions import json_read as J
from cardwatch.functions.text import decode_utf8, trim_json_space

TEXT = "text"

# Archive reject reasons, in the order they are tested.
REJECT_REASONS = ("null_value", "bad_utf8", "not_json", "not_object", "bad_field", "bad_label")

_INT_MIN = -2147483648.0
_INT_MAX = 2147483647.0


def with_text(df: DataFrame) -> DataFrame:
    return df.withColumn(TEXT, decode_utf8(F.col("value")))


def decode_messages(df: DataFrame) -> DataFrame:
    """``partition, offset, text, valid``: the body as UTF-8 text, null when null or ill-formed."""
    return with_text(df).select("partition", "offset", TEXT, F.col(TEXT).isNotNull().alias("valid"))


def _body(df: DataFrame, numbers, booleans=()) -> DataFrame:
    return J.with_body(with_text(df), TEXT, numbers, booleans)


def parse_messages(df: DataFrame) -> DataFrame:
    """``partition, offset, parsed, n_keys, amount`` for every message.

    ``parsed`` is true when the body is exactly one JSON object; ``n_keys`` counts
    its distinct top-level keys; ``amount`` is the ``Amount`` value when it is a number.
    """
    b = _body(df, ["Amount"])
    return b.select(
        "partition",
        "offset",
        J.parsed().alias("parsed"),
        J.key_count().alias("n_keys"),
        J.number("Amount").alias("amount"),
    )


def conform_messages(df: DataFrame) -> DataFrame:
    """The 31 transaction fields as doubles, for objects whose fields are all absent, null or numbers.

    Keys of other names are dropped; a field holding text, a boolean, an array
    or an object leaves the whole message out.
    """
    b = _body(df, S.TRANSACTION_FIELDS)
    ok = J.parsed() & ~J.any_other(S.TRANSACTION_FIELDS)
    return b.where(ok).select("partition", "offset", *[J.number(f).alias(f) for f in S.TRANSACTION_FIELDS])


def _label_value() -> Column:
    x = J.typed_value(S.LABEL)
    in_range = J.is_finite_number(S.LABEL) & (x > F.lit(_INT_MIN - 1.0)) & (x < F.lit(_INT_MAX + 1.0))
    return F.when(~J.present(S.LABEL), F.lit(0)).when(in_range, x.cast("int"))


def _label_ok() -> Column:
    return ~J.present(S.LABEL) | _label_value().isNotNull()


def label_default_coerce(df: DataFrame) -> DataFrame:
    """``partition, offset, class_label, label_status`` for every parsed object.

    An absent ``Class`` is 0 ('default'); a finite number within int range is
    truncated toward zero ('value'); anything else is null ('reject').
    """
    b = _body(df, [S.LABEL]).where(J.parsed())
    label = _label_value()
    status = F.when(~J.present(S.LABEL), "default").when(label.isNotNull(), "value").otherwise("reject")
    return b.select("partition", "offset", label.alias("class_label"), status.alias("label_status"))


def reject_reason() -> Column:
    """Why the archive cannot store a message, or null when it can (needs ``with_body`` columns)."""
    return (
        F.when(F.col("value").isNull(), "null_value")
        .when(F.col(TEXT).isNull(), "bad_utf8")
        .when(~J.parsed() & J.is_one_json_value(F.col(TEXT)), "not_object")
        .when(~J.parsed(), "not_json")
        .when(J.any_other(S.NUMERIC_FIELDS), "bad_field")
        .when(~_label_ok(), "bad_label")
    )


def ingest_hour(ts: Column) -> Column:
    """The UTC hour of an instant as ``yyyy-MM-dd--HH``, whatever the session time zone."""
    seconds = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int")).cast("string")
    hour = F.floor(F.pmod(seconds, F.lit(86400)) / 3600).cast("string")
    return F.concat(day, F.lit("--"), F.lpad(hour, 2, "0"))


def archive_split(df: DataFrame, hour_from: str = "broker") -> DataFrame:
    """Every message with its conformed row and a ``reason`` (null for rows the lake keeps).

    Columns: ``partition, offset, timestamp, text, reason``, the 30 numeric
    fields as doubles, ``Class`` as int and ``ingest_hour``. Kept rows and
    rejects are the two sides of one filter on ``reason``. ``ingest_hour`` is
    the message's broker hour (``hour_from="broker"``, so a replay lands in the
    same partitions) or the hour it is processed (``"processing"``).
    """
    b = _body(df, S.TRANSACTION_FIELDS)
    clock = F.col("timestamp") if hour_from == "broker" else F.current_timestamp()
    return b.select(
        "partition",
        "offset",
        "timestamp",
        F.col(TEXT),
        reject_reason().alias("reason"),
        *[J.number(f).alias(f) for f in S.NUMERIC_FIELDS],
        _label_value().alias(S.LABEL),
        ingest_hour(clock).alias(S.INGEST_HOUR),
    )


def archived_rows(split: DataFrame) -> DataFrame:
    """Rows the lake keeps, with their message position."""
    return split.where(F.col("reason").isNull()).select(
        "partition", "offset", *S.TRANSACTION_FIELDS, S.INGEST_HOUR
    )


def rejected_rows(split: DataFrame) -> DataFrame:
    """``partition, offset, value, reason`` for messages the lake cannot store."""
    return split.where(F.col("reason").isNotNull()).select(
        "partition", "offset", F.col(TEXT).alias("value"), "reason"
    )


def message_rejects(df: DataFrame) -> DataFrame:
    return rejected_rows(archive_split(df))


def feature_projection(df: DataFrame) -> DataFrame:
    """``partition, offset`` and the 29 model features by name from each parsed object.

    A feature is null when absent, null or not a number; NaN and infinities are kept.
    """
    b = _body(df, S.FEATURES).where(J.parsed())
    return b.select("partition", "offset", *[J.number(f).alias(f) for f in S.FEATURES])


def scorable_condition() -> Column:
    return J.all_finite(S.FEATURES)


def scorable_messages(df: DataFrame) -> DataFrame:
    """Messages whose 29 features are all present finite numbers: the only ones a model may score."""
    b = _body(df, S.FEATURES)
    return J.project(b.where(scorable_condition()), ["partition", "offset"], {f: J.typed_value(f) for f in S.FEATURES})


def annotated_text(text: Column) -> Column:
    """The object text with ``"is_fraud": true`` appended as its last key.

    Every other key, value and spelling is kept. A key already named
    ``is_fraud`` is overridden, since readers keep the last of repeated keys.
    """
    body = trim_json_space(text)
    empty = F.regexp_like(body, F.lit(r"^\{[ \t\n\r]*\}$"))
    return F.when(empty, F.lit('{"is_fraud": true}')).otherwise(
        F.regexp_replace(body, r"\}$", ', "is_fraud": true}')
    )


def alert_annotation(df: DataFrame) -> DataFrame:
    """``partition, offset, alert`` for every message that is a non-empty JSON object."""
    b = _body(df, [])
    return b.where(J.parsed() & ~J.is_empty_object()).select(
        "partition", "offset", annotated_text(F.col(TEXT)).alias("alert")
    )
