"""Publishing history rows as transaction messages, as the producer writes them.

One keyless JSON object per row with every column in table order; every value
is written as a float (so the label reads ``0.0`` or ``1.0``) and an empty or
NaN cell as a bare ``NaN``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.functions.json_write import number_text, object_text


def producer_json(columns: Sequence[str] = S.TRANSACTION_FIELDS) -> Column:
    return object_text([(c, number_text(F.col(c).cast("double"), null_text="NaN")) for c in columns])


def history_messages(df: DataFrame, columns: Sequence[str] = S.TRANSACTION_FIELDS) -> DataFrame:
    """``value``: one message text per row, repeats included."""
    return df.select(producer_json(columns).alias("value"))


def write_messages_text(messages: DataFrame, folder: str) -> None:
    """Write message texts as a new folder of text files, one message per line (an existing folder is an error)."""
    messages.write.mode("errorifexists").text(folder)


def write_messages_kafka(messages: DataFrame, bootstrap_servers: str, topic: str = "transactions") -> None:
    """Send message texts to a topic without keys (needs the Kafka connector)."""
    (
        messages.select(F.col("value").cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
