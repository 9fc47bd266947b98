"""The amount rule: alert when ``Amount`` is a number strictly above a threshold.

``NaN > 2000`` is true in Spark SQL, so NaN is excluded explicitly; a null
amount never qualifies and ``+Infinity`` does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.functions import json_read as J
from cardwatch.functions.text import trim_json_space
from cardwatch.operators import messages as M


def amount_alerts(amount: Column, threshold: float = S.AMOUNT_THRESHOLD) -> Column:
    return F.coalesce((amount > F.lit(float(threshold))) & ~F.isnan(amount), F.lit(False))


def rule_filter(df: DataFrame, threshold: float = S.AMOUNT_THRESHOLD, column: str = "Amount") -> DataFrame:
    """Rows whose amount alerts, passed on whole with nothing added."""
    return df.where(amount_alerts(F.col(column), threshold))


def message_rule_alerts(df: DataFrame, threshold: float = S.AMOUNT_THRESHOLD) -> DataFrame:
    """``partition, offset, Amount, alert`` for messages whose parsed ``Amount`` alerts.

    The alert body is the message object itself, unchanged apart from the
    white space around it. Malformed messages are skipped.
    """
    b = J.with_body(M.with_text(df), M.TEXT, ["Amount"])
    amount = J.number("Amount")
    return b.where(J.parsed() & amount_alerts(amount, threshold)).select(
        "partition", "offset", amount.alias("Amount"), trim_json_space(F.col(M.TEXT)).alias("alert")
    )
