"""Operators on the labelled history: features, labels, statistics and rule quality."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.operators.rules import amount_alerts


def feature_columns(df: DataFrame, excluded: Sequence[str] = S.NON_FEATURES) -> list[str]:
    """Every column but the excluded ones, in table order."""
    return [c for c in df.columns if c not in set(excluded)]


def label_cast_double(df: DataFrame, label: str = S.LABEL) -> DataFrame:
    """The table with its label as double; a value that cannot convert becomes null."""
    return df.withColumn(label, F.col(label).try_cast("double"))


def feature_label_split(df: DataFrame, excluded: Sequence[str] = S.NON_FEATURES, label: str = S.LABEL) -> DataFrame:
    """The feature columns in table order, then ``label`` as double."""
    return df.select(*feature_columns(df, excluded), F.col(label).try_cast("double").alias("label"))


def is_present(c: Column) -> Column:
    """Neither null nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def is_finite(c: Column) -> Column:
    return c.isNotNull() & (F.abs(c) < F.lit(math.inf))


def complete_rows(df: DataFrame, features: Sequence[str] = S.FEATURES) -> DataFrame:
    """Rows whose features are all neither null nor NaN."""
    cond = F.lit(True)
    for f in features:
        cond = cond & is_present(F.col(f))
    return df.where(cond)


def finite_rows(df: DataFrame, features: Sequence[str] = S.FEATURES) -> DataFrame:
    """Rows whose features are all finite numbers (no null, NaN or infinity)."""
    cond = F.lit(True)
    for f in features:
        cond = cond & is_finite(F.col(f))
    return df.where(cond)


def feature_vectors(df: DataFrame, features: Sequence[str] = S.FEATURES, label: str = S.LABEL) -> DataFrame:
    """``Class, features``: each complete row's features as one ordered array."""
    return complete_rows(df, features).select(label, F.array(*[F.col(f) for f in features]).alias("features"))


def feature_summary_stats(df: DataFrame, features: Sequence[str] = S.FEATURES) -> DataFrame:
    """One row per feature: counts of rows, nulls and NaNs, and moments over the present values.

    All 29 features are summarised in a single pass with partial aggregation;
    the wide result row is then turned into one row per feature.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(features):
        x = F.col(f)
        v = F.when(~F.isnan(x), x)
        aggs += [
            F.count(F.when(x.isNull(), 1)).alias(f"n{i}"),
            F.count(F.when(F.isnan(x), 1)).alias(f"nan{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"ss{i}"),
            F.stddev_pop(v).alias(f"sp{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)
    per_feature = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.lit(i).alias("position"),
                F.col(f"n{i}").alias("nulls"),
                F.col(f"nan{i}").alias("nans"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"ss{i}").alias("stddev_samp"),
                F.col(f"sp{i}").alias("stddev_pop"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
            )
            for i, f in enumerate(features)
        ]
    )
    return wide.select("rows", F.inline(per_feature)).select(
        "feature", "position", "rows", "nulls", "nans", "mean", "stddev_samp", "stddev_pop", "min", "max"
    )


def class_balance(df: DataFrame, label: str = S.LABEL, by: Sequence[str] = ()) -> DataFrame:
    """Rows per label value, and each label's share of its group (``by``) or of the whole table."""
    counts = df.groupBy(*by, label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(*by)) if by else F.sum("rows").over(Window.partitionBy())
    return counts.select(*by, label, "rows", (F.col("rows") / total).alias("share"))


def amount_quantiles(df: DataFrame, column: str = "Amount", relative_error: float = 0.001, steps: int = 10) -> DataFrame:
    """Approximate quantiles at ``0, 1/steps, …, 1`` with rank error at most ``relative_error``·N.

    The ends are exact: the first is the minimum and the last the maximum.
    """
    probs = [i / steps for i in range(steps + 1)]
    x = F.col(column)
    values = df.where(is_present(x))
    accuracy = int(math.ceil(1.0 / relative_error))
    q = values.agg(
        F.percentile_approx(x, probs, accuracy).alias("q"), F.min(x).alias("lo"), F.max(x).alias("hi")
    )
    arr = F.array(*[F.lit(p) for p in probs])
    return q.select(F.posexplode(arr).alias("i", "p"), "q", "lo", "hi").select(
        "p",
        F.when(F.col("i") == 0, F.col("lo"))
        .when(F.col("i") == steps, F.col("hi"))
        .otherwise(F.element_at("q", F.col("i") + 1))
        .alias("amount"),
    )


def confusion(alert: Column, label: Column) -> list[Column]:
    """tp, fp, fn, tn, precision and recall as aggregate columns; only labels 0 and 1 count."""
    tp = F.count(F.when(alert & (label == 1), 1))
    fp = F.count(F.when(alert & (label == 0), 1))
    fn = F.count(F.when(~alert & (label == 1), 1))
    tn = F.count(F.when(~alert & (label == 0), 1))
    return [tp.alias("tp"), fp.alias("fp"), fn.alias("fn"), tn.alias("tn")]


def with_ratios(counts: DataFrame) -> DataFrame:
    def ratio(num: str, other: str) -> Column:
        den = F.col(num) + F.col(other)
        return F.when(den > 0, F.col(num) / den)

    return counts.withColumn("precision", ratio("tp", "fp")).withColumn("recall", ratio("tp", "fn"))


def rule_alert_quality(df: DataFrame, threshold: float = S.AMOUNT_THRESHOLD) -> DataFrame:
    """Confusion counts, precision and recall of the amount rule against the labels."""
    alert = amount_alerts(F.col("Amount"), threshold)
    return with_ratios(df.agg(*confusion(alert, F.col(S.LABEL))))


def rule_threshold_sweep(df: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Confusion counts, precision and recall of the amount rule at each threshold.

    One aggregation computes the counts for every threshold side by side; the
    wide row is then turned into one row per threshold, so the table is read
    once however many thresholds are tried.
    """
    label = F.col(S.LABEL)
    aggs = []
    for i, t in enumerate(thresholds):
        alert = amount_alerts(F.col("Amount"), t)
        tp, fp, fn, tn = confusion(alert, label)
        aggs += [tp.alias(f"tp{i}"), fp.alias(f"fp{i}"), fn.alias(f"fn{i}"), tn.alias(f"tn{i}")]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(t)).alias("threshold"),
                F.col(f"tp{i}").alias("tp"),
                F.col(f"fp{i}").alias("fp"),
                F.col(f"fn{i}").alias("fn"),
                F.col(f"tn{i}").alias("tn"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    return with_ratios(wide.select(F.inline(rows)))
