"""How far archived transactions have drifted from the history that models were trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.session import Workspace


def _values(df: DataFrame, day) -> DataFrame:
    """A row for each cell: ``day, feature, value``; a value that isn't finite is null."""
    cells = [
        F.struct(F.lit(f).alias("feature"), F.when(F.abs(F.col(f)) < float("inf"), F.col(f)).alias("value"))
        for f in S.FEATURES
    ]
    return df.select(day.alias("day"), F.inline(F.array(*cells)))


def feature_drift(history: DataFrame, lake: DataFrame) -> DataFrame:
    """The exact Kolmogorov-Smirnov distance of each feature and lake day from the history.

    One row per feature and day: ``history_values`` and ``day_values`` (finite
    ones), ``day_missing`` and ``distance``, which is null if either side has
    no values.

    Equal values are counted before anything is sorted. The counts are then cut
    into ranges of value; a running sum inside each range plus the total of
    the ranges before it gives the cumulative counts, so no task sorts a whole
    feature. Between two values of a day its own share is constant, so the
    distance is reached at one of them or just before it.
    """
    day = F.substring(S.INGEST_HOUR, 1, 10)
    cells = _values(history, F.lit(None).cast("string")).union(_values(lake, day))
    counts = cells.groupBy("feature", "day", "value").agg(F.count(F.lit(1)).alias("n"))
    ranges = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    path = Workspace(history.sparkSession, "feature_drift").path("counts")
    # Written, so that every later read sees the same ranges.
    counts.repartitionByRange(ranges, "feature", "value").withColumn("range", F.spark_partition_id()).write.parquet(path)
    counts = history.sparkSession.read.parquet(path)

    missing = F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0))
    found = F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0))
    sizes = counts.groupBy("feature", "day").agg(found.alias("found"), missing.alias("missing"))
    days = sizes.where(F.col("day").isNotNull()).select(
        "feature", "day", F.col("found").alias("day_values"), F.col("missing").alias("day_missing")
    )
    whole = sizes.where(F.col("day").isNull()).select("feature", F.col("found").alias("history_values"))

    values = counts.where(F.col("value").isNotNull()).withColumn("h", F.when(F.col("day").isNull(), F.col("n")).otherwise(0))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = values.groupBy("feature", "day", "range").agg(F.sum("n").alias("n")).select(
        "feature", "day", "range", F.coalesce(F.sum("n").over(earlier.partitionBy("feature", "day")), F.lit(0)).alias("n_before")
    )
    history_before = values.groupBy("feature", "range").agg(F.sum("h").alias("h")).select(
        "feature", "range", F.coalesce(F.sum("h").over(earlier.partitionBy("feature")), F.lit(0)).alias("h_before")
    )
    in_range = Window.partitionBy("feature", "range").orderBy("value")
    of_day = Window.partitionBy("feature", "range", "day").orderBy("value")
    up_to, same = (Window.unboundedPreceding, Window.currentRow), (Window.currentRow, Window.currentRow)
    running = values.select(
        "feature", "day", "range", "n",
        F.sum("h").over(in_range.rangeBetween(*up_to)).alias("h_to"),
        F.sum("h").over(in_range.rangeBetween(*same)).alias("h_at"),
        F.sum("n").over(of_day.rangeBetween(*up_to)).alias("n_to"),
    ).where(F.col("day").isNotNull())

    placed = running.join(before, ["feature", "day", "range"]).join(history_before, ["feature", "range"])
    placed = placed.join(days, ["feature", "day"]).join(whole, "feature")
    h, n = F.col("h_before") + F.col("h_to"), F.col("n_before") + F.col("n_to")

    def gap(h, n):
        return F.abs(F.try_divide(h, F.col("history_values")) - n / F.col("day_values"))

    distances = placed.groupBy("feature", "day").agg(
        F.max(F.greatest(gap(h, n), gap(h - F.col("h_at"), n - F.col("n")))).alias("distance")
    )
    return (
        days.join(whole, "feature", "left")
        .join(distances, ["feature", "day"], "left")
        .select("feature", "day", F.coalesce("history_values", F.lit(0)).alias("history_values"), "day_values", "day_missing", "distance")
    )
