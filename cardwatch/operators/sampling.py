"""Stratified sampling: exact quotas by largest remainder, and the per-row approximate form.

Exact sampling ranks rows by a seeded hash of their content. To stay balanced
when one class (or one repeated row) holds most of the data, no task ever sees a
whole class:

1. rows are hashed into a fixed number of buckets and counted per (class, bucket);
2. a running count over that small histogram finds, per class, the bucket where
   the quota runs out; buckets before it are taken whole;
3. rows of that one bucket are collapsed into groups of identical rows (partial
   aggregation shrinks a hot repeated row to a count), ordered by hash, and the
   last group is cut to size; identical rows are interchangeable, so the chosen
   multiset does not depend on partitioning;
4. the chosen copies of those groups are generated back in parallel chunks.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.session import staged

# Rows per generated chunk when identical rows of a cut group are re-emitted.
_COPY_CHUNK = 1_000_000
# Rows are hashed into 2 ** _BUCKET_BITS buckets; only one bucket of each class is ranked.
_BUCKET_BITS = 20


def quotas(df: DataFrame, label: str = S.LABEL, fraction: float = 0.05) -> DataFrame:
    """Per class: ``label, rows_in_class, sample_rows, total_sample``.

    ``k = floor(fraction·n)``; class c gets ``floor(k·n_c/n)`` and the leftover
    rows go one each to the largest remainders, ties to the smaller label. All
    arithmetic is exact (decimal), so it holds at any row count.
    """
    return _quotas_of(df.groupBy(label).agg(F.count(F.lit(1)).alias("rows_in_class")), label, fraction)


def _quotas_of(counts: DataFrame, label: str, fraction: float) -> DataFrame:
    frac = F.lit(Decimal(repr(fraction))).cast("decimal(38,18)")
    everything = Window.partitionBy()
    n = F.sum("rows_in_class").over(everything).cast("decimal(38,0)")
    with_k = counts.withColumn("_n", n).withColumn("_k", F.floor(F.col("_n") * frac).cast("decimal(38,0)"))
    prod = F.col("_k") * F.col("rows_in_class").cast("decimal(38,0)")
    rem = prod % F.col("_n")
    base = ((prod - rem) / F.col("_n")).cast("bigint")
    ranked = with_k.withColumn("_base", base).withColumn("_rem", rem)
    leftover = F.col("_k").cast("bigint") - F.sum("_base").over(everything)
    order = Window.partitionBy().orderBy(F.col("_rem").desc(), F.col(label).asc())
    extra = F.when(F.row_number().over(order) <= leftover, 1).otherwise(0)
    return ranked.select(
        label,
        "rows_in_class",
        (F.col("_base") + extra).cast("bigint").alias("sample_rows"),
        F.col("_k").cast("bigint").alias("total_sample"),
    )


def _row_hashes(df: DataFrame, seed: int) -> tuple[Column, Column]:
    cols = [F.col(c) for c in df.columns]
    return F.xxhash64(F.lit(seed), *cols), F.hash(F.lit(seed), *cols)


def _plan(df: DataFrame, label: str, fraction: float, seed: int) -> DataFrame:
    """Rows with their hashes, their class's cut bucket and how many rows to take inside it.

    One pass counts the rows per class and bucket; class sizes, quotas and cut
    points all follow from those counts.
    """
    h1, h2 = _row_hashes(df, seed)
    keyed = df.withColumn("_h1", h1).withColumn("_h2", h2).withColumn(
        "_bucket", F.shiftrightunsigned(F.col("_h1"), 64 - _BUCKET_BITS).cast("int")
    )
    hist = staged(keyed.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_cnt")), "sample_histogram")
    sizes = hist.groupBy(label).agg(F.sum("_cnt").alias("rows_in_class"))
    quota = _quotas_of(sizes, label, fraction).select(label, F.col("sample_rows").alias("_quota"))
    running = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    cut = (
        hist.withColumn("_incl", F.sum("_cnt").over(running))
        .join(quota, label)
        .where((F.col("_incl") >= F.col("_quota")) & (F.col("_quota") > 0))
        .groupBy(label)
        .agg(F.min_by(F.struct("_bucket", (F.col("_quota") - (F.col("_incl") - F.col("_cnt"))).alias("_need")), "_bucket").alias("c"))
        .select(label, F.col("c._bucket").alias("_cut"), F.col("c._need").alias("_need"))
    )
    # Written with one row per class, so that Spark knows its size when it chooses the join.
    return keyed.join(staged(cut, "sample_cuts"), label, "left").fillna({"_cut": -1, "_need": 0})


def _boundary_groups(keyed: DataFrame, label: str, content: list[str]) -> DataFrame:
    """Groups of identical rows in each class's cut bucket, with how many copies to take."""
    groups = (
        keyed.where(F.col("_bucket") == F.col("_cut"))
        .groupBy("_h1", "_h2", *content)
        .agg(F.count(F.lit(1)).alias("_copies"), F.first("_need").alias("_need"))
    )
    order = Window.partitionBy(label).orderBy("_h1", "_h2", *content).rowsBetween(Window.unboundedPreceding, 0)
    before = F.sum("_copies").over(order) - F.col("_copies")
    take = F.least(F.greatest(F.col("_need") - before, F.lit(0)), F.col("_copies"))
    return groups.withColumn("_take", take.cast("bigint"))


def _emit_copies(groups: DataFrame, count_col: str, content: list[str]) -> DataFrame:
    """``count_col`` copies of each group's row, generated in parallel chunks."""
    chunks = groups.where(F.col(count_col) > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), ((F.col(count_col) - 1) / _COPY_CHUNK).cast("bigint")))
    )
    chunks = chunks.repartition("_h1", "_chunk")
    size = F.least(F.lit(_COPY_CHUNK), F.col(count_col) - F.col("_chunk") * _COPY_CHUNK)
    return chunks.withColumn("_i", F.explode(F.sequence(F.lit(1), size))).select(*content)


def stratified_sample(df: DataFrame, label: str = S.LABEL, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Exactly the quota of rows of each class, chosen by a seeded hash of the row."""
    content = list(df.columns)
    keyed = _plan(df, label, fraction, seed)
    below = keyed.where(F.col("_bucket") < F.col("_cut")).select(*content)
    edge = _emit_copies(_boundary_groups(keyed, label, content), "_take", content)
    return below.unionByName(edge)


def mark_stratified_sample(
    df: DataFrame, label: str = S.LABEL, fraction: float = 0.05, seed: int = 42, flag: str = "in_sample"
) -> DataFrame:
    """Every row with a boolean ``flag``: true for exactly the rows ``stratified_sample`` returns."""
    content = list(df.columns)
    keyed = _plan(df, label, fraction, seed)
    outside = keyed.where(F.col("_bucket") != F.col("_cut")).select(
        *content, (F.col("_bucket") < F.col("_cut")).alias(flag)
    )
    taken = F.struct(F.col("_take").alias("_n"), F.lit(True).alias(flag))
    left = F.struct((F.col("_copies") - F.col("_take")).alias("_n"), F.lit(False).alias(flag))
    groups = _boundary_groups(keyed, label, content).select("_h1", *content, F.inline(F.array(taken, left)))
    return outside.unionByName(_emit_copies(groups, "_n", [*content, flag]))


def approx_stratified_sample(
    df: DataFrame, label: str = S.LABEL, fraction: float | dict = 0.05, seed: int = 42
) -> DataFrame:
    """Keep each row independently with its class's probability (Bernoulli sampling)."""
    if isinstance(fraction, dict):
        p = F.lit(0.0)
        for value, frac in fraction.items():
            p = F.when(F.col(label) == F.lit(value), F.lit(float(frac))).otherwise(p)
    else:
        p = F.lit(float(fraction))
    return df.where(F.rand(seed) < p)
