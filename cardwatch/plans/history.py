"""Jobs over the labelled history: the amount rule, features, labels, samples, scaling and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch import schema as S
from cardwatch.operators import history as H
from cardwatch.operators import sampling, scaling
from cardwatch.operators.rules import rule_filter
from cardwatch.session import staged
from cardwatch.sources.tables import HISTORY, read_table

# Expected results as DuckDB SQL, for the queries whose results SQL states exactly.
AMOUNTS_ABOVE_THRESHOLD_SQL = """
SELECT * FROM txn_history WHERE Amount > 2000 AND NOT isnan(Amount)
"""

LABEL_AS_DOUBLE_SQL = """
SELECT * REPLACE (CAST(Class AS DOUBLE) AS Class) FROM txn_history
"""

FEATURES_AND_LABEL_SQL = """
SELECT * EXCLUDE (Time, Class), CAST(Class AS DOUBLE) AS label FROM txn_history
"""

CLASS_SHARES_SQL = """
SELECT Class, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM txn_history GROUP BY Class
"""

RULE_CONFUSION_SQL = """
WITH t AS (
  SELECT Class, coalesce(Amount > 2000 AND NOT isnan(Amount), false) AS alert
  FROM txn_history WHERE Class IN (0, 1))
SELECT count(*) FILTER (WHERE alert AND Class = 1) AS tp,
       count(*) FILTER (WHERE alert AND Class = 0) AS fp,
       count(*) FILTER (WHERE NOT alert AND Class = 1) AS fn,
       count(*) FILTER (WHERE NOT alert AND Class = 0) AS tn,
       tp / nullif(tp + fp, 0) AS precision,
       tp / nullif(tp + fn, 0) AS recall
FROM t
"""

SAMPLE_QUOTAS_SQL = """
WITH c AS (SELECT Class, count(*) AS n_c FROM txn_history GROUP BY Class),
     k AS (SELECT *, sum(n_c) OVER () AS n, floor(sum(n_c) OVER () * 5 / 100)::HUGEINT AS k FROM c),
     q AS (SELECT *, (k * n_c) // n AS base, (k * n_c) % n AS rem FROM k),
     r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, Class) AS rk, k - sum(base) OVER () AS leftover FROM q)
SELECT Class, n_c AS rows_in_class,
       CAST(base + CASE WHEN rk <= leftover THEN 1 ELSE 0 END AS BIGINT) AS sample_rows,
       CAST(k AS BIGINT) AS total_sample
FROM r
"""

# The table is read once (materialized) so that no NaN test is pushed into the Parquet scan.
FEATURE_STATISTICS_SQL = "WITH h AS MATERIALIZED (SELECT * FROM txn_history)\n" + "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS feature, {i} AS position, count(*) AS rows,
       count(*) FILTER (WHERE {f} IS NULL) AS nulls, count(*) FILTER (WHERE isnan({f})) AS nans,
       avg({f}) FILTER (WHERE NOT isnan({f})) AS mean,
       stddev_samp({f}) FILTER (WHERE NOT isnan({f})) AS stddev_samp,
       stddev_pop({f}) FILTER (WHERE NOT isnan({f})) AS stddev_pop,
       min({f}) FILTER (WHERE NOT isnan({f})) AS min, max({f}) FILTER (WHERE NOT isnan({f})) AS max
FROM h"""
    for i, f in enumerate(S.FEATURES)
)


# Amounts tried by the threshold sweep: 500 to 5000 in steps of 500.
SWEEP_THRESHOLDS = tuple(float(t) for t in range(500, 5001, 500))

RULE_THRESHOLD_SWEEP_SQL = """
WITH t AS (SELECT unnest(range(500, 5001, 500))::DOUBLE AS threshold),
a AS (SELECT t.threshold, h.Class, coalesce(h.Amount > t.threshold AND NOT isnan(h.Amount), false) AS alert
      FROM txn_history h, t WHERE h.Class IN (0, 1))
SELECT threshold,
       count(*) FILTER (WHERE alert AND Class = 1) AS tp,
       count(*) FILTER (WHERE alert AND Class = 0) AS fp,
       count(*) FILTER (WHERE NOT alert AND Class = 1) AS fn,
       count(*) FILTER (WHERE NOT alert AND Class = 0) AS tn,
       tp / nullif(tp + fp, 0) AS precision,
       tp / nullif(tp + fn, 0) AS recall
FROM a GROUP BY threshold
"""


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, HISTORY)


def amount_rule_batch(spark: SparkSession, tables_dir: str, threshold: float = S.AMOUNT_THRESHOLD) -> DataFrame:
    """History rows whose Amount is strictly above the threshold, passed on whole."""
    return rule_filter(_history(spark, tables_dir), threshold)


def feature_label_split(spark: SparkSession, tables_dir: str, excluded=S.NON_FEATURES) -> DataFrame:
    """Every column but Time and Class as features, in table order, then the label as double."""
    return H.feature_label_split(_history(spark, tables_dir), excluded)


def label_cast_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.label_cast_double(_history(spark, tables_dir))


def stratified_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """An exact stratified sample: each class's largest-remainder quota of rows, chosen by seeded hash."""
    return sampling.stratified_sample(_history(spark, tables_dir), S.LABEL, fraction, seed)


def sample_class_counts(spark: SparkSession, tables_dir: str, fraction: float = 0.05) -> DataFrame:
    return sampling.quotas(_history(spark, tables_dir), S.LABEL, fraction)


def approx_stratified_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    return sampling.approx_stratified_sample(_history(spark, tables_dir), S.LABEL, fraction, seed)


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.feature_vectors(_history(spark, tables_dir))


def unit_variance_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows with every feature divided by its sample standard deviation."""
    return scaling.unit_variance_scaling(H.complete_rows(_history(spark, tables_dir)))


def zscore_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows with every feature centred and divided by its population standard deviation."""
    return scaling.zscore_scaling(H.complete_rows(_history(spark, tables_dir)))


def sampled_scaled_features(spark: SparkSession, tables_dir: str, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """The sampled preset's training set: the exact sample of complete rows, z-scored over the sample."""
    rows = H.complete_rows(_history(spark, tables_dir))
    sample = staged(sampling.stratified_sample(rows, S.LABEL, fraction, seed), "sampled_scaled_features")
    return scaling.zscore_scaling(sample)


def feature_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.feature_summary_stats(_history(spark, tables_dir))


def history_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.class_balance(_history(spark, tables_dir))


def amount_quantiles_approx(spark: SparkSession, tables_dir: str, relative_error: float = 0.001) -> DataFrame:
    return H.amount_quantiles(_history(spark, tables_dir), "Amount", relative_error)


def rule_alert_quality(spark: SparkSession, tables_dir: str, threshold: float = S.AMOUNT_THRESHOLD) -> DataFrame:
    return H.rule_alert_quality(_history(spark, tables_dir), threshold)


def rule_threshold_sweep(spark: SparkSession, tables_dir: str, thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Precision and recall of the amount rule over a range of thresholds, to tune the threshold."""
    return H.rule_threshold_sweep(_history(spark, tables_dir), thresholds)
