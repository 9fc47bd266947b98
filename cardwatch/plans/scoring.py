"""Jobs that score the history with a frozen forest and measure the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.operators.forest import PREDICTION, PROBABILITY, FrozenForest, load_forest
from cardwatch.operators.history import confusion, with_ratios
from cardwatch.sources.tables import FOREST_NODES, HISTORY, SCALER_STATS, read_table


# Expected results as DuckDB SQL: walk every tree of the model node by node with a recursive query.
FOREST_SCORES_SQL = """
WITH RECURSIVE
rows AS (SELECT row_number() OVER () AS rid, * FROM txn_history WHERE isfinite(V1) AND isfinite(V2) AND isfinite(V3) AND isfinite(V4) AND isfinite(V5) AND isfinite(V6) AND isfinite(V7) AND isfinite(V8) AND isfinite(V9) AND isfinite(V10) AND isfinite(V11) AND isfinite(V12) AND isfinite(V13) AND isfinite(V14) AND isfinite(V15) AND isfinite(V16) AND isfinite(V17) AND isfinite(V18) AND isfinite(V19) AND isfinite(V20) AND isfinite(V21) AND isfinite(V22) AND isfinite(V23) AND isfinite(V24) AND isfinite(V25) AND isfinite(V26) AND isfinite(V27) AND isfinite(V28) AND isfinite(Amount)),
cols AS (UNPIVOT (SELECT rid, V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, Amount FROM rows) ON V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, Amount INTO NAME feature VALUE x),
stats AS (SELECT * FROM scaler_stats WHERE model_id = 'full_20x5'),
scaled AS (
  SELECT c.rid, s.position, CASE WHEN s.with_mean THEN (c.x - s.mean) / s.std ELSE c.x / s.std END AS sx
  FROM cols c JOIN stats s ON s.feature = c.feature),
nodes AS (SELECT * FROM forest_nodes WHERE model_id = 'full_20x5'),
walk AS (
  SELECT r.rid, t.tree_id, 0 AS node_id FROM rows r, (SELECT DISTINCT tree_id FROM nodes) t
  UNION ALL
  SELECT w.rid, w.tree_id, CASE WHEN s.sx <= n.threshold THEN n.left_child ELSE n.right_child END
  FROM walk w
  JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id AND n.feature_index >= 0
  JOIN scaled s ON s.rid = w.rid AND s.position = n.feature_index),
per_row AS (
  SELECT w.rid, avg(n.impurity_stats[2] / list_sum(n.impurity_stats)) AS fraud_probability
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id AND n.feature_index = -1
  GROUP BY w.rid)
SELECT r.Time, r.Amount, r.Class, p.fraud_probability,
       CASE WHEN p.fraud_probability > 0.5 THEN 1 ELSE 0 END AS prediction
FROM per_row p JOIN rows r USING (rid)
"""


def _forest(spark: SparkSession, tables_dir: str, model_id: str) -> FrozenForest:
    return load_forest(read_table(spark, tables_dir, FOREST_NODES), read_table(spark, tables_dir, SCALER_STATS), model_id)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, HISTORY)


def frozen_forest_scores(spark: SparkSession, tables_dir: str, model_id: str = "full_20x5") -> DataFrame:
    forest = _forest(spark, tables_dir, model_id)
    scored = forest.score(_history(spark, tables_dir), keep=["Time", "Amount", S.LABEL, *S.FEATURES])
    return scored.select("Time", "Amount", S.LABEL, PROBABILITY, PREDICTION)


def model_fraud_filter(spark: SparkSession, tables_dir: str, model_id: str = "sampled_100") -> DataFrame:
    """History rows the forest predicts as fraud, passed on whole without a score."""
    history = _history(spark, tables_dir)
    scored = _forest(spark, tables_dir, model_id).score(history)
    return scored.where(F.col(PROBABILITY) > 0.5).select(*history.columns)


def model_alert_quality(spark: SparkSession, tables_dir: str, model_id: str = "sampled_100") -> DataFrame:
    """Confusion counts of the forest against the labels; unscored rows never alert and are counted."""
    history = _history(spark, tables_dir)
    scored = _forest(spark, tables_dir, model_id).score(history, keep=[S.LABEL], keep_unscorable=True)
    alert = F.coalesce(F.col(PROBABILITY) > 0.5, F.lit(False))
    counts = scored.agg(
        *confusion(alert, F.col(S.LABEL)),
        F.count(F.when(F.col(PROBABILITY).isNull(), 1)).alias("unscored"),
    )
    return with_ratios(counts).select(
        F.lit(model_id).alias("model_id"), "tp", "fp", "fn", "tn", "precision", "recall", "unscored"
    )


def frozen_model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows counted by the pair of predictions of the two frozen forests, on rows both can score."""
    history = _history(spark, tables_dir)
    full = _forest(spark, tables_dir, "full_20x5")
    sampled = _forest(spark, tables_dir, "sampled_100")
    first = full.score(history, keep=[S.LABEL, *S.FEATURES]).withColumnRenamed(PREDICTION, "pred_full").drop(PROBABILITY)
    both = sampled.score(first, keep=[S.LABEL, "pred_full", *S.FEATURES]).withColumnRenamed(PREDICTION, "pred_sampled")
    return both.groupBy("pred_full", "pred_sampled").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col(S.LABEL) == 1, 1)).alias("frauds")
    )


def score_distribution(spark: SparkSession, tables_dir: str, model_id: str = "full_20x5", bins: int = 10) -> DataFrame:
    """Histogram of fraud probability in equal bins (1.0 in the last), by label."""
    scored = _forest(spark, tables_dir, model_id).score(_history(spark, tables_dir), keep=[S.LABEL, *S.FEATURES])
    b = F.least(F.floor(F.col(PROBABILITY) * bins), F.lit(bins - 1)).cast("int")
    return scored.groupBy(b.alias("bin"), S.LABEL).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(PROBABILITY).alias("mean_probability")
    )


CUTOFFS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def model_threshold_sweep(
    spark: SparkSession, tables_dir: str, model_id: str = "sampled_100", cutoffs: tuple[float, ...] = CUTOFFS
) -> DataFrame:
    """Confusion counts, precision and recall of a forest at several probability cut-offs, to choose the alert threshold."""
    history = _history(spark, tables_dir).where(F.col(S.LABEL).isin(0, 1))
    scored = _forest(spark, tables_dir, model_id).score(history, keep=[S.LABEL], keep_unscorable=True)
    at_each = scored.withColumn("cutoff", F.explode(F.array(*map(F.lit, cutoffs))))
    alert = F.coalesce(F.col(PROBABILITY) > F.col("cutoff"), F.lit(False))
    counts = with_ratios(at_each.groupBy("cutoff").agg(*confusion(alert, F.col(S.LABEL))))
    return counts.select("cutoff", "tp", "fp", "fn", "tn", "precision", "recall")
