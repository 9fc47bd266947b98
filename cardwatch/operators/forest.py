"""Scoring with a frozen random forest stored as tables of nodes and scaler statistics.

The forest is a model, not data: its size is fixed by training, not by the
rows it scores. It is loaded once as flat arrays and travels to the tasks with
the plan. Scoring is a narrow operator without a shuffle: only the features of
a row go to a vectorized function, which returns the score; all other columns
stay in the JVM, whatever their values.

Tables:

* ``scaler_stats(model_id, position, feature, mean, std, with_mean)``
* ``forest_nodes(model_id, tree_id, node_id, feature_index, threshold,
  left_child, right_child, impurity_stats, …)``; node 0 is the root, a leaf has
  ``feature_index = -1`` and scores ``impurity_stats[1] / sum(impurity_stats)``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROBABILITY = "fraud_probability"
PREDICTION = "prediction"

# Trees walked side by side; their scores add up tree by tree, so memory doesn't grow with the forest.
TREES_AT_ONCE = 32


@dataclass(frozen=True, eq=False)
class FrozenForest:
    """Node arrays in tree and node order; ``left`` and ``right`` are indexes into them, ``roots`` the trees' first nodes."""

    model_id: str
    features: tuple[str, ...]
    means: np.ndarray
    stds: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    leaf_score: np.ndarray
    roots: np.ndarray

    @classmethod
    def load(cls, nodes: DataFrame, scaler: DataFrame, model_id: str) -> FrozenForest:
        stats = scaler.where(F.col("model_id") == model_id).orderBy("position").toPandas()
        if stats.empty:
            raise ValueError(f"no scaler statistics for model {model_id!r}")
        if stats["position"].tolist() != list(range(len(stats))):
            raise ValueError(f"scaler positions of {model_id!r} are not 0..{len(stats) - 1}")
        score = F.element_at("impurity_stats", 2) / F.aggregate("impurity_stats", F.lit(0.0), lambda a, b: a + b)
        columns = ["tree_id", "node_id", "feature_index", "threshold", "left_child", "right_child"]
        rows = nodes.where(F.col("model_id") == model_id).select(*columns, score.alias("score")).toPandas()
        if rows.empty:
            raise ValueError(f"no trees for model {model_id!r}")
        rows = rows.sort_values(["tree_id", "node_id"], ignore_index=True)
        tree = rows["tree_id"].to_numpy(np.int64) << 32
        place = tree + rows["node_id"].to_numpy(np.int64)
        leaf = rows["feature_index"].to_numpy() < 0

        def child(column: str) -> np.ndarray:
            return np.where(leaf, np.arange(len(rows)), np.searchsorted(place, tree + rows[column].to_numpy(np.int64)))

        return cls(
            model_id,
            tuple(stats["feature"]),
            np.where(stats["with_mean"], stats["mean"], 0.0).astype(float),
            stats["std"].to_numpy(float),
            np.where(leaf, 0, rows["feature_index"]).astype(np.int64),
            # A split without a threshold compares as unknown, so rows go right, as in SQL.
            rows["threshold"].astype(float).fillna(-np.inf).to_numpy(),
            child("left_child"),
            child("right_child"),
            rows["score"].astype(float).fillna(0.0).to_numpy(),
            np.flatnonzero(rows["node_id"].to_numpy() == 0),
        )

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Mean leaf fraud share over the trees; NaN where a feature isn't a finite number."""
        finite = np.isfinite(rows).all(axis=1)
        x = (np.where(finite[:, None], rows, 0.0) - self.means) / self.stds
        row, total = np.arange(len(x))[:, None], np.zeros(len(x))
        for first in range(0, len(self.roots), TREES_AT_ONCE):
            at = np.repeat(self.roots[None, first : first + TREES_AT_ONCE], len(x), axis=0)
            while True:
                below = np.where(x[row, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
                if (below == at).all():
                    break
                at = below
            for tree in range(at.shape[1]):
                total += self.leaf_score[at[:, tree]]
        return np.where(finite, total / len(self.roots), np.nan)

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """What each feature adds to the probability of each row, all features finite.

        A step from a split to its child changes the fraud share; the change
        counts for the feature that the split tests.
        """
        x = (rows - self.means) / self.stds
        row, out = np.arange(len(x)), np.zeros(x.shape)
        for root in self.roots:
            at = np.full(len(x), root)
            while True:
                below = np.where(x[row, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
                if (below == at).all():
                    break
                out[row, self.feature[at]] += self.leaf_score[below] - self.leaf_score[at]
                at = below
        return out / len(self.roots)

    def explain(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """One row per row of ``df`` and feature: the columns ``keep``, ``feature``, its ``value`` and ``contribution``."""

        @F.pandas_udf("array<double>")
        def contributions(*features: pd.Series) -> pd.Series:
            return pd.Series(list(self.contributions(np.column_stack([f.to_numpy(float) for f in features]))))

        values = [F.col(f).cast("double") for f in self.features]
        names = F.array(*(F.lit(f) for f in self.features))
        explained = df.select(*keep, F.array(*values).alias("_values"), contributions(*values).alias("_parts"))
        parts = F.arrays_zip(names.alias("feature"), F.col("_values").alias("value"), F.col("_parts").alias("contribution"))
        return explained.select(*keep, F.inline(parts).alias("feature", "value", "contribution")).withColumn(
            "contribution", F.round("contribution", 9)
        )

    def _probability(self) -> Column:
        @F.pandas_udf("double")
        def probability(*features: pd.Series) -> pd.Series:
            return pd.Series(self.probabilities(np.column_stack([f.to_numpy(float, na_value=np.nan) for f in features])))

        return probability(*(F.col(f).cast("double") for f in self.features))

    def _finite(self) -> Column:
        cond = F.lit(True)
        for f in self.features:
            cond = cond & F.col(f).isNotNull() & (F.abs(F.col(f)) < F.lit(float("inf")))
        return cond

    def score(self, df: DataFrame, keep: list[str] | None = None, keep_unscorable: bool = False) -> DataFrame:
        """Rows with all features finite get ``fraud_probability`` and ``prediction``.

        Other rows are left out, or with ``keep_unscorable`` passed on with null
        scores. ``keep`` picks the input columns to pass on (default: all).
        """
        keep = list(df.columns) if keep is None else list(dict.fromkeys(keep))
        scorable = df if keep_unscorable else df.where(self._finite())
        # Emitted through a one-row generator: a filter on the score then stays above it and doesn't compute it again.
        scored = scorable.select(*keep, self._probability().alias("_probability")).select(
            *keep, F.inline(F.array(F.struct(F.col("_probability").alias(PROBABILITY))))
        )
        prediction = F.when(F.col(PROBABILITY).isNotNull(), (F.col(PROBABILITY) > F.lit(0.5)).cast("int"))
        return scored.withColumn(PREDICTION, prediction)


def load_forest(nodes: DataFrame, scaler: DataFrame, model_id: str) -> FrozenForest:
    return FrozenForest.load(nodes, scaler, model_id)
