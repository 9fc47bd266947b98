"""Feature scaling fitted in one aggregation pass and applied as plain column arithmetic.

Fitting reduces the data to one row of 2 × 29 statistics (partial aggregation,
no shuffle of rows); applying them is a narrow projection with the statistics
as literals, the same shape as a fitted scaler model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch import schema as S


@dataclass(frozen=True)
class FittedScaler:
    """Per-feature centre and divisor; ``with_mean`` false means no centring."""

    features: tuple[str, ...]
    means: tuple[float | None, ...]
    stds: tuple[float | None, ...]
    with_mean: bool

    def column(self, i: int, zero_std: str) -> Column:
        f, m, s = self.features[i], self.means[i], self.stds[i]
        x = F.col(f)
        centred = x - F.lit(m) if self.with_mean else x
        if s is None or s == 0.0:
            # A constant (or single-valued) feature: either zero it or leave it centred.
            return F.lit(0.0) if zero_std == "zero" else centred
        return centred / F.lit(s)

    def transform(self, df: DataFrame, keep: Sequence[str] = (), zero_std: str = "centre") -> DataFrame:
        """``keep`` columns, then every feature scaled under its own name."""
        return df.select(*keep, *[self.column(i, zero_std).alias(f) for i, f in enumerate(self.features)])


def fit_unit_variance(df: DataFrame, features: Sequence[str] = S.FEATURES) -> FittedScaler:
    """Divisors are sample standard deviations (n − 1); there is no centring."""
    row = df.agg(*[F.stddev_samp(f).alias(f"s{i}") for i, f in enumerate(features)]).first()
    stds = tuple(row[f"s{i}"] for i in range(len(features)))
    return FittedScaler(tuple(features), tuple(0.0 for _ in features), stds, with_mean=False)


def fit_zscore(df: DataFrame, features: Sequence[str] = S.FEATURES) -> FittedScaler:
    """Centres are means and divisors population standard deviations (n)."""
    aggs = []
    for i, f in enumerate(features):
        aggs += [F.avg(f).alias(f"m{i}"), F.stddev_pop(f).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return FittedScaler(
        tuple(features),
        tuple(row[f"m{i}"] for i in range(len(features))),
        tuple(row[f"s{i}"] for i in range(len(features))),
        with_mean=True,
    )


def unit_variance_scaling(df: DataFrame, features: Sequence[str] = S.FEATURES, label: str = S.LABEL) -> DataFrame:
    """``label`` and each feature as ``x / s``; 0 when ``s`` is 0 or undefined."""
    return fit_unit_variance(df, features).transform(df, keep=[label], zero_std="zero")


def zscore_scaling(df: DataFrame, features: Sequence[str] = S.FEATURES, label: str = S.LABEL) -> DataFrame:
    """``label`` and each feature as ``(x − m) / s``; ``x − m`` when ``s`` is 0."""
    return fit_zscore(df, features).transform(df, keep=[label], zero_std="centre")
