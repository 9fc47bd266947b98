"""Jobs that train, save, reload and retrain the fraud forest."""

from __future__ import annotations

import logging

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.operators import lake as L
from cardwatch.operators import training as TR
from cardwatch.operators.forest import PROBABILITY, load_forest
from cardwatch.operators.history import confusion, finite_rows, with_ratios
from cardwatch.session import Workspace
from cardwatch.sources.tables import FOREST_NODES, HISTORY, LAKE, SCALER_STATS, read_table, table_path

log = logging.getLogger(__name__)


def train_full_forest(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the full-data preset on every complete history row, save it, and score those rows."""
    model_path = model_path or Workspace(spark, "train_full_forest").path("model")
    result = TR.train_full(read_table(spark, tables_dir, HISTORY), model_path)
    log.info("full preset trained on %d rows, saved to %s", result.training_rows, model_path)
    return result.scored


def train_sampled_forest(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                         fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Train the sampled preset on an exact stratified sample; score every complete row."""
    model_path = model_path or Workspace(spark, "train_sampled_forest").path("model")
    result = TR.train_sampled(read_table(spark, tables_dir, HISTORY), model_path, fraction=fraction, seed=seed)
    log.info("sampled preset trained on %d sampled rows, saved to %s", result.training_rows, model_path)
    return result.scored


def retrain_from_lake(spark: SparkSession, tables_dir: str, first_hour: str | None = None,
                      last_hour: str | None = None, model_path: str | None = None) -> DataFrame:
    """Retrain the full preset from complete lake rows labelled 0 or 1 within an hour range."""
    model_path = model_path or Workspace(spark, "retrain_from_lake").path("model")
    rows = L.retrain_snapshot(L.read_lake(spark, table_path(tables_dir, LAKE), first_hour, last_hour))
    result = TR.train_full(rows, model_path)
    log.info("retrained on %d lake rows, saved to %s", result.training_rows, model_path)
    return result.scored


def model_roundtrip(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    model_path = model_path or Workspace(spark, "model_roundtrip").path("model")
    return TR.model_roundtrip(read_table(spark, tables_dir, HISTORY), model_path, S.FEATURES, S.LABEL)


def _counts(scored: DataFrame) -> DataFrame:
    """``rows, frauds`` and the confusion counts of scored rows, fraud being predicted above one half."""
    label = F.col(S.LABEL)
    return scored.agg(F.count(F.lit(1)).alias("rows"), F.count_if(label == 1).alias("frauds"), *confusion(F.col(PROBABILITY) > 0.5, label))


def retrain_and_promote(spark: SparkSession, tables_dir: str, first_test_hour: str = "2026-03-07--00",
                        candidate_path: str | None = None, serving_path: str | None = None) -> DataFrame:
    """Train a candidate on older lake hours and put it into service if it beats the serving forest on newer ones.

    Rows that equal a training row are no test and are left out. The candidate
    is always saved to ``candidate_path``; ``serving_path``, from which
    detectors load their model, gets it only if its F1 score is the greater one.
    """
    ws = Workspace(spark, "retrain_and_promote")
    columns = [*S.FEATURES, S.LABEL]
    usable = finite_rows(L.read_lake(spark, table_path(tables_dir, LAKE))).where(F.col(S.LABEL).isin(0, 1))
    older = F.col(S.INGEST_HOUR) < first_test_hour
    training, newer = usable.where(older).select(columns), usable.where(~older).select(columns)
    row = F.struct(*columns).alias("row")
    test = newer.select("*", row).join(training.select(row), "row", "left_anti").drop("row")

    candidate = TR.train_full(training, candidate_path or ws.path("candidate"))
    current = load_forest(read_table(spark, tables_dir, FOREST_NODES), read_table(spark, tables_dir, SCALER_STATS), "sampled_100")
    results = {
        "candidate": _counts(TR.with_scores(candidate.model, test, [S.LABEL])),
        "current": _counts(current.score(test, keep=[S.LABEL])),
    }
    results = {name: counts.first() for name, counts in results.items()}  # one row each

    def f1(r) -> float | None:
        return 2 * r.tp / (2 * r.tp + r.fp + r.fn) if r.tp + r.fp + r.fn else None

    wins = (f1(results["candidate"]) or 0) > (f1(results["current"]) or 0)
    if wins:
        TR.save_model(candidate.model, serving_path or ws.path("serving"), candidate.training_rows)
    log.info("the candidate %s", "now serves" if wins else "stays out of service")
    rows = [
        (name, candidate.training_rows if name == "candidate" else None, r.rows, r.frauds, r.tp, r.fp, r.fn, r.tn, f1(r), wins == (name == "candidate"))
        for name, r in results.items()
    ]
    return spark.createDataFrame(
        rows, "model string, train_rows long, test_rows long, frauds long, tp long, fp long, fn long, tn long, f1 double, serving boolean"
    )


FOLDS = 3


def _fold(columns: list[str]) -> Column:
    """A fold for each row; rows that are equal in ``columns`` share one. Adding zero makes -0.0 equal to 0.0."""
    return F.pmod(F.xxhash64(*[F.col(c) + 0 for c in columns]), F.lit(FOLDS))


def preset_cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of both training presets on transactions that their models haven't seen.

    Each third of the history is scored by models trained on the other two.
    Copies of a row are in one third, so no model meets a row that it knows.
    """
    rows = finite_rows(read_table(spark, tables_dir, HISTORY)).where(F.col(S.LABEL).isin(0, 1))
    rows = rows.withColumn("fold", _fold(S.TRANSACTION_FIELDS))
    out = []
    for preset, train in (("full", TR.train_full), ("sampled", TR.train_sampled)):
        scored = [
            TR.with_scores(train(rows.where(F.col("fold") != fold)).model, rows.where(F.col("fold") == fold), [S.LABEL])
            for fold in range(FOLDS)
        ]
        out.append(_counts(reduce(DataFrame.union, scored)).select(F.lit(preset).alias("preset"), "*"))
    return with_ratios(reduce(DataFrame.union, out))


def hidden_frauds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived transactions stored as legitimate that a forest takes for frauds, with their probability.

    The archive stores unlabelled transactions as legitimate, so these are
    worth a review before retraining. Each third of the lake is judged by a
    forest trained on the other two; copies share a third, whatever their label.
    """
    rows = finite_rows(L.read_lake(spark, table_path(tables_dir, LAKE))).where(F.col(S.LABEL).isin(0, 1))
    rows = rows.withColumn("fold", _fold(S.FEATURES))
    found = []
    for fold in range(FOLDS):
        model = TR.train_full(rows.where(F.col("fold") != fold)).model
        suspects = rows.where((F.col("fold") == fold) & (F.col(S.LABEL) == 0))
        found.append(TR.with_scores(model, suspects, L.LAKE_COLUMNS).where(F.col(PROBABILITY) > 0.5).drop(TR.PREDICTION))
    return reduce(DataFrame.union, found)
