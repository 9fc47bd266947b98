"""Training the fraud forest with MLlib, in two presets, saved as one ``PipelineModel``.

* Full preset: every usable row; features divided by their sample standard
  deviation (MLlib ``StandardScaler``, no centring); 20 trees of depth 5.
* Sampled preset: an exact stratified 5% sample; features centred and divided
  by their population standard deviation over the sample (a ``SQLTransformer``
  stage holding the fitted statistics); 100 trees, √n features per split, depth
  up to 30.

Both models score with ``transform`` and can be loaded by the streaming scorer.
The label is declared binary in its column metadata, so a sample without a
fraud row still yields a two-class model.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.operators.history import complete_rows
from cardwatch.operators.sampling import mark_stratified_sample
from cardwatch.operators.scaling import FittedScaler, fit_zscore

log = logging.getLogger(__name__)

LABEL_COL = "label"
RAW = "raw_features"
VECTOR = "features_vector"
PROBABILITY = "fraud_probability"
PREDICTION = "prediction"
_MODEL_OUTPUTS = (RAW, VECTOR, "rawPrediction", "probability", "prediction", "_scaled_probability")


def binary_label(label: str = S.LABEL):
    """The label as double, declared as a two-valued nominal attribute for MLlib."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": LABEL_COL}}
    return F.col(label).try_cast("double").alias(LABEL_COL, metadata=meta)


@dataclass(frozen=True)
class ForestPreset:
    num_trees: int
    max_depth: int
    feature_subset: str = "auto"
    max_bins: int = 32
    seed: int = 42

    def classifier(self) -> RandomForestClassifier:
        return RandomForestClassifier(
            labelCol=LABEL_COL,
            featuresCol=VECTOR,
            numTrees=self.num_trees,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            impurity="gini",
            bootstrap=True,
            featureSubsetStrategy=self.feature_subset,
            seed=self.seed,
            cacheNodeIds=True,
            checkpointInterval=10,
        )


FULL_PRESET = ForestPreset(num_trees=20, max_depth=5)
SAMPLED_PRESET = ForestPreset(num_trees=100, max_depth=30, feature_subset="sqrt", seed=42)


def unit_variance_pipeline(features: Sequence[str] = S.FEATURES, preset: ForestPreset = FULL_PRESET) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(features), outputCol=RAW, handleInvalid="error")
    scaler = StandardScaler(inputCol=RAW, outputCol=VECTOR, withMean=False, withStd=True)
    return Pipeline(stages=[assembler, scaler, preset.classifier()])


def zscore_statement(scaler: FittedScaler) -> str:
    """SQL for a ``SQLTransformer`` that replaces each feature by its z-score (``x − m`` when s is 0)."""
    parts = []
    for f, m, s in zip(scaler.features, scaler.means, scaler.stds):
        centred = f"(`{f}` - CAST('{float(m)!r}' AS DOUBLE))"
        expr = centred if not s else f"{centred} / CAST('{float(s)!r}' AS DOUBLE)"
        parts.append(f"{expr} AS `_z_{f}`")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def zscore_pipeline(scaler: FittedScaler, preset: ForestPreset = SAMPLED_PRESET) -> Pipeline:
    z = SQLTransformer(statement=zscore_statement(scaler))
    assembler = VectorAssembler(inputCols=[f"_z_{f}" for f in scaler.features], outputCol=VECTOR, handleInvalid="error")
    return Pipeline(stages=[z, assembler, preset.classifier()])


def with_scores(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``fraud_probability`` (mean tree fraud share) and ``prediction``."""
    out = model.transform(df)
    prob = vector_to_array(F.col("probability")).getItem(1)
    return out.select(
        *keep, prob.alias(PROBABILITY), (prob > F.lit(0.5)).cast("int").alias(PREDICTION)
    )


@dataclass
class TrainResult:
    model: PipelineModel
    path: str | None
    training_rows: int
    scored: DataFrame


def save_model(model: PipelineModel, path: str, training_rows: int) -> None:
    """Save a model as the newest version under ``path``, with the number of rows it was trained on.

    It takes the place of the version before once it is complete. Jobs that
    still read the older one are not disturbed.
    """
    spark = SparkSession.active()
    version = (_newest(spark, path) or (0, 0))[0] + 1
    folder = f"{path}/version={version}"
    model.save(f"{folder}/model")
    # Written last: a version counts from then on.
    spark.range(1).select(F.lit(training_rows).cast("bigint").alias("training_rows")).write.parquet(f"{folder}/training_rows")
    log.info("saved version %d of the model to %s", version, path)


def _newest(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """The newest complete version under ``path`` and its number of training rows."""
    try:
        saved = spark.read.schema("training_rows bigint").parquet(f"{path}/version=*/training_rows")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    version = F.regexp_extract(F.col("_metadata.file_path"), r"/version=(\d+)/training_rows/", 1).cast("int")
    row = saved.select(version.alias("version"), "training_rows").orderBy(F.desc("version")).first()
    return row and (row.version, row.training_rows)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """The newest model saved under ``path``."""
    newest = _newest(spark, path)
    if newest is None:
        raise FileNotFoundError(f"no model was saved under {path}")
    return PipelineModel.load(f"{path}/version={newest[0]}/model")


def saved_training_rows(spark: SparkSession, path: str) -> int:
    """The number of rows that the newest model saved under ``path`` was trained on."""
    newest = _newest(spark, path)
    if newest is None:
        raise FileNotFoundError(f"no model was saved under {path}")
    return newest[1]


def _prepare(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    return complete_rows(df, features).select(*features, F.col(label).cast("int").alias(label), binary_label(label))


def train_full(
    df: DataFrame, model_path: str | None = None, features: Sequence[str] = S.FEATURES,
    label: str = S.LABEL, preset: ForestPreset = FULL_PRESET,
) -> TrainResult:
    """Fit the full-data preset on every complete row, save it, and score the training rows."""
    rows = _prepare(df, features, label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = rows.count()
        log.info("training the full preset on %d rows", n)
        model = unit_variance_pipeline(features, preset).fit(rows)
    finally:
        rows.unpersist()
    if model_path:
        save_model(model, model_path, n)
    scored = with_scores(model, _prepare(df, features, label), [*features, label])
    return TrainResult(model, model_path, n, scored)


def train_sampled(
    df: DataFrame, model_path: str | None = None, features: Sequence[str] = S.FEATURES,
    label: str = S.LABEL, fraction: float = 0.05, seed: int = 42, preset: ForestPreset = SAMPLED_PRESET,
) -> TrainResult:
    """Fit the sampled preset on an exact stratified sample of the complete rows.

    Returns every complete row scored, with ``in_sample`` marking the training rows.
    """
    base = complete_rows(df, features).select(*features, F.col(label).cast("int").alias(label))
    marked = mark_stratified_sample(base, label, fraction, seed)
    sample = marked.where("in_sample").select(*features, label, binary_label(label)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = sample.count()
        log.info("sampled preset: %d training rows", n)
        scaler = fit_zscore(sample, features)
        model = zscore_pipeline(scaler, preset).fit(sample)
    finally:
        sample.unpersist()
    if model_path:
        save_model(model, model_path, n)
    scored = with_scores(model, marked, [*features, label, "in_sample"])
    return TrainResult(model, model_path, n, scored)


def model_roundtrip(df: DataFrame, model_path: str, features: Sequence[str] = S.FEATURES, label: str = S.LABEL) -> DataFrame:
    """Train the full preset, save it, save it again over itself, load it, and score every training row with both."""
    result = train_full(df, model_path, features, label)
    save_model(result.model, model_path, result.training_rows)
    loaded = load_model(df.sparkSession, model_path)
    rows = _prepare(df, features, label)
    first = result.model.transform(rows)
    prob = vector_to_array(F.col("probability")).getItem(1)
    first = first.withColumn("probability_fitted", prob).withColumn(
        "prediction_fitted", (prob > F.lit(0.5)).cast("int")
    ).drop(*_MODEL_OUTPUTS)
    second = loaded.transform(first)
    prob2 = vector_to_array(F.col("probability")).getItem(1)
    return second.select(
        *features, label, "probability_fitted", prob2.alias("probability_loaded"),
        "prediction_fitted", (prob2 > F.lit(0.5)).cast("int").alias("prediction_loaded"),
    )
