"""Quality classifier trained by co-training on two views of a page.

One classifier reads the words of a text, the other what is known about the
page without reading it: source, language, size and layout. Few documents have
labels. In each round, both classifiers score all the others, and each learns
from every document that the other is sure of. At the end, a model over both
views' log-odds, fitted on labelled documents that neither has learned from,
calibrates and combines them, and every document is scored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Model, Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.common import saved

# At most about so many labelled documents are learned from; of the others, all that a classifier is sure of.
LABELLED_ROWS = 12_000

ROUNDS = 2
SURE = 0.97
KEEP_FROM = 0.5

# Words are told apart by so many hash values.
WORD_FEATURES = 1 << 14

HELD_OUT = 4  # every fourth labelled document calibrates


# What is measured of a page's size and layout.
LAYOUT = ["size", "symbols", "capitals", "digits", "lines", "variety", "length"]


class QualityModel(NamedTuple):
    text: Model
    page: Model
    combined: Model


def _views(docs: DataFrame, kept: Column, text_col: str) -> DataFrame:
    """What the two classifiers read, under names of their own, beside ``kept`` as ``id``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = F.length(text)

    def share(pattern: str) -> Column:
        return F.coalesce(F.try_divide(F.regexp_count(text, F.lit(pattern)), size), F.lit(0.0))

    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    rows = docs.select(
        kept.alias("id"),
        F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("n"), F.array_distinct(w).alias("words")))[0].alias("w"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
        F.log1p(size).alias("size"),
        share(r"[^\p{L}\p{N}\s.,;:'\"-]").alias("symbols"),
        share(r"\p{Lu}").alias("capitals"),
        share(r"[0-9]").alias("digits"),
        share(r"\n").alias("lines"),
    )
    different = F.coalesce(F.try_divide(F.size("w.words"), "w.n"), F.lit(1.0))
    # A word for the order of length tells a short text from one that lacks the usual words.
    length = F.concat(F.lit("#"), F.length(F.bin("w.n")).cast("string"))
    rows = rows.select("*", F.array_append("w.words", length).alias("words"), different.alias("variety"), F.log1p("w.n").alias("length"))
    return HashingTF(inputCol="words", outputCol="occurring", binary=True, numFeatures=WORD_FEATURES).transform(rows).drop("w", "words")


def _text_view() -> LogisticRegression:
    """Which words occur. The penalty leaves weight only on words that tell the classes apart."""
    return LogisticRegression(featuresCol="occurring", labelCol="good", weightCol="weight", maxIter=25, regParam=0.001, elasticNetParam=1.0)


def _page_view() -> Pipeline:
    columns = FeatureHasher(inputCols=["source", "lang", *LAYOUT], outputCol="features", numFeatures=64)
    forest = RandomForestClassifier(
        labelCol="good", weightCol="weight", numTrees=10, maxDepth=6, featureSubsetStrategy="all", subsamplingRate=0.7, seed=7
    )
    return Pipeline(stages=[columns, forest])


def _combination() -> Pipeline:
    """Both views' log-odds and the lower of them, since one view's objection can be enough."""
    odds = VectorAssembler(inputCols=["text_odds", "page_odds", "least_odds"], outputCol="features")
    return Pipeline(stages=[odds, LogisticRegression(labelCol="good", regParam=0.001, maxIter=15)])


def _fit(view: LogisticRegression | Pipeline, rows: DataFrame, columns: list[str]) -> Model:
    """Training passes over the rows many times, so they are worked out once and kept in memory or on disk."""
    rows = rows.select(*columns, "good", "weight").persist()
    try:
        return view.fit(rows)
    finally:
        rows.unpersist()


def _scored(model: Model, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with the log-odds that a model gives, bounded so that no view outweighs the other without limit."""
    chance = vector_to_array("probability")[1]
    odds = F.log((chance + 1e-9) / (1 - chance + 1e-9))
    kept = [F.col(c) for c in rows.columns]
    return model.transform(rows).select(*kept, F.greatest(F.lit(-12.0), F.least(F.lit(12.0), odds)).alias(name))


def _both_scored(text: Model, page: Model, views: DataFrame) -> DataFrame:
    scored = _scored(page, _scored(text, views, "text_odds").drop("occurring"), "page_odds")
    return scored.drop("source", "lang", *LAYOUT).withColumn("least_odds", F.least("text_odds", "page_odds"))


def train(
    docs: DataFrame,
    labels: DataFrame,
    rounds: int = ROUNDS,
    labelled_rows: int = LABELLED_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel | None:
    """Learn from ``labels`` (``id_col, quality, toxic``); a good page has quality 1 and isn't toxic.

    Returns None where the labelled documents are not of both kinds.
    """
    return _co_trained(_labelled_views(docs, labels, id_col, text_col), rounds, labelled_rows)


def _labelled_views(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """What the classifiers read of every document, written once, with ``good`` where a label says it."""
    known = labels.where(F.col(id_col).isNotNull() & F.col("quality").isNotNull()).select(
        F.col(id_col).alias("id"), ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("double").alias("good")
    ).dropDuplicates(["id"])
    return saved(_views(docs, F.col(id_col), text_col).join(known, "id", "left"), "quality_views")


def _co_trained(views: DataFrame, rounds: int, labelled_rows: int) -> QualityModel | None:
    views = views.withColumn("weight", F.lit(1.0))
    with_label = views.where(F.col("good").isNotNull())
    share = min(1.0, labelled_rows / max(1, with_label.count()))
    sample = with_label.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    held_out = F.pmod(F.xxhash64("id"), F.lit(HELD_OUT)) == 0
    labelled, calibration = sample.where(~held_out), sample.where(held_out)
    kinds = {r.good: r["count"] for r in labelled.groupBy("good").count().collect()}
    if len(kinds) < 2 or calibration.select("good").distinct().count() < 2:
        return None
    pool = views.where(F.col("good").isNull()).drop("good")
    page_columns = ["source", "lang", *LAYOUT]
    text, page = _fit(_text_view(), labelled, ["occurring"]), _fit(_page_view(), labelled, page_columns)
    for _ in range(rounds):
        by_text, by_page = (_sure(_scored(model, pool, "odds"), sum(kinds.values())) for model in (text, page))
        text = _fit(_text_view(), labelled.unionByName(by_page), ["occurring"])
        page = _fit(_page_view(), labelled.unionByName(by_text), page_columns)
    return QualityModel(text, page, _fit(_combination(), _both_scored(text, page, calibration), ["text_odds", "page_odds", "least_odds"]))


def _sure(rows: DataFrame, most_weight: int) -> DataFrame:
    """Pseudo-labelled rows that a classifier gives either class with probability ``SURE``.

    All of them together weigh ``most_weight`` at most, so that they don't drown the true labels.
    """
    chance = 1 / (1 + F.exp(-F.col("odds")))
    sure = rows.where((chance >= SURE) | (chance <= 1 - SURE)).withColumn("good", (F.col("odds") > 0).cast("double")).drop("odds")
    return sure.withColumn("weight", F.lit(min(1.0, most_weight / max(1, sure.count()))))


def score(docs: DataFrame, model: QualityModel | None, keep_from: float = KEEP_FROM, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the log-odds of both views, the combined ``score`` from 0 to 1, and ``kept``.

    A null text counts as empty; a null source or language is a value of its
    own; repeated rows each get a result. Without a model (no usable labels)
    the scores are null and every document is kept.
    """
    return _verdicts(_views(docs, F.col(id_col), text_col), model, keep_from, id_col)


def train_and_score(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What ``score`` returns for ``docs`` with a model trained on the same documents; their texts are read once."""
    views = _labelled_views(docs, labels, id_col, text_col)
    return _verdicts(views.drop("good"), _co_trained(views, ROUNDS, LABELLED_ROWS), keep_from, id_col)


def _verdicts(views: DataFrame, model: QualityModel | None, keep_from: float, id_col: str) -> DataFrame:
    if model is None:
        none = F.lit(None).cast("double")
        return views.select(F.col("id").alias(id_col), none.alias("text_odds"), none.alias("page_odds"), none.alias("score"), F.lit(True).alias("kept"))
    scored = _all_scored(views, model).select(F.col("id").alias(id_col), "text_odds", "page_odds", "score")
    return scored.withColumn("kept", F.col("score") >= keep_from)


def _all_scored(views: DataFrame, model: QualityModel) -> DataFrame:
    scored = _scored(model.combined, _both_scored(model.text, model.page, views), "all_odds")
    # Emitted through a one-row generator: a filter on the score then stays above it and doesn't compute it again.
    score = F.inline(F.array(F.struct((1 / (1 + F.exp(-F.col("all_odds")))).alias("score"))))
    return scored.select("id", "text_odds", "page_odds", score)


def drop_low_quality(docs: DataFrame, model: QualityModel | None, keep_from: float = KEEP_FROM, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those the model rejects; every row is judged where it lies."""
    if model is None:
        return docs
    scored = _all_scored(_views(docs, F.struct(*[F.col(f"`{c}`") for c in docs.columns]), text_col), model)
    return scored.where(F.col("score") >= keep_from).select("id.*")
