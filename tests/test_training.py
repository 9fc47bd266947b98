import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.operators import training as TR
from cardwatch.operators.history import complete_rows
from cardwatch.operators.sampling import quotas
from cardwatch.plans import training as plans
from cardwatch.sources.tables import read_table


@pytest.fixture(scope="module")
def sf1(data_root):
    return os.path.join(data_root, "sf0.1")


def quality(scored):
    r = scored.agg(
        F.count(F.when((F.col("prediction") == 1) & (F.col("Class") == 1), 1)).alias("tp"),
        F.count(F.when((F.col("prediction") == 1) & (F.col("Class") == 0), 1)).alias("fp"),
        F.count(F.when((F.col("prediction") == 0) & (F.col("Class") == 1), 1)).alias("fn"),
    ).first()
    return r.tp / max(1, r.tp + r.fn), r.tp / max(1, r.tp + r.fp), r.tp + r.fn


def test_full_preset_learns_and_saves(spark, sf1, scratch):
    hist = read_table(spark, sf1, "txn_history")
    result = TR.train_full(hist, f"{scratch}/model")
    assert result.training_rows == complete_rows(hist).count()
    recall, precision, frauds = quality(result.scored)
    assert frauds >= 20
    assert recall >= 0.7 and precision >= 0.7
    forest = result.model.stages[-1]
    assert forest.getNumTrees == 20 and forest.getMaxDepth() == 5 and forest.numClasses == 2
    assert result.model.stages[0].getInputCols() == S.FEATURES
    loaded = TR.load_model(spark, f"{scratch}/model")
    assert len(loaded.stages) == 3
    assert TR.saved_training_rows(spark, f"{scratch}/model") == result.training_rows


def test_a_second_run_replaces_the_model(spark, sf01, scratch):
    hist = read_table(spark, sf01, "txn_history")
    with pytest.raises(FileNotFoundError):
        TR.load_model(spark, f"{scratch}/model")
    TR.train_full(hist, f"{scratch}/model")
    serving = TR.load_model(spark, f"{scratch}/model")
    second = TR.train_sampled(hist, f"{scratch}/model", fraction=0.2)
    assert TR.load_model(spark, f"{scratch}/model").stages[-1].uid == second.model.stages[-1].uid
    assert TR.saved_training_rows(spark, f"{scratch}/model") == second.training_rows < complete_rows(hist).count()
    assert TR.with_scores(serving, complete_rows(hist), []).count() == complete_rows(hist).count()  # still usable


def test_retraining_from_the_lake_scores_the_usable_rows(spark, sf1):
    scored = plans.retrain_from_lake(spark, sf1, "2026-03-03--00", "2026-03-06--23")
    rows = read_table(spark, sf1, "lake_archive").where("ingest_hour BETWEEN '2026-03-03--00' AND '2026-03-06--23'").collect()
    usable = [r for r in rows if r.Class in (0, 1) and all(r[f] is not None and math.isfinite(r[f]) for f in S.FEATURES)]
    columns = [*S.FEATURES, "Class"]
    assert Counter(tuple(r) for r in scored.select(columns).collect()) == Counter(tuple(r[c] for c in columns) for r in usable)


def test_only_a_better_candidate_is_promoted(spark, sf1, scratch):
    rows = {r.model: r for r in plans.retrain_and_promote(spark, sf1, candidate_path=f"{scratch}/new", serving_path=f"{scratch}/serving").collect()}
    new, old = rows["candidate"], rows["current"]
    assert new.serving == ((new.f1 or 0) > (old.f1 or 0)) != old.serving
    assert (new.test_rows, new.frauds) == (old.test_rows, old.frauds) and new.tp + new.fp + new.fn + new.tn == new.test_rows
    assert TR.saved_training_rows(spark, f"{scratch}/new") == new.train_rows
    if new.serving:
        assert TR.saved_training_rows(spark, f"{scratch}/serving") == new.train_rows
    else:
        with pytest.raises(FileNotFoundError):
            TR.load_model(spark, f"{scratch}/serving")


def test_a_winning_candidate_serves(spark, sf1, scratch):
    # A forest that never sees fraud, made up for the test by swapping the leaves' counts for legitimate ones.
    for name in ("lake_archive", "scaler_stats"):
        read_table(spark, sf1, name).write.parquet(f"{scratch}/{name}.parquet")
    nodes = read_table(spark, sf1, "forest_nodes")
    nodes.withColumn("impurity_stats", F.array(F.lit(1.0), F.lit(0.0))).write.parquet(f"{scratch}/forest_nodes.parquet")
    rows = {r.model: r for r in plans.retrain_and_promote(spark, scratch, serving_path=f"{scratch}/serving").collect()}
    assert rows["candidate"].serving and rows["current"].f1 == 0.0
    assert TR.saved_training_rows(spark, f"{scratch}/serving") == rows["candidate"].train_rows


def test_presets_are_judged_on_unseen_rows(spark, sf1):
    rows = {r.preset: r for r in plans.preset_cross_validation(spark, sf1).collect()}
    usable = [r for r in read_table(spark, sf1, "txn_history").collect() if r.Class in (0, 1) and all(r[f] is not None and math.isfinite(r[f]) for f in S.FEATURES)]
    for r in rows.values():
        assert r.rows == len(usable) == r.tp + r.fp + r.fn + r.tn and r.frauds == sum(x.Class for x in usable) == r.tp + r.fn
    assert rows["full"].precision >= 0.7 and rows["full"].recall >= 0.7


def test_frauds_stored_as_legitimate_are_listed(spark, data_root, scratch):
    # Every fifth fraud loses its label, made up for the test.
    lake = read_table(spark, os.path.join(data_root, "sf0.1"), "lake_archive")
    hidden = (F.col("Class") == 1) & (F.pmod(F.xxhash64(*[F.col(f) for f in S.FEATURES]), F.lit(5)) == 0)
    lake.withColumn("true_class", F.col("Class")).withColumn("Class", F.when(hidden, 0).otherwise(F.col("Class"))).write.parquet(f"{scratch}/lake_archive.parquet")
    marked = read_table(spark, scratch, "lake_archive")
    lost = {r.V1 for r in marked.where("true_class = 1 AND Class = 0 AND isnotnull(V1)").collect()}
    found = plans.hidden_frauds(spark, scratch).collect()
    assert {r.Class for r in found} == {0} and all(r.fraud_probability > 0.5 for r in found)
    assert sum(r.V1 in lost for r in found) >= max(1, len(lost) / 2, len(found) / 2)


def test_roundtrip_scores_identically(spark, sf01, scratch):
    out = TR.model_roundtrip(read_table(spark, sf01, "txn_history"), f"{scratch}/model")
    bad = out.where(
        (F.col("probability_fitted") != F.col("probability_loaded"))
        | (F.col("prediction_fitted") != F.col("prediction_loaded"))
    )
    assert out.count() > 0 and bad.count() == 0


def test_sampled_preset_marks_the_quota(spark, sf01, scratch):
    hist = read_table(spark, sf01, "txn_history")
    result = TR.train_sampled(hist, f"{scratch}/sampled")
    complete = complete_rows(hist)
    want = {r.Class: r.sample_rows for r in quotas(complete).collect()}
    got = Counter(r.Class for r in result.scored.where("in_sample").select("Class").collect())
    assert dict(got) == {c: q for c, q in want.items() if q}
    assert result.scored.count() == complete.count()
    forest = result.model.stages[-1]
    assert forest.getNumTrees == 100 and forest.numClasses == 2
