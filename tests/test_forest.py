import math

import pytest
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.operators import forest as FO
from cardwatch.sources.tables import read_table


def plain_scores(spark, folder, model_id):
    """A function that walks the trees of the tables node by node."""
    nodes, trees = {}, set()
    for n in read_table(spark, folder, "forest_nodes").where(F.col("model_id") == model_id).collect():
        nodes[n.tree_id, n.node_id] = n
        trees.add(n.tree_id)
    stats = sorted(read_table(spark, folder, "scaler_stats").where(F.col("model_id") == model_id).collect(), key=lambda r: r.position)

    def walk(row):
        x = [(row[s.feature] - (s.mean if s.with_mean else 0)) / s.std for s in stats]
        total = 0.0
        for t in trees:
            n = nodes[t, 0]
            while n.feature_index >= 0:
                left = n.threshold is not None and x[n.feature_index] <= n.threshold
                n = nodes[t, n.left_child if left else n.right_child]
            total += n.impurity_stats[1] / sum(n.impurity_stats)
        return total / len(trees)

    return walk


def scorable(row):
    return all(row[f] is not None and math.isfinite(row[f]) for f in S.FEATURES)


def load(spark, folder, model_id):
    return FO.load_forest(read_table(spark, folder, "forest_nodes"), read_table(spark, folder, "scaler_stats"), model_id)


@pytest.mark.parametrize("model_id", ["full_20x5", "sampled_100"])
def test_scores_match_a_plain_tree_walk(spark, odd, model_id):
    history = read_table(spark, odd, "txn_history")
    walk = plain_scores(spark, odd, model_id)
    rows = load(spark, odd, model_id).score(history).collect()
    assert len(rows) == sum(map(scorable, history.collect()))
    for r in rows:
        assert r.fraud_probability == pytest.approx(walk(r), abs=1e-12)
        assert r.prediction == (1 if r.fraud_probability > 0.5 else 0)


def test_unscorable_rows_are_kept_with_null_scores(spark, odd):
    model, history = load(spark, odd, "sampled_100"), read_table(spark, odd, "txn_history")
    out = model.score(history, keep=["Class"], keep_unscorable=True)
    assert out.count() == history.count()
    assert out.where(F.col("fraud_probability").isNull()).count() == history.count() - model.score(history).count()


def test_kept_columns_pass_unchanged(spark, odd):
    model, history = load(spark, odd, "full_20x5"), read_table(spark, odd, "txn_history")
    marked = history.selectExpr("*", "IF(V1 > 0, double('NaN'), null) AS note", "'x' AS fixed")
    rows = model.score(marked, keep=["V1", "note", "fixed"]).collect()
    assert rows and all((math.isnan(r.note) if r.V1 > 0 else r.note is None) and r.fixed == "x" for r in rows)
