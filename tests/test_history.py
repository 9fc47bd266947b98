import math

import numpy as np
import pytest

from cardwatch import schema as S
from cardwatch.operators import history as H
from cardwatch.operators import scaling
from cardwatch.sources.tables import read_table


@pytest.fixture(scope="module")
def hist(spark, odd):
    return read_table(spark, odd, "txn_history")


@pytest.fixture(scope="module")
def pdf(hist):
    return hist.toPandas()


def test_rule_keeps_rows_strictly_above(hist, pdf):
    from cardwatch.operators.rules import rule_filter

    a = pdf["Amount"]
    assert rule_filter(hist).count() == int(((a > 2000) & a.notna() & ~np.isnan(a.fillna(0))).sum())


def test_summary_stats_match_pandas(hist, pdf):
    got = {r.feature: r for r in H.feature_summary_stats(hist).collect()}
    assert [got[f].position for f in S.FEATURES] == list(range(29))
    for f in S.FEATURES:
        values = [v for (v,) in hist.select(f).collect()]
        nulls = sum(v is None for v in values)
        present = [v for v in values if v is not None and not math.isnan(v)]
        nans = len(values) - nulls - len(present)
        r = got[f]
        assert (r.rows, r.nulls, r.nans) == (len(values), nulls, nans)
        assert r.mean == pytest.approx(np.mean(present))
        assert r.stddev_samp == pytest.approx(np.std(present, ddof=1))
        assert r.stddev_pop == pytest.approx(np.std(present, ddof=0))
        assert (r.min, r.max) == (min(present), max(present))


def test_scaling_laws(hist):
    fit = H.complete_rows(hist)
    z = scaling.zscore_scaling(fit).toPandas()
    for f in S.FEATURES:
        assert z[f].mean() == pytest.approx(0.0, abs=1e-9)
        assert z[f].std(ddof=0) == pytest.approx(1.0, abs=1e-9)
    u = scaling.unit_variance_scaling(fit).toPandas()
    for f in S.FEATURES:
        assert u[f].std(ddof=1) == pytest.approx(1.0, abs=1e-9)
    assert len(u) == len(z) == fit.count()


def test_quantiles_within_rank_error(hist):
    values = sorted(v for (v,) in hist.select("Amount").collect() if v is not None and not math.isnan(v))
    n = len(values)
    for r in H.amount_quantiles(hist).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r.amount]
        assert ranks and min(abs(k - r.p * n) for k in ranks) <= 0.001 * n + 1
        if r.p == 0.0:
            assert r.amount == values[0]
        if r.p == 1.0:
            assert r.amount == values[-1]


def test_rule_quality_matches_counts(hist, pdf):
    r = H.rule_alert_quality(hist).first()
    a = pdf["Amount"].astype(float)
    alert = (a > 2000) & ~a.isna()
    c = pdf["Class"]
    assert r.tp == int((alert & (c == 1)).sum()) and r.fp == int((alert & (c == 0)).sum())
    assert r.fn == int((~alert & (c == 1)).sum()) and r.tn == int((~alert & (c == 0)).sum())


def test_feature_split_follows_table_order(hist):
    split = H.feature_label_split(hist.withColumn("Extra", hist.Time * 2))
    assert split.columns == S.FEATURES + ["Extra", "label"]
    assert dict(split.dtypes)["label"] == "double"
