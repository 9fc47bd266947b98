import json
import math
from collections import Counter

import pytest

from cardwatch.operators.publish import history_messages
from cardwatch.plans import messages as plan_messages
from cardwatch.plans import scoring as plan_scoring
from cardwatch.sources.tables import read_table
from cardwatch.streaming import jobs
from tests import pyjson as P


@pytest.fixture(scope="module")
def alerts(spark, odd):
    df = read_table(spark, odd, "alert_messages")
    return df, {(r.partition, r.offset): r for r in df.collect()}


def test_alert_records_match_python(alerts):
    df, raw = alerts
    for r in jobs.alert_records(df).collect():
        src = raw[(r.partition, r.offset)]
        obj = P.parse(src.value)
        assert r.ok == (obj is not None)
        assert (r.error is None) == r.ok
        for f in P.FIELDS:
            assert P.same(r[f], P.number(obj, f))
        flag = obj.get("is_fraud") if obj is not None else None
        assert r.is_fraud == (flag if isinstance(flag, bool) else None)


def test_alert_kind_counts_match_python(alerts):
    df, raw = alerts
    want = Counter()
    for r in raw.values():
        hour = r.timestamp.replace(minute=0, second=0, microsecond=0)
        obj = P.parse(r.value)
        kind = "unreadable" if obj is None else ("model_alerts" if obj.get("is_fraud") is True else "rule_alerts")
        want[(hour, kind)] += 1
    got = Counter()
    for r in jobs.alert_kind_counts(df).collect():
        for kind in ("model_alerts", "rule_alerts", "unreadable"):
            if r[kind]:
                got[(r.hour, kind)] += r[kind]
    assert got == want


def test_published_messages_parse_back_to_rows(spark, odd):
    hist = read_table(spark, odd, "txn_history")
    texts = [r.value for r in history_messages(hist).collect()]
    rows = hist.collect()
    assert len(texts) == len(rows)
    for text, row in zip(texts, rows):
        obj = json.loads(text)
        assert list(obj) == P.FIELDS
        for f in P.FIELDS:
            want = float("nan") if row[f] is None else float(row[f])
            assert P.same(obj[f], want)
        assert isinstance(obj["Class"], float)


def test_overlap_groups_sum_to_all_messages(spark, odd):
    got = {r.grp: r.messages for r in plan_messages.rule_model_overlap(spark, odd).collect()}
    assert set(got) == {"both", "rule_only", "model_only", "neither"}
    assert sum(got.values()) == read_table(spark, odd, "txn_messages").count()


def test_model_quality_counts_every_labelled_row(spark, odd):
    r = plan_scoring.model_alert_quality(spark, odd).first()
    hist = read_table(spark, odd, "txn_history")
    labelled = hist.where("Class in (0, 1)").count()
    assert r.tp + r.fp + r.fn + r.tn == labelled
    assert r.unscored == hist.count() - plan_scoring._forest(spark, odd, "sampled_100").score(hist).count()


def test_score_bins_cover_scored_rows(spark, odd):
    bins = plan_scoring.score_distribution(spark, odd).collect()
    assert all(0 <= r.bin <= 9 for r in bins)
    assert sum(r.rows for r in bins) == plan_scoring.frozen_forest_scores(spark, odd).count()
    for r in bins:
        assert math.floor(r.mean_probability * 10) in (r.bin, 10)
