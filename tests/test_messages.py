import json
import math

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import messages as M
from cardwatch.operators.rules import message_rule_alerts
from cardwatch.sources.tables import read_table
from tests import pyjson as P

# Made-up transaction messages: a base body and variations of it.
BASE = {"Time": 0.0, **{f"V{i}": 0.5 for i in range(1, 29)}, "Amount": 2500.0, "Class": 0.0}


def body(**changes):
    d = dict(BASE)
    for k, v in changes.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


base_text = body()
EDGE_CASES = [
    # (label, body, rule alert, archived, scorable)
    ("base", base_text, True, True, True),
    ("amount at threshold", body(Amount=2000.0), False, True, True),
    ("amount just above", body(Amount=2000.01), True, True, True),
    ("amount absent", body(Amount=KeyError), False, True, False),
    ("amount null", body(Amount=None), False, True, False),
    ("amount NaN", body(Amount=float("nan")), False, True, False),
    ("amount infinity", body(Amount=float("inf")), True, True, False),
    ("amount quoted", body(Amount="2500"), False, False, False),
    ("class absent", body(Class=KeyError), True, True, True),
    ("class null", body(Class=None), True, False, True),
    ("class fraction", body(Class=1.9), True, True, True),
    ("class quoted", body(Class="1"), True, False, True),
    ("class NaN", body(Class=float("nan")), True, False, True),
    ("extra key", body(merchant="m1"), True, True, True),
    ("feature absent", body(V7=KeyError), True, True, False),
    ("amount lower case", json.dumps({**{k: v for k, v in BASE.items() if k != "Amount"}, "amount": 2500.0}), False, True, False),
    ("cut body", base_text[:40], False, False, False),
    ("empty object", "{}", False, True, False),
    ("bare number", "42", False, False, False),
    ("array", "[1]", False, False, False),
    ("null literal", "null", False, False, False),
    ("empty", "", False, False, False),
    ("single quotes", base_text.replace('"', "'"), False, False, False),
    ("trailing text", base_text + " x", False, False, False),
    ("extra brace", base_text + "}", False, False, False),
    ("padded multi-line", "  \n" + json.dumps(BASE, indent=2) + "\n ", True, True, True),
    ("quoted NaN amount", body(Amount="NaN"), False, False, False),
    ("nested memo", body(memo={"a": [1, {"b": "}"}]}), True, True, True),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [(i, i, "2026-03-05 14:00:00", t.encode("utf-8")) for i, (_, t, *_r) in enumerate(EDGE_CASES)]
    return spark.createDataFrame(rows, "partition int, offset long, timestamp string, value binary").withColumn(
        "timestamp", F.to_timestamp("timestamp")
    )


def test_rule_alerts_on_edge_cases(edge):
    got = {r.offset for r in message_rule_alerts(edge).collect()}
    want = {i for i, case in enumerate(EDGE_CASES) if case[2]}
    assert got == want


def test_archive_on_edge_cases(edge):
    split = M.archive_split(edge).collect()
    kept = {r.offset for r in split if r.reason is None}
    assert kept == {i for i, case in enumerate(EDGE_CASES) if case[3]}
    by_offset = {r.offset: r for r in split}
    assert by_offset[10].Class == 1  # a fraction truncates toward zero
    assert by_offset[8].Class == 0  # an absent label defaults to 0
    assert by_offset[17].Class == 0 and by_offset[17].Amount is None


def test_scorable_on_edge_cases(edge):
    got = {r.offset for r in M.scorable_messages(edge).collect()}
    assert got == {i for i, case in enumerate(EDGE_CASES) if case[4]}


def test_rule_alert_keeps_the_body(edge):
    alerts = {r.offset: r for r in message_rule_alerts(edge).collect()}
    assert json.loads(alerts[13].alert) == json.loads(EDGE_CASES[13][1])
    assert json.loads(alerts[27].alert)["memo"] == {"a": [1, {"b": "}"}]}


def test_annotation_keeps_keys_and_adds_flag(edge):
    for r in M.alert_annotation(edge).collect():
        original = json.loads(EDGE_CASES[r.offset][1])
        annotated = json.loads(r.alert)
        assert annotated.pop("is_fraud") is True
        original.pop("is_fraud", None)
        assert P.same(json.dumps(annotated, sort_keys=True), json.dumps(original, sort_keys=True))


@pytest.fixture(scope="module")
def odd_messages(spark, odd):
    df = read_table(spark, odd, "txn_messages")
    return df, {(r.partition, r.offset): r.value for r in df.collect()}


def test_parse_matches_python_json(odd_messages):
    df, raw = odd_messages
    for r in M.parse_messages(df).collect():
        obj = P.parse(raw[(r.partition, r.offset)])
        assert r.parsed == (obj is not None)
        assert r.n_keys == (len(obj) if obj is not None else None)
        assert P.same(r.amount, P.number(obj, "Amount"))


def test_decode_matches_python(odd_messages):
    df, raw = odd_messages
    for r in M.decode_messages(df).collect():
        assert r.text == P.decode(raw[(r.partition, r.offset)])
        assert r.valid == (r.text is not None)


def test_rejects_and_archive_split_every_message(odd_messages):
    df, raw = odd_messages
    split = M.archive_split(df).collect()
    assert len(split) == len(raw)
    for r in split:
        assert r.reason == P.reject_reason(raw[(r.partition, r.offset)]), (r.partition, r.offset)


def test_conform_matches_python(odd_messages):
    df, raw = odd_messages
    got = {(r.partition, r.offset): r for r in M.conform_messages(df).collect()}
    for key, value in raw.items():
        obj = P.parse(value)
        ok = obj is not None and all(obj.get(f) is None or P.is_number(obj.get(f)) for f in P.FIELDS)
        assert (key in got) == ok
        if ok:
            for f in P.FIELDS:
                assert P.same(got[key][f], P.number(obj, f))


def test_label_matches_python(odd_messages):
    df, raw = odd_messages
    for r in M.label_default_coerce(df).collect():
        obj = P.parse(raw[(r.partition, r.offset)])
        assert (r.class_label, r.label_status) == P.label(obj)


def test_projection_and_scorable_match_python(odd_messages):
    df, raw = odd_messages
    proj = {(r.partition, r.offset): r for r in M.feature_projection(df).collect()}
    score = {(r.partition, r.offset) for r in M.scorable_messages(df).collect()}
    for key, value in raw.items():
        obj = P.parse(value)
        assert (key in proj) == (obj is not None)
        if obj is None:
            continue
        values = [P.number(obj, f) for f in P.FEATURES]
        for f, v in zip(P.FEATURES, values):
            assert P.same(proj[key][f], v)
        assert (key in score) == all(v is not None and math.isfinite(v) for v in values)
