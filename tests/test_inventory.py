import datetime
import math
from collections import Counter

from cardwatch import schema as S
from cardwatch.operators import topics
from cardwatch.operators.forest import PROBABILITY, load_forest
from cardwatch.operators.messages import scorable_messages
from cardwatch.plans import messages
from cardwatch.sources.tables import read_table
from tests import pyjson


def json_type(v):
    if v is None:
        return "null"
    return {bool: "boolean", str: "string", dict: "object", list: "array"}.get(type(v), "number")


def expected(bodies):
    return Counter((k, json_type(v)) for b in bodies for k, v in (pyjson.parse(b) or {}).items())


def test_key_inventory_matches_python(spark, odd):
    rows = read_table(spark, odd, "txn_messages").collect()
    got = messages.message_key_inventory(spark, odd).collect()
    assert {(r.key, r.json_type): r.messages for r in got} == expected(r.value for r in rows)
    assert all(r.in_schema == (r.key in S.TRANSACTION_FIELDS) and r.first_ts <= r.last_ts for r in got)


def test_key_inventory_of_awkward_strings(spark):
    # Bodies made up for the test.
    bodies = [
        rb'{"a": "x\"y", "b\\": "\\", "c": "\\\"{", "d": ["\"", {"e": 1}]}',
        rb'{"a": 1, "a": "NaN", "b": NaN, "": -Infinity, "~": "", "n": null, "t": true, "o": {"a": "b"}}',
        b'{}', b'{"a": 1} x', b'', None,
        b'{"long": "' + rb'e\\\"' * 20_000 + b'"}',
    ]
    at = datetime.datetime(2026, 3, 2)
    df = spark.createDataFrame([(0, i, at, b) for i, b in enumerate(bodies)], "partition int, offset long, timestamp timestamp, value binary")
    assert {(r.key, r.json_type): r.messages for r in topics.key_inventory(df).collect()} == expected(bodies)


def test_contributions_add_up_to_the_probability(spark, odd):
    nodes, scaler = (read_table(spark, odd, t) for t in ("forest_nodes", "scaler_stats"))
    forest = load_forest(nodes, scaler, "sampled_100")
    scored = forest.score(scorable_messages(read_table(spark, odd, "txn_messages"))).where(f"{PROBABILITY} > 0.5").collect()
    parts = {}
    for r in messages.alert_explanations(spark, odd).collect():
        parts.setdefault((r.partition, r.offset), {})[r.feature] = r
    assert scored and parts.keys() == {(r.partition, r.offset) for r in scored}
    base = forest.leaf_score[forest.roots].mean()
    for r in scored:
        mine = parts[r.partition, r.offset]
        assert {f: x.value for f, x in mine.items()} == {f: r[f] for f in S.FEATURES}
        assert math.isclose(base + sum(x.contribution for x in mine.values()), r[PROBABILITY], abs_tol=1e-7)
