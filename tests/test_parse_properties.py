"""Random message bodies (made up for the test) read by Spark and by Python's json module."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardwatch.operators import messages as M
from tests import pyjson as P

KEYS = st.sampled_from(["Time", "V1", "V2", "V28", "Amount", "Class", "amount", "is_fraud", "memo", "x"])
SCALARS = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-10**12, 10**12),
    st.floats(allow_nan=True, allow_infinity=True),
    st.text(alphabet='ab{}[]",:\\ \n', max_size=8),
)
VALUES = st.recursive(SCALARS, lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(KEYS, inner, max_size=3)), max_leaves=6)


@st.composite
def bodies(draw):
    obj = draw(st.dictionaries(KEYS, VALUES, max_size=6))
    text = json.dumps(obj, indent=draw(st.sampled_from([None, 1])))
    if draw(st.booleans()) and obj:
        # Repeat a key with another value: readers keep the last one.
        k = next(iter(obj))
        text = text[:-1].rstrip() + ", " + json.dumps(k) + ": " + json.dumps(draw(SCALARS)) + "}"
    change = draw(st.sampled_from(["none", "none", "trailing", "cut", "pad", "scalar", "array"]))
    if change == "trailing":
        text += draw(st.sampled_from([" x", "}", "]", " {}", ",", "\n\t"]))
    elif change == "cut" and len(text) > 2:
        text = text[: draw(st.integers(1, len(text) - 1))]
    elif change == "pad":
        text = " \r\n" + text + " \t"
    elif change == "scalar":
        text = json.dumps(draw(SCALARS))
    elif change == "array":
        text = json.dumps([obj])
    return text


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(bodies(), min_size=20, max_size=40))
def test_spark_reads_bodies_like_python(spark, texts):
    rows = [(0, i, t.encode("utf-8")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "partition int, offset long, value binary").selectExpr(
        "partition", "offset", "timestamp'2026-03-05 14:00:00' AS timestamp", "value"
    )
    split = {r.offset: r for r in M.archive_split(df).collect()}
    parsed = {r.offset: r for r in M.parse_messages(df).collect()}
    for i, t in enumerate(texts):
        value = t.encode("utf-8")
        obj = P.parse(value)
        assert parsed[i].parsed == (obj is not None), t
        assert parsed[i].n_keys == (len(obj) if obj is not None else None), t
        assert P.same(parsed[i].amount, P.number(obj, "Amount")), t
        assert split[i].reason == P.reject_reason(value), t
        if split[i].reason is None:
            for f in P.NUMERIC:
                assert P.same(split[i][f], P.number(obj, f)), (t, f)
            assert split[i].Class == P.label(obj)[0], t
