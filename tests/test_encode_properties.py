"""Random lake rows (made up for the test) written as JSON and read back."""

import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardwatch import schema as S
from cardwatch.operators import lake as L
from cardwatch.operators import messages as M

NUMBERS = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True), st.sampled_from([0.0, -0.0, 5e-324, 1.7976931348623157e308]))
ROWS = st.lists(
    st.tuples(st.lists(NUMBERS, min_size=30, max_size=30), st.integers(-5, 5), st.sampled_from(["2026-03-05--14", "x\"y"])),
    min_size=1,
    max_size=20,
)


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a):
        return math.isnan(b)
    return a == b and math.copysign(1, a) == math.copysign(1, b)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(ROWS)
def test_encoded_rows_parse_back_exactly(spark, rows):
    data = [tuple(nums) + (label, hour) for nums, label, hour in rows]
    df = spark.createDataFrame(data, S.LAKE_SCHEMA)
    encoded = [r.value for r in L.encode_rows_json(df).collect()]
    for text, row in zip(encoded, data):
        obj = json.loads(text)
        assert list(obj) == L.LAKE_COLUMNS
        for f, v in zip(S.NUMERIC_FIELDS, row[:30]):
            assert same(obj[f], v), (f, text)
        assert obj["Class"] == row[30] and obj["ingest_hour"] == row[31]
    # The message reader takes the same text back to the same numbers.
    msgs = spark.createDataFrame(
        [(0, i, t.encode("utf-8")) for i, t in enumerate(encoded)], "partition int, offset long, value binary"
    )
    for r in M.conform_messages(msgs).collect():
        for f, v in zip(S.NUMERIC_FIELDS, data[r.offset][:30]):
            assert same(r[f], v)
