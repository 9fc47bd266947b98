import math
from collections import defaultdict

import numpy as np

from cardwatch import schema as S
from cardwatch.operators.drift import feature_drift
from cardwatch.plans import lake
from cardwatch.sources.tables import read_table


def distance(a, b):
    """The largest gap between the shares of values up to x, tried at every value."""
    points = np.union1d(a, b)
    a_share, b_share = (np.searchsorted(np.sort(x), points, "right") / len(x) for x in (a, b))
    return abs(a_share - b_share).max()


def test_drift_matches_brute_force(spark, odd):
    past, days, missing = defaultdict(list), defaultdict(list), defaultdict(int)
    for r in read_table(spark, odd, "txn_history").collect():
        for f in S.FEATURES:
            if r[f] is not None and math.isfinite(r[f]):
                past[f].append(r[f])
    for r in read_table(spark, odd, "lake_archive").collect():
        for f in S.FEATURES:
            key = f, r.ingest_hour[:10]
            if r[f] is not None and math.isfinite(r[f]):
                days[key].append(r[f])
            else:
                missing[key] += 1
    got = {(r.feature, r.day): r for r in lake.feature_drift(spark, odd).collect()}
    assert got.keys() == days.keys() | missing.keys()
    for key, r in got.items():
        a, b = past[key[0]], days[key]
        assert (r.history_values, r.day_values, r.day_missing) == (len(a), len(b), missing[key])
        assert r.distance is None if not (a and b) else math.isclose(r.distance, distance(a, b), abs_tol=1e-12)


def test_equal_distributions_have_no_distance_and_empty_sides_no_value(spark):
    def table(rows, last, kind):
        fields = ", ".join(f"{f} double" for f in S.FEATURES)
        return spark.createDataFrame([(*[v] * 28, amount, last) for v, amount in rows], f"{fields}, {kind}")

    history = table([(1.0, None), (2.0, None), (-0.0, None)], 0, "Class int")
    day = table([(1.0, 5.0), (2.0, 5.0), (0.0, math.nan)] * 2, "2026-03-02--07", "ingest_hour string")
    got = {r.feature: r for r in feature_drift(history, day).collect()}
    assert all(got[f].distance == 0 for f in S.V_COLUMNS)
    assert (got["Amount"].history_values, got["Amount"].day_values, got["Amount"].day_missing, got["Amount"].distance) == (0, 4, 2, None)
