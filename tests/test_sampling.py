import math
from collections import Counter
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from cardwatch.operators import sampling
from cardwatch.sources.tables import read_table


def brute_quotas(counts: dict[int, int], fraction=Fraction(5, 100)) -> dict[int, int]:
    n = sum(counts.values())
    k = math.floor(n * fraction)
    base = {c: (k * m) // n for c, m in counts.items()}
    left = k - sum(base.values())
    order = sorted(counts, key=lambda c: (-((k * counts[c]) % n), c))
    return {c: base[c] + (1 if i < left else 0) for i, c in enumerate(order)}


def _key(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def rows_of(df):
    return Counter(tuple(_key(v) for v in r) for r in df.collect())


def test_quotas_match_largest_remainder(spark, sf01):
    hist = read_table(spark, sf01, "txn_history")
    counts = {r.Class: r["count"] for r in hist.groupBy("Class").count().collect()}
    got = {r.Class: r.sample_rows for r in sampling.quotas(hist).collect()}
    assert got == brute_quotas(counts)


def test_sample_is_exact_sub_multiset_and_repeatable(spark, odd):
    hist = read_table(spark, odd, "txn_history")
    sample = sampling.stratified_sample(hist)
    quotas = {r.Class: r.sample_rows for r in sampling.quotas(hist).collect()}
    got = rows_of(sample)
    per_class = Counter(r[-1] for r in got.elements())
    assert all(per_class[c] == q for c, q in quotas.items())
    assert sum(got.values()) == sum(quotas.values())
    assert not (got - rows_of(hist))
    assert got == rows_of(sampling.stratified_sample(hist))


def test_hot_repeated_row_is_sampled_exactly(spark):
    # Made-up rows: one row repeated 3000 times next to 1000 distinct ones.
    rows = [(float(i), i % 2) for i in range(1000)] + [(7.0, 0)] * 3000
    df = spark.createDataFrame(rows, "x double, Class int")
    sample = sampling.stratified_sample(df, fraction=0.1)
    got = rows_of(sample)
    assert sum(got.values()) == 400
    assert not (got - Counter(rows))
    marked = sampling.mark_stratified_sample(df, fraction=0.1)
    flags = Counter((tuple(r)[:-1], r.in_sample) for r in marked.collect())
    assert sum(v for (row, f), v in flags.items() if f) == 400
    assert sum(flags.values()) == 4000


@settings(max_examples=25, deadline=None)
@given(st.dictionaries(st.integers(0, 5), st.integers(1, 10_000), min_size=1, max_size=6))
def test_quotas_sum_to_k(counts):
    q = brute_quotas(counts)
    assert sum(q.values()) == math.floor(sum(counts.values()) * Fraction(5, 100))
    assert all(0 <= q[c] <= counts[c] for c in counts)


def test_approximate_sample_within_bounds(spark, sf01):
    hist = read_table(spark, sf01, "txn_history")
    n = Counter(r.Class for r in hist.select("Class").collect())
    got = Counter(r.Class for r in sampling.approx_stratified_sample(hist).select("Class").collect())
    for c, nc in n.items():
        assert abs(got[c] - 0.05 * nc) <= 4 * math.sqrt(0.0475 * nc) + 1


def test_sample_reads_the_table_twice_after_one_count(spark, sf01):
    plan = sampling.mark_stratified_sample(read_table(spark, sf01, "txn_history"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [Time") == 2
