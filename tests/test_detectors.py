"""What the detectors and the scoring jobs return, against plain Python over the same messages."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.operators.lake_store import read_units
from cardwatch.plans import history as plan_history
from cardwatch.plans import lake as plan_lake
from cardwatch.plans import scoring, streams
from cardwatch.sources.tables import read_table
from cardwatch.streaming import jobs
from cardwatch.streaming.sources import captured_topic
from tests import pyjson as P
from tests.test_forest import load, plain_scores, scorable

ONCE = {"availableNow": True}


@pytest.fixture(scope="module")
def expected(spark, odd):
    """For each message position: its object and, if scorable, its fraud probability."""
    walk = plain_scores(spark, odd, "sampled_100")
    out = {}
    for r in read_table(spark, odd, "txn_messages").collect():
        obj = P.parse(r.value)
        values = {f: P.number(obj, f) for f in S.FEATURES}
        out[r.partition, r.offset] = (r, obj, walk(values) if scorable(values) else None)
    return out


def alerts_of(expected):
    """``(position, kind)`` of every alert that the two detectors owe."""
    found = set()
    for at, (_, obj, probability) in expected.items():
        amount = P.number(obj, "Amount")
        if amount is not None and amount > 2000:
            found.add((*at, "rule"))
        if probability is not None and probability > 0.5:
            found.add((*at, "model"))
    return found


@pytest.fixture()
def topic(spark, odd, scratch):
    """A topic that gets the messages in two deliveries."""

    def deliver(part):
        messages = read_table(spark, odd, "txn_messages").where(F.pmod(F.col("offset"), F.lit(2)) == part)
        messages.write.mode("append").parquet(f"{scratch}/txn_messages.parquet")
        return captured_topic(spark, scratch, "txn_messages")

    return deliver


def test_merged_alerts_across_a_restart(spark, odd, expected, topic, scratch):
    forest = load(spark, odd, "sampled_100")
    sink = jobs.Sink(f"{scratch}/channel", f"{scratch}/progress", trigger=ONCE)
    for part in (0, 1):
        jobs.finish(jobs.start(jobs.merged_alerts(topic(part), forest), sink))
    rows = spark.read.parquet(sink.path).collect()
    assert Counter((r.partition, r.offset, r.kind) for r in rows) == Counter(alerts_of(expected))
    for r in rows:
        source, alert = expected[r.partition, r.offset][1], P.parse(r.alert.encode())
        want = source | ({"is_fraud": True} if r.kind == "model" else {})
        assert list(alert) == list(want) and all(P.same(alert[k], want[k]) for k in want)


def test_merged_alerts_parse_each_body_once(spark, odd):
    merged = jobs.merged_alerts(read_table(spark, odd, "txn_messages"), load(spark, odd, "sampled_100"))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Union" not in plan


def test_each_job_of_the_fanout_restarts_alone(spark, odd, expected, topic, scratch):
    forest = load(spark, odd, "sampled_100")

    def run(name, source):
        if name == "archive":
            return jobs.start_archive(source, f"{scratch}/lake", f"{scratch}/rejects", f"{scratch}/progress/archive", ONCE)
        alerts = jobs.rule_alerts(source) if name == "rule" else jobs.model_alerts(source, forest)
        return jobs.start(alerts, jobs.Sink(f"{scratch}/{name}", f"{scratch}/progress/{name}", trigger=ONCE))

    source = topic(0)
    jobs.finish(run("rule", source), run("archive", source))  # the model detector is down for the first delivery
    source = topic(1)
    jobs.finish(*[run(name, source) for name in ("rule", "model", "archive")])
    owed = alerts_of(expected)
    for name in ("rule", "model"):
        got = Counter((r.partition, r.offset) for r in spark.read.parquet(f"{scratch}/{name}").collect())
        assert got == Counter((p, o) for p, o, kind in owed if kind == name)
    kept = Counter((r.source_partition, r.source_offset) for r in read_units(spark, f"{scratch}/lake").collect())
    assert kept == Counter(at for at, (r, _, _) in expected.items() if P.reject_reason(r.value) is None)


def test_fanout_lists_what_each_job_emits(spark, odd, expected):
    got = Counter(tuple(r) for r in streams.detection_fanout(spark, odd).collect())
    want = {(kind, p, o) for p, o, kind in alerts_of(expected)}
    want |= {("archive", *at) for at, (r, _, _) in expected.items() if P.reject_reason(r.value) is None}
    assert got == Counter(want)


def test_alerts_are_traced_to_their_messages(spark, odd, expected, topic, scratch):
    for name in ("forest_nodes", "scaler_stats"):
        read_table(spark, odd, name).write.parquet(f"{scratch}/{name}.parquet")
    owed = alerts_of(expected)
    told = defaultdict(Counter)

    def content(obj):
        return tuple("NaN" if v is not None and math.isnan(v) else v for v in (P.number(obj, f) for f in P.FIELDS))

    for p, o, kind in owed:
        obj = expected[p, o][1]
        told[content(obj)]["model" if kind == "model" or obj.get("is_fraud") is True else "rule"] += 1
    want = {at: told[content(obj)] for at, (_, obj, _) in expected.items() if obj is not None and content(obj) in told}
    for part in (0, 1):
        topic(part)
        got = streams.alert_source_trace(spark, scratch, work_dir=f"{scratch}/detectors")
    rows = {(r.partition, r.offset): (r.rule_alerts, r.model_alerts) for r in got.collect()}
    assert rows == {at: (n["rule"], n["model"]) for at, n in want.items()}
    assert jobs.read_channel(spark, f"{scratch}/detectors/channel").columns == ["value"]


def test_detector_streams_write_bodies_and_a_log(spark, odd, expected):
    for got, kind in ((streams.rule_alert_stream(spark, odd), "rule"), (streams.model_alert_stream(spark, odd), "model")):
        assert Counter((r.partition, r.offset, kind) for r in got.collect()) == Counter(x for x in alerts_of(expected) if x[2] == kind)


def test_streamed_scores_and_texts(spark, odd, expected):
    scores = {(r.partition, r.offset): r.fraud_probability for r in streams.message_scores_stream(spark, odd).collect()}
    assert scores == pytest.approx({at: p for at, (_, _, p) in expected.items() if p is not None}, abs=1e-12)
    texts = {(r.partition, r.offset): (r.timestamp, r.text) for r in streams.message_stream_source(spark, odd).collect()}
    assert texts == {at: (r.timestamp, P.decode(r.value)) for at, (r, _, _) in expected.items()}


def key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_scored_tables(spark, odd):
    walk = plain_scores(spark, odd, "sampled_100")
    history = read_table(spark, odd, "txn_history").collect()
    frauds = scoring.model_fraud_filter(spark, odd).collect()
    assert Counter(map(key, frauds)) == Counter(key(r) for r in history if scorable(r) and walk(r) > 0.5)
    by_hour = defaultdict(list)
    for r in read_table(spark, odd, "lake_archive").collect():
        by_hour[r.ingest_hour].append(walk(r) if scorable(r) else None)
    scored = defaultdict(list)
    for r in plan_lake.lake_model_scores(spark, odd).collect():
        scored[r.ingest_hour].append(r.fraud_probability)
    for r in plan_lake.hourly_score_drift(spark, odd).collect():
        known = [p for p in by_hour[r.ingest_hour] if p is not None]
        assert sorted(scored[r.ingest_hour]) == pytest.approx(sorted(known), abs=1e-12)
        assert (r.rows, r.scored, r.alerts) == (len(by_hour[r.ingest_hour]), len(known), sum(p > 0.5 for p in known))
        assert r.mean_probability == (pytest.approx(sum(known) / len(known)) if known else None)


def test_feature_tables(spark, odd):
    complete = [r for r in read_table(spark, odd, "txn_history").collect() if all(r[f] is not None and not math.isnan(r[f]) for f in S.FEATURES)]
    vectors = plan_history.feature_vectors(spark, odd).collect()
    assert Counter((r.Class, *r.features) for r in vectors) == Counter((r.Class, *(r[f] for f in S.FEATURES)) for r in complete)
    scaled = plan_history.sampled_scaled_features(spark, odd).collect()
    assert 0 < len(scaled) < len(complete) / 10
    for f in S.FEATURES:
        values = [r[f] for r in scaled]
        assert sum(values) / len(values) == pytest.approx(0, abs=1e-9)
        assert sum(v * v for v in values) / len(values) == pytest.approx(1, abs=1e-9)
