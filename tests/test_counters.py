import datetime as dt
from collections import Counter

from cardwatch.operators import lake as L
from cardwatch.operators.lake_store import read_units
from cardwatch.operators import messages as M
from cardwatch.operators.topics import hour_of
from cardwatch.sources.tables import read_table
from cardwatch.streaming import jobs
from cardwatch.streaming.sources import captured_topic
from tests import pyjson as P


def test_message_volume_matches_python(spark, odd):
    msgs = read_table(spark, odd, "txn_messages")
    want = Counter()
    for r in msgs.collect():
        hour = r.timestamp.replace(minute=0, second=0, microsecond=0)
        reason = P.reject_reason(r.value)
        obj = P.parse(r.value)
        amount = P.number(obj, "Amount")
        want[(hour, "messages")] += 1
        want[(hour, "unparseable")] += obj is None
        want[(hour, "rejects")] += reason is not None
        want[(hour, "rule_alerts")] += amount is not None and amount == amount and amount > 2000
    got = Counter()
    for r in jobs.message_volume_counts(msgs).collect():
        for k in ("messages", "unparseable", "rejects", "rule_alerts"):
            got[(r.hour, k)] += r[k]
    assert +got == +want


def test_hour_truncation_ignores_the_session_zone(spark, odd):
    msgs = read_table(spark, odd, "txn_messages").select("timestamp")
    before = [r[0] for r in msgs.select(hour_of("timestamp")).collect()]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = [r[0] for r in msgs.select(hour_of("timestamp")).collect()]
        hours = {r[0] for r in msgs.select(M.ingest_hour(msgs.timestamp)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert all(h.endswith(("--00", "--01", "--02", "--03", "--04", "--05", "--06", "--07", "--08", "--09", "--10",
                           "--11", "--12", "--13", "--14", "--15", "--16", "--17", "--18", "--19", "--20", "--21",
                           "--22", "--23")) for h in hours)
    utc = {r.timestamp.astimezone(dt.timezone.utc).strftime("%Y-%m-%d--%H") if r.timestamp.tzinfo else
           r.timestamp.strftime("%Y-%m-%d--%H") for r in msgs.collect()}
    assert hours == utc


def test_archive_respects_the_row_cap(spark, sf01, scratch):
    archive = jobs.start_archive(
        captured_topic(spark, sf01, "txn_messages"), f"{scratch}/lake", f"{scratch}/rejects", f"{scratch}/ckpt",
        {"availableNow": True}, max_records_per_file=3,
    )
    jobs.finish(archive)
    lake = read_units(spark, f"{scratch}/lake")
    per_file = Counter(r[0] for r in lake.selectExpr("input_file_name()").collect())
    assert max(per_file.values()) <= 3
    counts = {r.ingest_hour: r.rows for r in L.hourly_partition_counts(lake).collect()}
    kept = M.archived_rows(M.archive_split(read_table(spark, sf01, "txn_messages")))
    assert counts == {r.ingest_hour: r["count"] for r in kept.groupBy("ingest_hour").count().collect()}


def test_distinct_body_estimate_within_five_percent(spark, odd):
    from cardwatch.operators.topics import approx_distinct_bodies

    msgs = read_table(spark, odd, "txn_messages")
    values = [bytes(r.value) for r in msgs.collect() if r.value is not None]
    r = approx_distinct_bodies(msgs).first()
    assert r.messages == len(values)
    assert abs(r.distinct_bodies - len(set(values))) <= 0.05 * len(set(values))


def test_reject_reasons_and_shares_match_python(spark, odd):
    from cardwatch.plans.messages import reject_reason_summary

    msgs = read_table(spark, odd, "txn_messages")
    raw = [r.value for r in msgs.collect()]
    want = Counter(P.reject_reason(v) for v in raw)
    want.pop(None, None)
    got = {r.reason: (r.messages, r.share) for r in reject_reason_summary(spark, odd).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(want)
    for k, (n, share) in got.items():
        assert abs(share - n / len(raw)) < 1e-12


def test_model_agreement_covers_rows_both_models_score(spark, odd):
    from cardwatch.plans import scoring

    pairs = scoring.frozen_model_agreement(spark, odd).collect()
    full = scoring.frozen_forest_scores(spark, odd, "full_20x5")
    sampled = scoring.frozen_forest_scores(spark, odd, "sampled_100")
    assert sum(r.rows for r in pairs) == full.count() == sampled.count()
    assert sum(r.rows for r in pairs if r.pred_full == 1) == full.where("prediction = 1").count()
    assert sum(r.rows for r in pairs if r.pred_sampled == 1) == sampled.where("prediction = 1").count()
