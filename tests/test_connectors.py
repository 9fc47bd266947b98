import pytest
from pyspark.sql import functions as F

from cardwatch.functions.text import decode_utf8, encode_utf8
from cardwatch.plans import publish, streams
from cardwatch.sources.object_store import s3a_settings, store_uri
from cardwatch.sources.tables import read_table
from cardwatch.streaming import jobs
from cardwatch.streaming.sources import captured_topic, kafka_topic


def test_s3a_settings_come_from_the_environment():
    # Made-up endpoint and keys for the test.
    env = {"AWS_ENDPOINT_URL": "http://store:9000", "AWS_ACCESS_KEY_ID": "k", "AWS_SECRET_ACCESS_KEY": "s"}
    conf = s3a_settings(env)
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"
    assert conf["spark.hadoop.fs.s3a.access.key"] == "k" and conf["spark.hadoop.fs.s3a.secret.key"] == "s"
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert "spark.hadoop.fs.s3a.access.key" not in s3a_settings({})
    assert store_uri("lake/", "/raw/", "transactions") == "s3a://lake/raw/transactions"


def test_kafka_source_needs_only_the_connector(spark):
    with pytest.raises(Exception, match="(?i)kafka"):
        kafka_topic(spark, "broker:9092", max_offsets_per_trigger=1000)


def test_utf8_round_trip(spark, odd):
    msgs = read_table(spark, odd, "txn_messages")
    back = msgs.select("value", encode_utf8(decode_utf8(F.col("value"))).alias("again"))
    for r in back.where(F.col("again").isNotNull()).collect():
        assert bytes(r.again) == bytes(r.value)


def test_console_tap_runs_beside_a_job(spark, sf001, capsys):
    q = jobs.start_console_tap(jobs.rule_alerts(captured_topic(spark, sf001, "txn_messages")), {"availableNow": True}, rows=2)
    jobs.finish(q)


def test_channel_carries_alert_bodies_only(spark, sf001, scratch):
    alerts = jobs.rule_alerts(captured_topic(spark, sf001, "txn_messages"))
    sink = jobs.Sink(f"{scratch}/channel", f"{scratch}/progress", trigger={"availableNow": True})
    jobs.finish(jobs.start(jobs.kafka_channel(alerts), sink))
    written = spark.read.parquet(sink.path)
    batch = jobs.rule_alerts(read_table(spark, sf001, "txn_messages"))
    assert written.columns == ["value"]
    assert sorted(r.value for r in written.collect()) == sorted(r.alert for r in batch.collect()) != []


def test_topic_detectors_need_only_the_connector(spark, scratch):
    with pytest.raises(Exception, match="(?i)kafka"):
        streams.detect_by_amount(spark, "broker:9092", f"{scratch}/progress")


def test_store_gives_back_history_lake_and_model(spark, sf001, scratch):
    rows = {r.table: r for r in publish.object_store_io(spark, sf001, f"{scratch}/store").collect()}
    assert set(rows) == {"txn_history", "lake_archive", "model"}
    assert rows["txn_history"].rows_read == read_table(spark, sf001, "txn_history").count()
    assert all(r.rows_written == r.rows_read > 0 for r in rows.values())
