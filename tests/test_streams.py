from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import messages as M
from cardwatch.operators.forest import load_forest
from cardwatch.operators.lake_store import read_units
from cardwatch.operators.rules import message_rule_alerts
from cardwatch.sources.tables import read_table
from cardwatch.streaming import jobs

ONCE = {"availableNow": True}
SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, value binary"


def stage_topic(spark, folder, sf, parts):
    """Split a captured topic into ``parts`` files so that a stream sees several batches."""
    msgs = read_table(spark, sf, "txn_messages").withColumn("_part", F.pmod(F.col("offset"), F.lit(parts)))
    for i in range(parts):
        msgs.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i}")
    return [f"{folder}/part={i}" for i in range(parts)]


def file_stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", "1").option("recursiveFileLookup", "true").parquet(folder)


def keys(df, *cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def forest(spark, sf01):
    return load_forest(read_table(spark, sf01, "forest_nodes"), read_table(spark, sf01, "scaler_stats"), "sampled_100")


def test_rule_stream_equals_batch_across_restart(spark, sf01, scratch):
    stage_topic(spark, f"{scratch}/all", sf01, 4)
    # First run sees two of the four files; the second run, on the same checkpoint, the rest.
    import shutil

    topic = f"{scratch}/topic"
    for i in range(2):
        shutil.copytree(f"{scratch}/all/part={i}", f"{topic}/part={i}")
    sink = jobs.Sink(f"{scratch}/alerts", f"{scratch}/ckpt", trigger=ONCE)
    jobs.finish(jobs.start(jobs.rule_alerts(file_stream(spark, topic)), sink))
    first = spark.read.parquet(sink.path).count()
    for i in range(2, 4):
        shutil.copytree(f"{scratch}/all/part={i}", f"{topic}/part={i}")
    jobs.finish(jobs.start(jobs.rule_alerts(file_stream(spark, topic)), sink))
    jobs.finish(jobs.start(jobs.rule_alerts(file_stream(spark, topic)), sink))
    got = keys(spark.read.parquet(sink.path), "partition", "offset", "alert")
    want = keys(message_rule_alerts(read_table(spark, sf01, "txn_messages")), "partition", "offset", "alert")
    assert got == want and first <= sum(want.values())


def test_archive_stream_covers_every_message_once(spark, sf01, scratch):
    topic = f"{scratch}/topic"
    stage_topic(spark, topic, sf01, 3)
    jobs.finish(
        jobs.start_archive(file_stream(spark, topic), f"{scratch}/lake", f"{scratch}/rejects", f"{scratch}/ckpt", ONCE)
    )
    lake = read_units(spark, f"{scratch}/lake")
    rejects = jobs.read_rejects(spark, f"{scratch}/rejects")
    kept = keys(lake, "source_partition", "source_offset")
    rej = keys(rejects, "partition", "offset")
    all_msgs = keys(read_table(spark, sf01, "txn_messages"), "partition", "offset")
    assert not (set(kept) & set(rej))
    assert kept + rej == all_msgs
    batch = M.archived_rows(M.archive_split(read_table(spark, sf01, "txn_messages")))
    assert keys(lake, "source_partition", "source_offset", "ingest_hour", "Class") == keys(
        batch, "partition", "offset", "ingest_hour", "Class"
    )


def test_model_alert_stream_equals_batch(spark, sf01, scratch, forest):
    topic = f"{scratch}/topic"
    stage_topic(spark, topic, sf01, 2)
    sink = jobs.Sink(f"{scratch}/alerts", f"{scratch}/ckpt", trigger=ONCE)
    jobs.finish(jobs.start(jobs.model_alerts(file_stream(spark, topic), forest), sink))
    got = keys(spark.read.parquet(sink.path), "partition", "offset")
    want = keys(jobs.model_alerts(read_table(spark, sf01, "txn_messages"), forest), "partition", "offset")
    assert got == want


def test_hourly_counts_survive_a_replayed_batch(spark, sf01, scratch):
    topic = f"{scratch}/topic"
    stage_topic(spark, topic, sf01, 3)
    q = jobs.start_batch_counts(file_stream(spark, topic), jobs.message_volume_counts, f"{scratch}/partials", f"{scratch}/ckpt", ONCE)
    jobs.finish(q)
    # Replaying batch 0 into its own folder must not change the totals.
    jobs.message_volume_counts(spark.read.parquet(f"{topic}/part=0")).write.mode("overwrite").parquet(
        f"{scratch}/partials/batch_id=0"
    )
    got = {r.hour: r.messages for r in jobs.total_counts(spark.read.parquet(f"{scratch}/partials")).collect()}
    want = {r.hour: r.messages for r in jobs.message_volume_counts(read_table(spark, sf01, "txn_messages")).collect()}
    assert got == want
