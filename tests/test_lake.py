import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardwatch import schema as S
from cardwatch.operators import lake as L
from cardwatch.operators import lake_store
from cardwatch.operators import messages as M
from cardwatch.operators.topics import late_messages, message_resends
from cardwatch.sources.tables import read_table, table_path
from cardwatch.streaming import jobs

COLUMNS = ["source_partition", "source_offset", *L.LAKE_COLUMNS]


def key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.fixture(scope="module")
def lake(spark, odd):
    return L.read_lake(spark, table_path(odd, "lake_archive"))


def test_hour_range_is_inclusive(spark, odd, lake):
    got = L.read_lake(spark, table_path(odd, "lake_archive"), "2026-03-05--00", "2026-03-05--23")
    want = [r for r in lake.collect() if "2026-03-05--00" <= r.ingest_hour <= "2026-03-05--23"]
    assert Counter(map(key, got.collect())) == Counter(map(key, want))


def test_dedup_keeps_earliest_hour(lake):
    groups: dict = {}
    for r in lake.collect():
        k = key(r[:31])
        hour, n = groups.get(k, (r.ingest_hour, 0))
        groups[k] = (min(hour, r.ingest_hour), n + 1)
    got = {key(r[:31]): (r.ingest_hour, r.copies) for r in L.lake_dedup(lake).collect()}
    assert got == groups


def test_retrain_snapshot_keeps_complete_labelled_rows(lake):
    rows = L.retrain_snapshot(lake).collect()
    assert all(r.Class in (0, 1) for r in rows)
    assert all(r[f] is not None and math.isfinite(r[f]) for r in rows for f in S.FEATURES)


def test_json_encoding_round_trips(lake):
    import json

    for row, enc in zip(lake.collect(), L.encode_rows_json(lake).collect()):
        parsed = json.loads(enc.value)
        assert list(parsed) == L.LAKE_COLUMNS
        assert key(parsed[c] for c in L.LAKE_COLUMNS) == key(row)


def test_all_writers_share_one_lake(spark, sf001, scratch):
    """Archive, backfill, archive more after a restart, compact and read: every row and column is there once."""
    messages = read_table(spark, sf001, "txn_messages")
    topic, path = f"{scratch}/topic", f"{scratch}/lake"

    def archive(part):
        messages.where(F.pmod(F.col("offset"), F.lit(2)) == part).coalesce(1).write.parquet(f"{topic}/part={part}")
        stream = spark.readStream.schema(messages.schema).option("recursiveFileLookup", "true").parquet(topic)
        jobs.finish(jobs.start_archive(stream, path, f"{scratch}/rejects", f"{scratch}/progress", {"availableNow": True}))

    archive(0)
    L.backfill_history(read_table(spark, sf001, "txn_history"), path, "2026-03-01--00")
    archive(1)
    history = L.as_lake_rows(read_table(spark, sf001, "txn_history"), "2026-03-01--00")
    kept = M.archived_rows(M.archive_split(messages)).withColumnsRenamed(
        {"partition": "source_partition", "offset": "source_offset"}
    )
    want = Counter(map(key, kept.unionByName(history, allowMissingColumns=True).select(*COLUMNS).collect()))

    def stored(lake):
        return Counter(map(key, lake_store.read_units(spark, lake).select(*COLUMNS).collect()))

    assert stored(path) == want
    reader = lake_store.read_units(spark, path)
    files = reader.inputFiles()
    # Two compactions of one lake: neither touches what the other or a reader sees.
    lake_store.compact(spark, path, f"{scratch}/second")
    lake_store.compact(spark, path, f"{scratch}/third", ["2026-03-01--00"])
    assert stored(path) == stored(f"{scratch}/second") == stored(f"{scratch}/third") == want
    assert Counter(map(key, reader.select(*COLUMNS).collect())) == want and reader.inputFiles() == files
    lake_store.compact(spark, f"{scratch}/second", f"{scratch}/again")
    assert stored(f"{scratch}/again") == want
    # The stream may repeat its newest micro-batch in the compacted lake, which must not double it.
    units = {r.unit for r in lake_store.read_units(spark, f"{scratch}/second").select("unit").distinct().collect()}
    newest = max(u for u in units if u.startswith("archive-"))
    assert units == {"compacted", newest}
    repeated = lake_store.read_units(spark, path).where(F.col("unit") == newest)
    lake_store.write_unit(repeated, f"{scratch}/second", newest, replace=True)
    assert stored(f"{scratch}/second") == want


def test_files_keep_their_size_and_age(spark, sf001, scratch):
    messages = read_table(spark, sf001, "txn_messages").coalesce(1)
    topic = f"{scratch}/topic"
    messages.where("offset % 2 = 0").write.parquet(topic)
    stream = spark.readStream.schema(messages.schema).parquet(topic)
    most = 5 * lake_store.ROW_BYTES
    q = jobs.start_archive(stream, f"{scratch}/lake", f"{scratch}/rejects", f"{scratch}/progress", max_file_bytes=most, max_file_age="1 second")
    try:
        q.processAllAvailable()
        early = set(lake_store.read_units(spark, f"{scratch}/lake").inputFiles())
        messages.where("offset % 2 = 1").write.mode("append").parquet(topic)
        q.processAllAvailable()
    finally:
        q.stop()
    rows = lake_store.read_units(spark, f"{scratch}/lake").groupBy(F.input_file_name()).count().collect()
    assert early and len(rows) > len(early) and max(r["count"] for r in rows) <= 5


def test_a_hot_hour_from_one_task_is_written_by_several(spark, scratch, monkeypatch):
    monkeypatch.setattr(lake_store, "BLOCK_ROWS", 1000)
    rows = spark.range(0, 8000, 1, 1).select(
        F.rand(1).alias("Time"), F.rand(2).alias("V1"), F.lit("2026-03-01--00").alias(S.INGEST_HOUR)
    )
    sizes = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize")
    before = {size: spark.conf.get(size) for size in sizes}
    for size in sizes:
        spark.conf.set(size, "20k")
    try:
        lake_store.write_unit(rows, f"{scratch}/lake", "backfill")
        whole = f"{scratch}/whole/unit=backfill/ingest_hour=2026-03-01--00"
        rows.drop(S.INGEST_HOUR).write.parquet(whole)
        lake_store.compact(spark, f"{scratch}/whole", f"{scratch}/compacted")
    finally:
        for size in sizes:
            spark.conf.set(size, before[size])
    for lake in ("lake", "compacted"):
        stored = lake_store.read_units(spark, f"{scratch}/{lake}")
        assert len(stored.inputFiles()) > 1
        assert Counter(stored.select("Time", "V1").collect()) == Counter(rows.select("Time", "V1").collect())


def test_a_lake_of_rejects_only_is_empty(spark, sf001, scratch):
    bad = read_table(spark, sf001, "txn_messages").withColumn("value", F.lit("not json").cast("binary"))
    bad.write.parquet(f"{scratch}/topic")
    stream = spark.readStream.schema(bad.schema).parquet(f"{scratch}/topic")
    jobs.finish(jobs.start_archive(stream, f"{scratch}/lake", f"{scratch}/rejects", f"{scratch}/progress", {"availableNow": True}))
    assert lake_store.read_units(spark, f"{scratch}/lake").count() == 0
    assert jobs.read_rejects(spark, f"{scratch}/rejects").count() == bad.count()


def test_the_hour_is_utc_in_a_zone_with_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        hour = spark.sql("SELECT timestamp_seconds(1772937000) AS t").select(M.ingest_hour(F.col("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hour == "2026-03-08--02"


def test_late_messages_match_brute_force(spark, odd):
    msgs = read_table(spark, odd, "txn_messages")
    rows = sorted(msgs.select("partition", "offset", "timestamp").collect())
    want, best = {}, {}
    for p, o, ts in rows:
        if p in best and ts < best[p]:
            want[(p, o)] = int((best[p] - ts).total_seconds() * 1000)
        best[p] = max(best.get(p, ts), ts)
    got = {(r.partition, r.offset): r.lag_ms for r in late_messages(msgs, block_size=7).collect()}
    assert got == want


def test_resends_count_identical_bodies(spark, odd):
    msgs = read_table(spark, odd, "txn_messages")
    c = Counter(bytes(r.value) for r in msgs.collect() if r.value is not None)
    got = {bytes(r.value): r.copies for r in message_resends(msgs).collect()}
    assert got == {v: n for v, n in c.items() if n >= 2}


def test_hour_range_prunes_partitions(spark, sf001, scratch):
    path = f"{scratch}/lake"
    lake_store.write_unit(read_table(spark, sf001, "lake_archive").select(*L.LAKE_COLUMNS), path, "all")
    ranged = L.hour_range(lake_store.read_units(spark, path), "2026-03-05--00", "2026-03-05--23")
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "PartitionFilters: [" in scan and "ingest_hour" in scan.split("PartitionFilters: [")[1].split("]")[0]
    assert {r.ingest_hour for r in ranged.select("ingest_hour").distinct().collect()} <= {
        f"2026-03-05--{h:02d}" for h in range(24)
    }
