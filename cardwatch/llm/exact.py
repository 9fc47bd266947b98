"""Exact deduplication against a history of digests held in minimal perfect hash tables.

The history is split into shards by digest. A shard is a minimal perfect hash
function over its distinct digests and, in the slot of each, the full digest,
the id and row of the document that stays and the number of copies. A lookup computes
one slot and compares all 32 bytes there, so a digest that the function never
saw is recognised as new.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.common import ROW, ascii_lower, numbered, saved, text_buffers

# Distinct digests a shard holds on average, and rows that one lookup task takes on average.
SHARD_ROWS = 20_000

SHARD_SCHEMA = "shard long, n_rows long, level_sizes array<long>, levels binary, digests binary, winners binary, winner_rows binary, copies binary"


def _slots_of(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """The position of each digest in a level's bit array; digests are uniform, so mixing two words is enough."""
    mixed = (keys[:, level % 4] ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= keys[:, (level + 1) % 4] >> np.uint64(17)
    mixed ^= mixed >> np.uint64(32)
    return (mixed % np.uint64(size)).astype(np.int64)


def build_levels(keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Bit arrays of a minimal perfect hash over distinct digests, and the digests' order by slot.

    In each level, a digest alone at its position takes it; the others go on
    to the next level. The slot is the number of taken positions before it.
    """
    levels, order, rest = [], [], np.arange(len(keys))
    while len(rest):
        size = 2 * len(rest)
        at = _slots_of(keys[rest], len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        taken = alone[at]
        levels.append(alone)
        order.append(rest[taken][np.argsort(at[taken])])
        rest = rest[~taken]
    return levels, np.concatenate(order) if order else np.zeros(0, np.int64)


def find_slots(keys: np.ndarray, levels: list[np.ndarray], digests: np.ndarray) -> np.ndarray:
    """The slot of each digest, or -1 where the slot holds another one or none."""
    found = np.full(len(keys), -1, np.int64)
    rest, before = np.arange(len(keys)), 0
    for n, taken in enumerate(levels):
        at = _slots_of(keys[rest], n, len(taken))
        hit = taken[at]
        rank = np.cumsum(taken) - 1 + before
        found[rest[hit]] = rank[at[hit]]
        rest, before = rest[~hit], before + int(taken.sum())
    member = found >= 0
    member[member] = (digests[found[member]] == keys[member]).all(axis=1)
    return np.where(member, found, -1)


def _keys(column: pa.ChunkedArray) -> np.ndarray:
    return text_buffers(column.combine_chunks())[0].view(np.uint64).reshape(-1, 4)


def _build_shard(rows: pa.Table) -> pa.Table:
    keys = _keys(rows["digest"])
    levels, order = build_levels(keys)
    winners, winner_rows, copies = (rows[c].to_numpy()[order] for c in ("winner", "winner_row", "copies"))
    return pa.table(
        {
            "shard": [rows["shard"][0].as_py()],
            "n_rows": [int(copies.sum())],
            "level_sizes": [[len(x) for x in levels]],
            "levels": [np.packbits(np.concatenate(levels)).tobytes()],
            "digests": [keys[order].tobytes()],
            "winners": [winners.astype(np.int64).tobytes()],
            "winner_rows": [winner_rows.astype(np.int64).tobytes()],
            "copies": [copies.astype(np.int64).tobytes()],
        },
        schema=pa.schema(
            [("shard", pa.int64()), ("n_rows", pa.int64()), ("level_sizes", pa.list_(pa.int64()))]
            + [(c, pa.binary()) for c in ("levels", "digests", "winners", "winner_rows", "copies")]
        ),
    )


def _look_up(rows: pa.Table, shard: pa.Table) -> pa.Table:
    keys = _keys(rows["digest"]) if rows.num_rows else np.zeros((0, 4), np.uint64)
    winner, winner_row, copies = np.zeros((3, len(keys)), np.int64)
    slots = np.full(len(keys), -1, np.int64)
    if shard.num_rows:
        x = shard.to_pylist()[0]
        bits = np.unpackbits(np.frombuffer(x["levels"], np.uint8))[: sum(x["level_sizes"])].astype(bool)
        levels = np.split(bits, np.cumsum(x["level_sizes"])[:-1])
        slots = find_slots(keys, levels, np.frombuffer(x["digests"], np.uint64).reshape(-1, 4))
        winner = np.frombuffer(x["winners"], np.int64)[slots]
        winner_row = np.frombuffer(x["winner_rows"], np.int64)[slots]
        copies = np.frombuffer(x["copies"], np.int64)[slots]
    known = slots >= 0
    return pa.table(
        {
            "id": rows["id"],
            "row": rows["row"],
            "digest": rows["digest"],
            "keep_id": pa.array(winner, mask=~known),
            "keep_row": pa.array(winner_row, mask=~known),
            "group_size": pa.array(copies, mask=~known),
        }
    )


def digests_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row: Column | None = None) -> DataFrame:
    """``id``, a number for each row and the SHA-256 of each text with A-Z lower-cased; a null text counts as empty."""
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    digests = docs.select(
        F.col(id_col).cast("long").alias("id"),
        (F.monotonically_increasing_id() if row is None else row).alias("row"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
    )
    return saved(digests, "digests")


def _groups(digests: DataFrame) -> DataFrame:
    """For each digest the row that stays, the last one with the largest id, and the number of copies."""
    groups = digests.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("x"), F.count(F.lit(1)).alias("copies"))
    return groups.select("digest", F.coalesce("x.id", F.lit(-1)).alias("winner"), F.col("x.row").alias("winner_row"), "copies")


def _shard(n: int):
    return F.pmod(F.xxhash64("digest"), F.lit(n))


def build_history(digests: DataFrame) -> tuple[DataFrame, int]:
    """The digest shards of a corpus, saved in the shared folder, and their number.

    Copies collapse in the aggregation's map side, so a text that fills a
    third of the corpus reaches its shard as one row a task.
    """
    n_shards = max(1, math.ceil(digests.count() / SHARD_ROWS))
    shards = _groups(digests).withColumn("shard", _shard(n_shards)).groupBy("shard").applyInArrow(_build_shard, SHARD_SCHEMA)
    return saved(shards, "digest_history"), n_shards


def look_up(digests: DataFrame, history: DataFrame, n_shards: int) -> DataFrame:
    """Each row with the document that stays and its group's size; both null for digests the history lacks.

    Rows go to their digest's shard. A shard with many rows is copied to as
    many tasks as they need, each taking a share by row number. The broadcast table
    holds one small row per ``SHARD_ROWS`` documents.
    """
    tasks = F.greatest(F.lit(1), F.ceil(F.col("n_rows") / (2 * SHARD_ROWS))).cast("long")
    sizes = history.select("shard", tasks.alias("tasks"))
    rows = (
        digests.withColumn("shard", _shard(n_shards))
        .join(F.broadcast(sizes), "shard", "left")
        .select("id", "row", "digest", "shard", F.pmod(F.xxhash64("row"), F.coalesce("tasks", F.lit(1))).alias("part"))
    )
    tables = history.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), tasks - 1)))
    return (
        rows.groupBy("shard", "part")
        .cogroup(tables.groupBy("shard", "part"))
        .applyInArrow(_look_up, "id long, row long, digest binary, keep_id long, keep_row long, group_size long")
    )


def exact_duplicates(
    docs: DataFrame, history: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``keep_id`` (the document of its group that stays), ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; the largest id of a
    group stays. Without ``history`` the corpus is its own history. With one
    (documents kept earlier), texts found there are repeats of it, and new
    texts are grouped among themselves. A null text counts as empty. One row
    of each group stays, also where ids repeat; a row without id stays only if
    its group has no id at all, where ``keep_id`` is -1. An empty table gives no
    rows.
    """
    found = _judged(digests_of(docs, id_col, text_col), None if history is None else digests_of(history, id_col, text_col))
    return found.select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def _judged(digests: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """The digests' rows with their groups and whether they stay."""
    shards, n = build_history(digests if history is None else history)
    found = look_up(digests, shards, n)
    if history is not None:
        found = saved(found, "digest_lookup")
        new = found.where(F.col("keep_id").isNull()).select("id", "row", "digest")
        groups = _groups(new).toDF("digest", "keep_id", "keep_row", "group_size")
        repeats = found.where(F.col("keep_id").isNotNull()).withColumn("keep_row", F.lit(None).cast("long"))
        found = repeats.unionByName(new.join(groups, "digest"))
    return found.withColumn("kept", F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the repeats; every column and every other row is unchanged."""
    rows = numbered(docs, "exact_rows")
    repeats = _judged(digests_of(rows, id_col, text_col, F.col(ROW))).where(~F.col("kept"))
    return rows.join(repeats.select(F.col("row").alias(ROW)), ROW, "left_anti").select(docs.columns)
