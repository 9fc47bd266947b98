"""Best-fit packing of documents into training sequences, under conflict constraints.

Bins are ordered by the room that is left in them. For each source and each
cluster of duplicates, a bitmap over the bins tells which may not take another
of its documents. The search starts at the room a document needs and goes on to
the next larger room until a bin there is free of conflicts: the tightest
compatible one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.bpe import encode_documents
from cardwatch.llm.common import ascii_lower, text_buffers

SEQUENCE_TOKENS = 2048

# Documents of one source that a sequence may hold, so that no source fills one alone.
MOST_OF_A_SOURCE = 4

# Pieces packed together in one task, at most about so many.
GROUP_ROWS = 4096


class Bins:
    """Open bins by the room left, with a bitmap of the bins that each source and each cluster excludes."""

    def __init__(self, capacity: int, most_of_a_source: int):
        self.capacity, self.most = capacity, most_of_a_source
        self.at_room = [0] * (capacity + 1)  # for each room, a bitmap of bins
        self.rooms = 0  # which rooms have bins
        self.by_source: dict[object, list[int]] = {}  # k-th bitmap: bins with more than k documents of it
        self.by_cluster: dict[object, int] = {}
        self.n = 0

    def place(self, length: int, source: object, cluster: object) -> int:
        """Put a piece into the tightest compatible bin, or a new one; returns the bin's number."""
        held = self.by_source.setdefault(source, [0] * self.most)
        free = ~(held[-1] | self.by_cluster.get(cluster, 0))
        rooms = self.rooms >> length << length
        while rooms:
            room = (rooms & -rooms).bit_length() - 1
            if fitting := self.at_room[room] & free:
                bit = fitting & -fitting
                self.at_room[room] ^= bit
                if not self.at_room[room]:
                    self.rooms ^= 1 << room
                break
            rooms &= rooms - 1
        else:
            room, bit = self.capacity, 1 << self.n
            self.n += 1
        left = room - length
        self.at_room[left] |= bit
        self.rooms |= 1 << left
        for k in range(self.most):
            if not held[k] & bit:
                held[k] |= bit
                break
        self.by_cluster[cluster] = self.by_cluster.get(cluster, 0) | bit
        return bit.bit_length() - 1


def _pack(capacity: int, most_of_a_source: int):
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("id", "ascending"), ("first", "ascending")])
        bins = Bins(capacity, most_of_a_source)
        placed = np.array([bins.place(*x) for x in zip(*(rows[c].to_pylist() for c in ("length", "source", "cluster")), strict=True)])
        rows = rows.take(np.argsort(placed, kind="stable"))
        ends = np.cumsum(np.bincount(placed))  # every bin has a piece
        pieces = np.concatenate([[0], ends])
        before = np.concatenate([[0], np.cumsum(rows["length"].to_numpy())])

        raw, _ = text_buffers(rows["tokens"].combine_chunks())
        tokens = raw.view(np.uint16 if len(raw) == 2 * before[-1] else np.uint32)

        def lists(values: pa.Array, bounds: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)

        return pa.table(
            {
                "sequence_id": (rows["group"][0].as_py() << 32) + np.arange(len(ends)),
                "doc_ids": lists(rows["id"].combine_chunks(), pieces),
                "first_tokens": lists(rows["first"].combine_chunks(), pieces),
                "lengths": lists(rows["length"].combine_chunks(), pieces),
                "n_tokens": np.diff(before[pieces]),
                "token_ids": lists(pa.array(tokens.astype(np.int32)), before[pieces]),
            }
        )

    return run


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    most_of_a_source: int = MOST_OF_A_SOURCE,
    cluster: Column | None = None,
    tokenizer_dir: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per sequence: ``sequence_id``, ``doc_ids``, ``first_tokens``, ``lengths``, ``n_tokens``, ``token_ids``.

    The i-th entry of the lists is a piece of a document: its id, the token
    where the piece starts and its length in tokens of ``encode_documents``.
    ``token_ids`` holds the tokens themselves, piece after piece. A document longer than ``capacity`` is cut into full sequences and a rest. No
    sequence has two pieces of one ``cluster`` (default: equal texts, A-Z
    lower-cased) or more than ``most_of_a_source`` of one source. Null and
    empty texts are in no sequence; rows without id are packed with a null in
    ``doc_ids``.

    Pieces are dealt at random over groups of at most about ``GROUP_ROWS``, so
    a large source or cluster spreads over all of them. Their tokens go with
    them, so a group's memory is bounded by its pieces.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    whole = docs.select(
        F.struct(
            F.col(id_col).cast("long").alias("id"),
            F.col(source_col).cast("string").alias("source"),
            (F.xxhash64(ascii_lower(text)) if cluster is None else cluster.cast("string")).alias("cluster"),
        ).alias("doc"),
        text.alias("text"),
    )
    # A text has at most as many tokens as bytes.
    most_pieces = docs.select(F.sum(1 + F.floor(F.octet_length(text) / capacity))).first()[0] or 0
    groups = max(1, math.ceil(most_pieces / GROUP_ROWS))
    encoded = encode_documents(whole, tokenizer_dir, id_col="doc", with_digests=False, as_bytes=True)
    starts = F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(capacity).cast("long"))
    width = F.octet_length("token_ids") / F.col("n_tokens")
    cut = F.transform(
        starts,
        lambda at: F.struct(
            at.alias("first"),
            F.least(F.lit(capacity), F.col("n_tokens") - at).cast("long").alias("length"),
            F.substring("token_ids", (at * width + 1).cast("int"), (capacity * width).cast("int")).alias("tokens"),
        ),
    )
    pieces = encoded.where(F.col("n_tokens") > 0).select("doc.*", F.explode(cut).alias("piece")).select(
        "id", "source", "cluster", "piece.*"
    )
    return (
        pieces.withColumn("group", F.pmod(F.xxhash64("id", "first", "cluster"), F.lit(groups)))
        .groupBy("group")
        .applyInArrow(
            _pack(capacity, most_of_a_source),
            "sequence_id long, doc_ids array<long>, first_tokens array<long>, lengths array<long>, n_tokens long, token_ids array<int>",
        )
    )
