"""SimHash near-duplicates by bit-sliced comparison.

Fingerprints that differ in few bits agree in most of their blocks, so pairs
are sought only among fingerprints with the same combination of blocks. There,
64 fingerprints lie side by side as bit planes: one word per bit position. A
plane is compared for 64 of them at once, carry-save counters add up the
differing bits, and a word is abandoned once all its distances exceed the
radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.common import ROW, numbered, saved, text_buffers, text_slices
from cardwatch.llm.components import components

HASH_SEED = 42
SHINGLE_WORDS = 3
RADIUS = 2

# Fingerprints compared in one task; larger groups are cut into parts and compared part by part.
PART_ROWS = 4096

PLANES_PER_ROUND = 8

_LOWER = bytes(range(256)).translate(bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123))))


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; zero without words."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    hashes = [
        xxhash.xxh64_intdigest(line[a:b], HASH_SEED)
        for a, b in zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    ]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(n, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                raw, offsets = text_buffers(part.column("text"))
                raw, cuts = raw.tobytes(), offsets.tolist()
                prints = [fingerprint(raw[a:b], shingle) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("row"), pa.array(np.array(prints, np.uint64).view(np.int64))],
                    names=["id", "row", "print"],
                )

    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        (F.col(ROW) if ROW in docs.columns else F.monotonically_increasing_id()).alias("row"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    return rows.mapInArrow(run, "id long, row long, print long")


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row b holds bit b of all fingerprints, 64 to a word."""
    padded = np.zeros(-(-len(prints) // 64) * 64, np.uint64)
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints within ``radius`` bits, a few queries at a time."""
    planes = bit_planes(right)
    counters = max(1, math.ceil(math.log2(radius + 2)))
    full = np.uint64(2**64 - 1)
    past_end = np.zeros(planes.shape[1] * 64, np.uint8)
    past_end[len(right) :] = 1
    past_end = np.packbits(past_end, bitorder="little").view(np.uint64)
    rows = max(1, (1 << 18) // planes.shape[1])
    for first in range(0, len(left), rows):
        queries = left[first : first + rows]
        query, word = (x.ravel() for x in np.indices((len(queries), planes.shape[1])))
        count = np.zeros((counters, len(query)), np.uint64)
        beyond = past_end[word]
        for plane in range(64):
            carry = planes[plane][word] ^ np.where(queries[query] >> np.uint64(plane) & np.uint64(1), full, np.uint64(0))
            for c in count:
                both = c & carry
                np.bitwise_xor(c, carry, out=c)
                carry = both
            beyond |= carry
            if plane % PLANES_PER_ROUND == PLANES_PER_ROUND - 1:
                over = _above(count, radius) | beyond
                beyond = over  # a distance never shrinks
                alive = over != full
                query, word, count, beyond = query[alive], word[alive], count[:, alive], beyond[alive]
                if not len(query):
                    break
        near = np.unpackbits((~beyond).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at, lane = np.nonzero(near)
        yield first + query[at], word[at] * 64 + lane


def _above(count: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose counter exceeds ``radius``."""
    above, equal = np.zeros_like(count[0]), np.full_like(count[0], 2**64 - 1)
    for k in range(len(count) - 1, -1, -1):
        if radius >> k & 1:
            equal &= count[k]
        else:
            above |= equal & count[k]
            equal &= ~count[k]
    return above


def _forest(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The least reachable index of each of n items, so that links leave as one edge an item, not as all pairs."""
    root = np.arange(n)
    for a, b in pairs:
        while True:
            ra, rb = root[a], root[b]
            apart = ra != rb
            if not apart.any():
                break
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (root[root] != root).any():
                root = root[root]
    return root


def _links(radius: int):
    def run(rows: pa.Table) -> pa.Table:
        prints, part = rows["print"].to_numpy(), rows["part"].to_numpy()
        order = np.lexsort((prints, part))
        prints, part = prints[order], part[order]
        cut = int(np.searchsorted(part, part[-1]))  # two parts are compared with each other, one with itself
        unsigned = prints.astype(np.int64).view(np.uint64)
        left, right, shift = (unsigned[:cut], unsigned[cut:], cut) if cut else (unsigned, unsigned, 0)
        root = _forest(len(prints), ((a, b + shift) for a, b in close_pairs(left, right, radius)))
        moved = root != np.arange(len(root))
        return pa.table({"a": prints[moved], "b": prints[root[moved]]})

    return run


def _block_keys(value: Column, radius: int) -> Column:
    """Every choice of two of ``radius + 2`` blocks of the fingerprint: close ones agree in at least one choice."""
    n = radius + 2
    edges = [64 * k // n for k in range(n + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    keys = []
    for number, (x, y) in enumerate(combinations(masks, 2)):
        mask = x | y
        signed = mask - 2**64 if mask >= 2**63 else mask
        keys.append(F.struct(F.lit(number).alias("choice"), value.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Edges ``a, b`` that connect all distinct fingerprints (column ``print``) within ``radius`` bits.

    A group of n fingerprints with the same blocks gives at most n edges. A
    group above ``PART_ROWS`` is cut into parts, and each pair of parts is a
    task of its own.
    """
    keyed = prints.select("print", F.explode(_block_keys(F.col("print"), radius)).alias("key")).select("print", "key.*")
    sizes = keyed.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    parts = F.ceil(F.col("n") / PART_ROWS).cast("int")
    dealt = keyed.join(sizes, ["choice", "bits"]).select(
        "print", "choice", "bits", parts.alias("parts"), F.pmod(F.xxhash64("print"), parts).cast("int").alias("part")
    )
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "print", "choice", "bits", "part",
        F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
    )
    return met.groupBy("choice", "bits", "low", "high").applyInArrow(_links(radius), "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its ``fingerprint`` and ``component_id``, the least id reachable over close fingerprints.

    Words are lower-cased (A-Z); a text with fewer words than a shingle is one
    shingle; a null or empty text has fingerprint zero, compared like any
    other. Documents with equal fingerprints are compared once. Rows without
    id take part with the component's least id, or null if it has none.
    """
    return _classes(docs, shingle, radius, id_col, text_col).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("least.id").alias("component_id")
    )


def _classes(docs: DataFrame, shingle: int, radius: int, id_col: str, text_col: str) -> DataFrame:
    """``print, id, row`` of each document and, as ``least``, those of its component's least id; no id counts as the largest."""
    rows = saved(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = rows.groupBy("print").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("least"))
    found = components(near_links(distinct.select("print"), radius))
    labelled = distinct.join(found, distinct["print"] == found["node"], "left").select(
        "print", "least", F.coalesce("component", "print").alias("component")
    )
    heads = labelled.groupBy("component").agg(F.min("least").alias("first"))
    classes = labelled.join(heads, "component").select("print", F.col("first").alias("least"))
    return rows.join(classes, "print")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one document of each component, the one with the least id; a row without id stays if no other has one."""
    rows = numbered(docs, "simhash_rows")
    others = _classes(rows, shingle, radius, id_col, text_col).where(F.col("row") != F.col("least.row"))
    return rows.join(others.select(F.col("row").alias(ROW)), ROW, "left_anti").select(docs.columns)
