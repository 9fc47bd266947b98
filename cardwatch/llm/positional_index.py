"""Benchmark decontamination with a distributed positional inverted index.

The index is cut by documents. Each shard is one row of a written table: its
terms in order and, for each term, the ascending list of places where it
occurs. A phrase is sought in every shard by itself. The list of its rarest
term there, shifted by the term's place in the phrase, gives the possible
starts; the shifted lists of its other terms, rarest first, cut them down. With
some play in the places, the same search finds near matches.

The phrases are windows of test items. They go to the workers in blocks of
bounded size, and every block meets every shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.common import saved, text_buffers, text_slices
from cardwatch.llm.tokens import Tokens, runs

WINDOW_WORDS = 10

# How far a word of a near match may lie from its place in the phrase.
PLAY = 2

# Text in an index shard, or one longer text; empty places between two documents; words in a block of test items.
SHARD_BYTES = 1 << 21
GAP = 16
BLOCK_WORDS = 1_000_000

# Possible starts looked at together.
STARTS_AT_ONCE = 1 << 20

_TERM = np.array([48 <= b < 58 or 97 <= b < 123 or b >= 128 for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b < 91 else b for b in range(256)], np.uint8)


def terms(raw: np.ndarray, offsets: np.ndarray) -> Tokens:
    """Runs of letters, digits and all characters beyond ASCII, A-Z in small letters."""
    raw = _LOWER[raw]
    return runs(_TERM[raw], raw, offsets)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of all documents, written to the shared folder; it serves any number of searches.

    A row is a shard: ``ids``, ``rows`` (a number for each document),
    ``n_words``, the documents' first ``places``, and the postings.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SHARD_BYTES):
                found = terms(*text_buffers(part.column("text")))
                counts = np.diff(found.bounds)
                first = found.bounds[:-1] + GAP * np.arange(1, len(counts) + 1)
                place = np.arange(len(found.values)) + np.repeat(first - found.bounds[:-1], counts)
                order = np.argsort(found.values, kind="stable")
                values = found.values[order]
                new = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else order
                lists = [part.column("id"), part.column("row"), pa.array(counts), pa.array(first)]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists]
                    + [pa.array([x.tobytes()], pa.binary()) for x in (values[new], new, place[order].astype(np.int32))],
                    names=["ids", "rows", "n_words", "places", "terms", "lists", "postings"],
                )

    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"ids array<{id_type}>, rows array<long>, n_words array<long>, places array<long>, terms binary, lists binary, postings binary"
    return saved(rows.mapInArrow(run, schema), "positional_index")


class Phrases(NamedTuple):
    """Phrases of one length: each one's terms, a row each, and the number of its item."""

    terms: np.ndarray
    item: np.ndarray


class Postings:
    """Position lists of a shard, searched by phrase."""

    def __init__(self, terms: np.ndarray, lists: np.ndarray, places: np.ndarray):
        self.terms, self.lists, self.places = terms, np.append(lists, len(places)), places
        self.span = int(places.max(initial=0)) + 4 * GAP
        # Lists follow each other, so that one sorted array holds them all.
        self.keys = np.repeat(np.arange(len(terms)) * self.span, np.diff(self.lists)) + places

    def _within(self, term: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each term occurs between two places."""
        at = np.searchsorted(self.keys, term * self.span + low)
        return self.keys[np.minimum(at, len(self.keys) - 1)] <= np.where(at < len(self.keys), term * self.span + high, -1)

    def search(self, phrases: np.ndarray, play: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Phrase numbers and starts of near matches, and which of them are exact."""
        length = phrases.shape[1]
        at = np.minimum(np.searchsorted(self.terms, phrases), len(self.terms) - 1)
        chosen = np.flatnonzero((self.terms[at] == phrases).all(axis=1))
        term, size = at[chosen], np.diff(self.lists)[at[chosen]]
        rarest = np.argsort(size, axis=1, kind="stable")
        shifts = np.arange(-play, play + 1)
        n_starts = np.take_along_axis(size, rarest[:, :1], axis=1)[:, 0] * len(shifts)
        ends = np.cumsum(n_starts)
        first = 0
        while first < len(chosen):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + STARTS_AT_ONCE, side="right")))
            n = n_starts[first:last]
            k = np.repeat(np.arange(first, last), n)
            nth = np.arange(len(k)) - np.repeat(np.cumsum(n) - n, n)
            offset = rarest[k, 0]
            start = self.places[self.lists[term[k, offset]] + nth // len(shifts)] - offset + shifts[nth % len(shifts)]
            for i in range(1, length):
                offset = rarest[k, i]
                near = self._within(term[k, offset], start + offset - play, start + offset + play)
                k, start = k[near], start[near]
            exact = np.ones(len(k), bool)
            for offset in range(length):
                exact &= self._within(term[k, offset], start + offset, start + offset)
            yield chosen[k], start, exact
            first = last


def _search_shards(index: DataFrame, phrases: list[Phrases], items: list[str], play: int) -> DataFrame:
    """For each document with a match: ``row``, the ``hits`` as ranges of words, and the items found exactly and nearly."""
    shipped = index.sparkSession.sparkContext.broadcast((phrases, items))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, items = shipped.value
        for batch in batches:
            for shard in batch.to_pylist():
                types = {"terms": np.uint64, "lists": np.int64, "postings": np.int32}
                postings = Postings(*(np.frombuffer(shard[c], t).astype(np.int64 if t == np.int32 else t) for c, t in types.items()))
                places, found = np.array(shard["places"]), {}
                if not len(postings.terms):
                    continue
                for group in phrases:
                    length = group.terms.shape[1]
                    for k, start, exact in postings.search(group.terms, play):
                        # A near match's start can lie a little before its document.
                        doc = np.searchsorted(places - GAP // 2, start, side="right") - 1
                        for d, item, s, e in zip(doc.tolist(), group.item[k].tolist(), (start - places[doc]).tolist(), exact.tolist(), strict=True):
                            hits, whole, near = found.setdefault(d, (set(), set(), set()))
                            near.add(item)
                            if e:
                                whole.add(item)
                                hits.add((s, s + length))
                rows = [
                    {"row": shard["rows"][d], "hits": [{"first": a, "last": b} for a, b in sorted(hits)],
                     "items": [items[i] for i in whole], "near": [items[i] for i in near]}
                    for d, (hits, whole, near) in found.items()
                ]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    ranges = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
    schema = pa.schema([("row", pa.int64()), ("hits", ranges), ("items", pa.list_(pa.string())), ("near", pa.list_(pa.string()))])
    return index.select("rows", "places", "terms", "lists", "postings").mapInArrow(
        run, "row long, hits array<struct<first: long, last: long>>, items array<string>, near array<string>"
    )


def _blocks(items: DataFrame, window: int) -> Iterator[tuple[list[Phrases], list[str]]]:
    """The windows of all items (``item``, ``text``), some ``BLOCK_WORDS`` words at a time.

    Long items are cut into overlapping parts, so that no block is much larger.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = terms(*text_buffers(part.column("text")))
                for item, a, b in zip(part.column("item"), found.bounds[:-1].tolist(), found.bounds[1:].tolist(), strict=True):
                    cuts = range(a, max(a + 1, b - window + 1), most) if b > a else []
                    rows = [found.values[c : min(b, c + most + window - 1)] for c in cuts]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item.as_py()] * len(rows), pa.string()), pa.array([len(x) for x in rows], pa.int64()),
                         pa.array([x.tobytes() for x in rows], pa.binary())],
                        names=["item", "n", "terms"],
                    )

    most = BLOCK_WORDS // 100
    parts = saved(items.mapInArrow(run, "item string, n long, terms binary").withColumn("part", F.monotonically_increasing_id()), "test_items")
    blocks = math.ceil((parts.agg(F.sum("n")).first()[0] or 0) / BLOCK_WORDS)
    for block in range(blocks):
        rows = parts.where(F.pmod(F.xxhash64("part"), F.lit(blocks)) == block).select("item", "terms").toArrow()
        by_length: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for k, x in enumerate(rows["terms"].to_pylist()):
            values = np.frombuffer(x, np.uint64)
            length = min(window, len(values))
            windows = np.lib.stride_tricks.sliding_window_view(values, length)
            by_length.setdefault(length, []).append((windows, np.full(len(windows), k)))
        yield [Phrases(*(np.concatenate(x) for x in zip(*found, strict=True))) for found in by_length.values()], rows["item"].to_pylist()


def find_items(index: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, play: int = PLAY, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``row, n_hit, items, near_items`` for the documents of an index with words of test items; see ``contamination``."""
    if not 0 <= 2 * play + 1 < GAP // 2:
        raise ValueError(f"play must be from 0 to {GAP // 4 - 1}")
    items = items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = index.sparkSession.createDataFrame([], "row long, hits array<struct<first: long, last: long>>, items array<string>, near array<string>")
    for phrases, names in _blocks(items, window):
        found = found.union(_search_shards(index, phrases, names, play))
    together = found.groupBy("row").agg(*[F.flatten(F.collect_list(c)).alias(c) for c in ("hits", "items", "near")])
    covered = F.aggregate(
        F.array_sort("hits"),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to")),
        lambda x, r: F.struct(
            (x["n"] + F.greatest(F.lit(0), r["last"] - F.greatest(x["to"], r["first"]))).alias("n"), F.greatest(x["to"], r["last"]).alias("to")
        ),
        lambda x: x["n"],
    )
    return together.select(
        "row", covered.alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"), F.array_sort(F.array_distinct("near")).alias("near_items")
    )


def contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    play: int = PLAY,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document: ``n_words, n_hit, n_items, items_sha256, contaminated, items, near_items``.

    A phrase is ``window`` consecutive words of a test item, or all words of a
    shorter one. ``n_hit`` counts the document's words inside exact
    occurrences; ``items`` lists the ids of their test items as text.
    ``near_items`` has also those with a phrase whose words all lie at most
    ``play`` words from their place.

    A null text has no words; a null item id counts as an empty one. Repeated
    documents each get a row, repeated items count once. Without items, all
    documents are clean; without documents, there are no rows. Other columns
    are ignored.
    """
    index = build_index(docs, id_col, text_col)
    every = index.select(F.explode(F.arrays_zip("ids", "rows", "n_words")).alias("x")).select("x.*")
    found = find_items(index, items, window, play, item_col, item_text_col)
    none = F.array().cast("array<string>")
    out = every.withColumnRenamed("rows", "row").join(found, "row", "left").select(
        F.col("ids").alias(id_col),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce("near_items", none).alias("near_items"),
    )
    return out.select(
        id_col, "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "items", "near_items",
    )
