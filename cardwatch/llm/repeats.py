"""Remove passages that occur more than once in a corpus, wherever they start.

A window is ``length`` consecutive tokens of one document; tokens covered by a
window that also starts elsewhere go. Comparing all windows with all others is
cut down in steps that lose no repeat:

1. Each window is filed under its anchor, the least hash among its runs of a
   few tokens. Equal windows have equal anchors. Neighbouring windows mostly
   share one, so a document is a short list of segments, each with an anchor,
   a digest of its tokens and its place. Text that repeats itself closely can
   keep one anchor for long; its segments are cut at fixed lengths, which makes
   most of them equal.
2. A segment with an anchor of its own holds no repeat, unless the anchor comes
   back within it. Where all segments of an anchor are equal, every window in
   them is a repeat.
3. Of the others, one copy of each distinct segment goes to a shard with the
   rest of its anchor. An index over the shard finds the repeated windows.
4. An anchor whose distinct segments exceed a number of bytes would fill a
   shard by itself. Its windows are dealt one by one, by their digest, instead.

The index is the caller's: see ``fm_index`` and ``run_length_index``.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.common import saved, text_buffers, text_slices
from cardwatch.llm.tokens import Tokens, gram_hashes

# Bytes of text that a task indexes, on average; and the most that one index takes, but for its last anchor.
SHARD_BYTES = 1_500_000
INDEX_BYTES = 500_000

# Bytes of distinct segments with one anchor that go into an index. It needs about a hundred times their memory.
MOST_ANCHOR_BYTES = 2_000_000

# Single windows sent on at once.
WINDOW_ROWS = 50_000


def _least_in_windows(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values, from running minima in blocks of that width."""
    blocks = np.full(-(-len(x) // width) * width, np.uint64(2**64 - 1))
    blocks[: len(x)] = x
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(x) - width + 1], ahead[width - 1 : len(x)])


def segments(tokens: Tokens, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor.

    Returns the document's index, the first token, the number of tokens, the
    anchor, and whether an anchor may lie in the segment twice.
    """
    n = len(tokens.values)
    if n < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), np.zeros(0, bool))
    hashes = gram_hashes(tokens.values, gram)
    anchor = _least_in_windows(hashes, length - gram + 1)
    doc = np.repeat(np.arange(len(tokens.bounds) - 1), np.diff(tokens.bounds))
    whole = doc[: len(anchor)] == doc[length - 1 :]
    change = np.ones(len(anchor) + 1, bool)
    change[1:-1] = (anchor[1:] != anchor[:-1]) | (doc[1 : len(anchor)] != doc[: len(anchor) - 1]) | (whole[1:] != whole[:-1])
    first, last = np.flatnonzero(whole & change[:-1]), np.flatnonzero(whole & change[1:])
    parts = (last - first) // length + 1
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first, last = np.repeat(first, parts) + part * length, np.repeat(last, parts)
    size = np.minimum(last - first, length - 1) + length

    # Places whose hash is the anchor of some window over them; two neighbours among these with one hash are a return.
    padded = np.full(len(anchor) + 2 * (length - gram), np.uint64(2**64 - 1))
    padded[length - gram : length - gram + len(anchor)] = ~anchor
    least = np.flatnonzero(~_least_in_windows(padded, length - gram + 1) == hashes)
    back = np.flatnonzero(hashes[least[1:]] == hashes[least[:-1]])
    inside = np.searchsorted(least[back + 1], first + size - gram, side="right") > np.searchsorted(least[back], first)
    return doc[first], first, size, anchor[first], inside


def _signed(x) -> pa.Array:
    return pa.array(np.asarray(x, np.uint64).view(np.int64))


def _union(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge ranges that overlap or touch."""
    if not len(first):
        return first, last
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.maximum.accumulate(last[order])
    new = np.concatenate([[True], first[1:] > last[:-1]])
    return first[new], last[np.concatenate([new[1:], [True]])]


# Which windows of a shard's segments occur more than once in it, for tokens and segment bounds.
Search = Callable[[Tokens, int], np.ndarray]


def repeated_ranges(
    docs: DataFrame, tokenize: Callable[[np.ndarray, np.ndarray], Tokens], length: int, gram: int, search: Search, job: str
) -> DataFrame:
    """``id, ranges`` of documents (``id``, ``text``) with repeats; a range is ``first, last`` in tokens, end exclusive."""

    def list_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                tokens = tokenize(*text_buffers(part.column("text")))
                doc, first, size, anchor, returns = segments(tokens, length, gram)
                memory = memoryview(tokens.values.tobytes())
                digests = [
                    xxhash.xxh3_64_intdigest(memory[a:b])
                    for a, b in zip((8 * first).tolist(), (8 * (first + size)).tolist(), strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(doc)), _signed(anchor), _signed(digests),
                     pa.array(first - tokens.bounds[doc], pa.int32()), pa.array(size, pa.int32()),
                     pa.array(tokens.ends[first + size - 1] - tokens.starts[first], pa.int32()), pa.array(returns)],
                    names=["id", "anchor", "digest", "first", "size", "bytes", "returns"],
                )

    def cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                raw, offsets = text_buffers(part.column("text"))
                tokens = tokenize(raw, offsets)
                memory, values = memoryview(raw.tobytes()), memoryview(tokens.values.tobytes())
                out = {k: [] for k in ("anchor", "digest", "copies", "at", "window", "content")}
                for base, wanted in zip(tokens.bounds.tolist(), part.column("wanted").to_pylist(), strict=False):
                    for w in wanted:
                        first = base + w["first"]
                        if not w["crowded"]:
                            a, b = tokens.starts[first], tokens.ends[first + w["size"] - 1]
                            found = [(0, None, bytes(memory[a:b]))]
                        else:
                            found = [
                                (k, xxhash.xxh3_128_digest(values[8 * (first + k) : 8 * (first + k + length)]), None)
                                for k in range(w["size"] - length + 1)
                            ]
                        for at, window, content in found:
                            for k, v in zip(out, (w["anchor"], w["digest"], w["copies"], at, window, content), strict=True):
                                out[k].append(v)
                        if len(out["at"]) >= WINDOW_ROWS:
                            yield pa.RecordBatch.from_pydict(out, schema=piece_schema)
                            out = {k: [] for k in out}
                yield pa.RecordBatch.from_pydict(out, schema=piece_schema)

    def search_shard(rows: pa.Table) -> pa.Table:
        """Index the shard's anchors in blocks, as only segments with one anchor have to meet."""
        rows = rows.sort_by("anchor")
        anchor = rows["anchor"].to_numpy()
        before = np.concatenate([[0], np.cumsum(pc.binary_length(rows["content"]).to_numpy())[:-1]])
        block = before[np.searchsorted(anchor, anchor)] // INDEX_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(rows)]
        return pa.concat_tables([search_block(rows.slice(a, b - a)) for a, b in pairwise(cuts)])

    def search_block(rows: pa.Table) -> pa.Table:
        raw, offsets = text_buffers(rows["content"].combine_chunks())
        tokens = tokenize(raw, offsets)
        several = rows["copies"].to_numpy() > 1
        segment = np.repeat(np.arange(len(several)), np.diff(tokens.bounds))
        starts = np.flatnonzero(search(tokens, length) | (several[segment] & _starts_window(tokens, length)))
        first, last = _union(starts, starts + length)
        inside = segment[first]
        # Ranges of neighbouring segments can touch; each is cut at its segment's end.
        first, last, inside = _cut_at_bounds(first, last, tokens.bounds)
        return pa.table(
            {
                "anchor": rows["anchor"].take(pa.array(inside)),
                "digest": rows["digest"].take(pa.array(inside)),
                "from": pa.array(first - tokens.bounds[inside], pa.int32()),
                "to": pa.array(last - tokens.bounds[inside], pa.int32()),
            }
        )

    piece_schema = pa.schema(
        [("anchor", pa.int64()), ("digest", pa.int64()), ("copies", pa.int64()), ("at", pa.int32()),
         ("window", pa.binary()), ("content", pa.binary())]
    )
    listed = docs.select("id", "text").mapInArrow(
        list_segments,
        f"id {docs.schema['id'].dataType.simpleString()}, anchor long, digest long, first int, size int, bytes int, returns boolean",
    )
    listed = saved(listed, job)
    shared = listed.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), F.min("digest").alias("least"), F.max("digest").alias("most"), F.max("returns").alias("returns")
    )
    shared = shared.where("n > 1 OR returns").selectExpr("anchor", "n > 1 AND least = most AS equal")
    filed = saved(listed.drop("returns").join(shared, "anchor"), job)
    unequal = filed.where("NOT equal")

    distinct = unequal.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "first", "size", "bytes")).alias("x")
    )
    crowded = distinct.groupBy("anchor").agg((F.sum("x.bytes") > MOST_ANCHOR_BYTES).alias("crowded"))
    wanted = distinct.join(crowded, "anchor").select(
        "x.id", F.struct("x.first", "x.size", "anchor", "digest", "copies", "crowded").alias("w")
    )
    cut = (
        docs.select("id", "text")
        .join(wanted.groupBy("id").agg(F.collect_list("w").alias("wanted")), "id")
        .mapInArrow(cut_segments, "anchor long, digest long, copies long, at int, window binary, content binary")
    )
    pieces = saved(cut, job)
    volume = pieces.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    shards = max(1, math.ceil(volume / SHARD_BYTES))
    indexed = (
        pieces.where(F.col("content").isNotNull())
        .select("anchor", "digest", "copies", "content", F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"))
        .groupBy("shard")
        .applyInArrow(search_shard, "anchor long, digest long, `from` int, `to` int")
    )
    single = pieces.where(F.col("window").isNotNull())
    often = single.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window")
    dealt = single.join(often, "window").select(
        "anchor", "digest", F.col("at").alias("from"), (F.col("at") + length).alias("to")
    )
    found = unequal.join(indexed.union(dealt), ["anchor", "digest"]).select(
        "id", (F.col("first") + F.col("from")).alias("first"), (F.col("first") + F.col("to")).alias("last")
    )
    whole = filed.where("equal").select("id", "first", (F.col("first") + F.col("size")).alias("last"))
    return whole.union(found).groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))


def _starts_window(tokens: Tokens, length: int) -> np.ndarray:
    """Whether a whole window starts at each token."""
    ends = np.repeat(tokens.bounds[1:], np.diff(tokens.bounds))
    return np.arange(len(ends)) + length <= ends


def _cut_at_bounds(first: np.ndarray, last: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges at segment bounds; also returns each part's segment."""
    begin = np.searchsorted(bounds, first, side="right") - 1
    end = np.searchsorted(bounds, last, side="left") - 1
    parts = end - begin + 1
    inside = np.repeat(begin, parts) + np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.maximum(np.repeat(first, parts), bounds[inside]), np.minimum(np.repeat(last, parts), bounds[inside + 1]), inside


def remove_repeats(
    docs: DataFrame,
    tokenize: Callable[[np.ndarray, np.ndarray], Tokens],
    length: int,
    gram: int,
    search: Search,
    joiner: bytes,
    job: str,
    with_text: bool,
) -> DataFrame:
    """One row per document (``id``, ``text``): ``n, n_removed, n_spans, kept_sha256`` and, if asked, ``kept`` as bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                raw, offsets = text_buffers(part.column("text"))
                tokens, memory = tokenize(raw, offsets), raw.tobytes()
                rows = []
                ranges = part.column("ranges")
                for k in range(part.num_rows):
                    a, b = tokens.bounds[k], tokens.bounds[k + 1]
                    first = last = np.zeros(0, np.int64)
                    if ranges[k].is_valid:
                        x = ranges[k].values
                        first, last = _union(*(x.field(f).to_numpy().astype(np.int64) for f in ("first", "last")))
                        first, last = np.minimum(first, b - a), np.minimum(last, b - a)
                    kept = [
                        _join(memory, tokens, s, e, joiner)
                        for s, e in zip(np.concatenate([[a], a + last]), np.concatenate([a + first, [b]]), strict=True)
                        if s < e
                    ]
                    rows.append((int(b - a), int((last - first).sum()), len(first), joiner.join(kept)))
                n, removed, spans, kept = zip(*rows, strict=True)
                columns = [part.column("doc"), pa.array(n), pa.array(removed), pa.array(spans),
                           pa.array([hashlib.sha256(x).hexdigest() for x in kept])]
                names = ["id", "n", "n_removed", "n_spans", "kept_sha256"]
                yield pa.RecordBatch.from_arrays(
                    columns + [pa.array(kept, pa.binary())] * with_text, names=names + ["kept"] * with_text
                )

    # Ids can repeat or be missing, so the work goes by a number for each row.
    rows = saved(docs.select(F.col("id").alias("doc"), "text", F.monotonically_increasing_id().alias("id")), job)
    ranges = repeated_ranges(rows, tokenize, length, gram, search, job)
    id_type = docs.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    return rows.join(ranges, "id", "left").mapInArrow(cut, schema)


def _join(memory: bytes, tokens: Tokens, first: int, last: int, joiner: bytes) -> bytes:
    text = memory[tokens.starts[first] : tokens.ends[last - 1]]
    return joiner.join(text.split()) if joiner else text
