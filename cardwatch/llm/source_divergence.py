"""How far the sources of a corpus differ in their use of words, by single-pass in-memory indexing.

A worker counts the terms of its documents in memory. When the block is full,
it goes out as runs: the sorted terms of each source with their counts, split
by the terms' hash. A task merges all runs of its hash shard with a heap, so
that each term's counts come together in one pass. Two sources are compared by
starting from what they would differ by if neither had any term, and adding a
correction for each term that one of them has.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardwatch.llm.common import saved

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5

# Distinct terms, counted for each source, that a block holds before it is written out.
BLOCK_TERMS = 500_000
# Text whose terms one merging task gets; text split into words at once.
SHARD_BYTES = 1 << 24
PIECE_BYTES = 1 << 20
# Terms and sources that one task compares; and cells of its working matrix.
PART_TERMS = 50_000
PART_SOURCES = 1000
CELLS = 1 << 21

# Terms are runs of A-Z, a-z and everything beyond ASCII; all else becomes a space.
FOLDED = bytes(b + 32 if 65 <= b < 91 else b if 97 <= b < 123 or b >= 128 else 32 for b in range(256))


def _terms(text: str) -> Iterator[list[bytes]]:
    folded, first = text.encode().translate(FOLDED), 0
    while first < len(folded):
        last = folded.find(b" ", first + PIECE_BYTES)
        last = len(folded) if last < 0 else last
        yield folded[first:last].split()
        first = last


RUN = "lang string, shard long, source string, terms binary, counts binary, docs binary"


def _write_runs(shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def spill(block: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, docs) in block.items():
            terms = np.array(sorted(counts), object)
            shard = np.fromiter(map(zlib.crc32, terms), np.int64, len(terms)) % shards
            order = np.argsort(shard, kind="stable")  # terms stay sorted within a shard
            present, first = np.unique(shard[order], return_index=True)
            runs = [terms[x].tolist() for x in np.split(order, first[1:])] if len(present) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(runs), pa.string()), pa.array(present, pa.int64()), pa.array([source] * len(runs), pa.string()),
                 pa.array([b" ".join(x) for x in runs], pa.binary())]
                + [pa.array([np.fromiter(map(c.__getitem__, x), np.int64, len(x)).tobytes() for x in runs], pa.binary()) for c in (counts, docs)],
                names=["lang", "shard", "source", "terms", "counts", "docs"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = {}, 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text")), strict=True):
                counts, docs = block.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                before, seen = len(counts), set()
                for words in _terms(text.as_py()):
                    counts.update(words)
                    seen.update(words)
                docs.update(seen)
                size += len(counts) - before
                if size > BLOCK_TERMS:
                    yield from spill(block)
                    block, size = {}, 0
        yield from spill(block)

    return run


def _merge_runs(least_docs: int) -> Callable[[pa.Table], pa.Table]:
    def merge(rows: pa.Table) -> pa.Table:
        def values(column: str) -> Iterator[list[int]]:
            return (np.frombuffer(x.as_py(), np.int64).tolist() for x in rows[column])

        runs = [
            zip(terms.as_py().split(), repeat(source.as_py()), counts, docs)
            for terms, source, counts, docs in zip(rows["terms"], rows["source"], values("counts"), values("docs"), strict=True)
        ]
        terms, ends, sources, counts = [], [0], [], []
        for term, postings in groupby(heapq.merge(*runs), key=itemgetter(0)):
            postings = list(postings)
            if sum(p[3] for p in postings) >= least_docs:
                terms.append(term.decode())
                for source, same in groupby(postings, key=itemgetter(1)):
                    sources.append(source)
                    counts.append(sum(p[2] for p in same))
                ends.append(len(sources))
        held = pa.StructArray.from_arrays([pa.array(sources, pa.string()), pa.array(counts, pa.int64())], names=["source", "n"])
        return pa.table(
            {"lang": pa.array([rows["lang"][0].as_py()] * len(terms), pa.string()), "term": pa.array(terms, pa.string()),
             "held": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), held)}
        )

    return merge


def term_frequencies(docs: DataFrame, least_docs: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang, term, held`` of the terms in at least ``least_docs`` documents of a language; ``held`` lists ``source, n``."""
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    runs = docs.select("lang", "source", "text").mapInArrow(_write_runs(max(1, math.ceil(volume / SHARD_BYTES))), RUN)
    merged = runs.groupBy("lang", "shard").applyInArrow(_merge_runs(least_docs), "lang string, term string, held array<struct<source: string, n: long>>")
    return saved(merged, "term_frequencies")


def _share(count: Column, of: Column) -> Column:
    """A count's smoothed share in billionths, rounded down, plus one; exact, as decimals don't overflow here."""
    billions = (F.lit(10**9).cast("decimal(10,0)") * (count + SMOOTHING).cast("decimal(20,0)")).cast("decimal(38,0)")
    return 1 + F.call_function("div", billions, of.cast("decimal(38,0)"))


def _corrections(held: pa.Table, sources: pa.Table) -> pa.Table:
    """What some terms add to the difference of each two sources, beyond what terms that neither has would add.

    ``held`` has the terms' shares (``number, term, p``), ``sources`` the share
    of an absent term in every source of the language (``number, absent,
    chosen``). Sums are given for each chosen source with each other one.
    """
    sources = sources.sort_by("number")
    absent, chosen = sources["absent"].to_numpy(), np.flatnonzero(sources["chosen"].to_numpy(zero_copy_only=False))
    held = held.sort_by("term")
    term = held["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    source, p = held["number"].to_numpy(), held["p"].to_numpy()
    total = np.zeros((len(chosen), len(absent)), np.int64)
    n_terms = max(1, CELLS // len(absent))
    for first in range(0, int(term[-1]) + 1, n_terms):
        a, b = np.searchsorted(term, [first, first + n_terms])
        at = term[a:b] - first, source[a:b]
        share = np.tile(absent, (int(at[0][-1]) + 1, 1))
        share[at] = p[a:b]
        has = np.zeros(share.shape, bool)
        has[at] = True
        for k, g in enumerate(chosen):
            rows = has[:, g]
            # A term that both sources have is counted for the first of them only.
            once = ~has[rows]
            once[:, g + 1 :] = True
            more = np.abs(share[rows] - share[rows, g][:, None]) - np.abs(absent - absent[g])
            total[k] += (more * once).sum(axis=0)
    k, other = np.nonzero(total)
    return pa.table({"a": np.minimum(chosen[k], other), "b": np.maximum(chosen[k], other), "more": total[k, other]})


def _pairs(held: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for each two sources of a language, in both orders."""
    several = F.col("terms") > 0
    parts = sources.where(several).groupBy("lang").agg(F.first("terms").alias("terms"), F.count(F.lit(1)).alias("n"))
    parts = parts.select(
        "lang", F.expr(f"terms div {PART_TERMS} + 1").alias("of"), F.explode(F.expr(f"sequence(0L, (n - 1) div {PART_SOURCES})")).alias("block")
    )
    terms = held.join(parts, "lang").select("lang", F.pmod(F.xxhash64("term"), "of").alias("part"), "block", "number", "term", "p")
    with_parts = parts.select("lang", F.explode(F.expr("sequence(0L, of - 1)")).alias("part"), "block")
    beside = sources.join(with_parts, "lang").select(
        "lang", "part", "block", "number", "absent", (F.expr(f"number div {PART_SOURCES}") == F.col("block")).alias("chosen")
    )
    beside = beside.toDF(*beside.columns)  # columns of their own, as both tables stem from ``sources``
    key = ["lang", "part", "block"]

    def correct(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows:
            return pa.table({"lang": pa.array([], pa.string()), **{c: pa.array([], pa.int64()) for c in ("a", "b", "more")}})
        found = _corrections(left, right)
        return found.add_column(0, "lang", pa.array([key[0].as_py()] * found.num_rows, pa.string()))

    more = terms.groupBy(*key).cogroup(beside.groupBy(*key)).applyInArrow(correct, "lang string, a long, b long, more long")
    more = more.groupBy("lang", "a", "b").agg(F.sum("more").alias("more"))
    left = sources.select("lang", F.col("number").alias("a"), F.col("source").alias("source"), "absent", "terms")
    right = sources.select("lang", F.col("number").alias("b"), F.col("source").alias("item"), F.col("absent").alias("other"))
    both = left.join(right, "lang").where("a < b").join(more, ["lang", "a", "b"], "left")
    value = F.coalesce(F.col("terms") * F.abs(F.col("absent") - F.col("other")) + F.coalesce("more", F.lit(0)), F.lit(0))
    return both.select("lang", value.alias("value"), F.explode(F.array(
        F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))
    )).alias("x")).select("lang", "x.source", "x.item", "value")


def source_divergence(
    docs: DataFrame,
    least_docs: int = LEAST_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """How much each source differs from the others of its language: ``lang, source, part, item, value, rank``.

    Only terms in at least ``least_docs`` documents of the language count. A
    term's share in a source is ``1 + floor(10**9 * (count + 5) / (N + 5 * V))``
    with ``N`` the occurrences of all ``V`` terms there. Rows of part ``pair``
    give the sum of the differences in share to each other source. Those of
    part ``term`` give the ``top_terms`` terms whose share exceeds that in the
    whole language the most. Ranks start at 1, ties are in order of the item.

    Null texts, languages and sources count as empty ones; a source without
    terms is compared all the same; repeated rows count each time. An empty
    table gives no rows; other columns are ignored.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))])
    frequencies = term_frequencies(docs, least_docs)
    counts = frequencies.select("lang", "term", F.expr("aggregate(held.n, 0L, (a, n) -> a + n)").alias("all"), F.explode("held").alias("x"))
    counts = counts.select("lang", "term", "all", "x.*")
    of_source = counts.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    of_lang = frequencies.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum(F.expr("aggregate(held.n, 0L, (a, n) -> a + n)")).alias("lang_size"))
    smoothed = F.coalesce("size", F.lit(0)) + SMOOTHING * F.col("terms")
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = docs.select("lang", "source").distinct().join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left").select(
        "lang", "source", number.cast("long").alias("number"), F.coalesce("terms", F.lit(0)).alias("terms"),
        smoothed.alias("of"), (F.col("lang_size") + SMOOTHING * F.col("terms")).alias("lang_of"),
    )
    sources = saved(sources.withColumn("absent", _share(F.lit(0), F.col("of"))), "sources")
    held = counts.join(sources, ["lang", "source"]).select(
        "lang", "source", "number", "term", _share(F.col("n"), F.col("of")).alias("p"), _share(F.col("all"), F.col("lang_of")).alias("q")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _pairs(held, sources).withColumn("rank", F.row_number().over(order))
    terms = held.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    both = pairs.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term")))
    return both.select("lang", "source", "part", "item", "value", "rank")
