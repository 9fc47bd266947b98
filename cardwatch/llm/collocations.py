"""Phrase collocations of each language, by branch-and-bound growth.

A phrase scores by how much more often its parts meet than their counts
suggest, at the weakest cut. Phrases grow a word at a time from frequent ones,
and the count of a prefix bounds the score of all that starts with it: with n
words in the language, nothing beginning with w scores above 1000 * n / f(w).
Once enough shorter phrases have a settled score, the last of the wanted ones
is a threshold, and only prefixes whose bound reaches it are grown further.
Each growth step is one pass over the corpus for all open prefixes together.

Workers skip word runs with an infrequent part by looking up hashes in a bit
table of fixed size. A false hit costs a row in the shuffle; counts are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardwatch.llm.common import saved, text_buffers, text_slices
from cardwatch.llm.tokens import Tokens, gram_hashes, mixed, runs

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
ABSORB_PERCENT = 100
NO_LANGUAGE = "und"

# Text counted at once in a worker; its repeated phrases are one row each.
SLICE_BYTES = 1 << 22

# The bit table has 2**TABLE_BITS bits, 8 MB, whatever the size of the corpus.
TABLE_BITS = 26

SPACE, BREAK = 32, 10
# A-Z become small letters, a tab a space, and . , ; : ! ? and line ends break pieces.
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)


class _Slice:
    """The words of some texts, with the piece that each lies in and a number for each text's language."""

    def __init__(self, part: pa.RecordBatch):
        raw, offsets = text_buffers(part.column("text"))
        self.memory = raw.tobytes().translate(FOLDED)
        raw = np.frombuffer(self.memory, np.uint8)
        self.words: Tokens = runs((raw != SPACE) & (raw != BREAK), raw, offsets)
        self.text = np.repeat(np.arange(part.num_rows), np.diff(self.words.bounds))
        self.piece = np.searchsorted(np.flatnonzero(raw == BREAK), self.words.starts) + self.text
        langs = part.column("lang").dictionary_encode()
        salts = np.array([xxhash.xxh3_64_intdigest(x) for x in langs.dictionary.to_pylist()], np.uint64)
        self.salt = salts[langs.indices.to_numpy()][self.text] if len(self.text) else np.zeros(0, np.uint64)

    def hashes(self, length: int) -> np.ndarray:
        grams = gram_hashes(self.words.values, length)
        return mixed(grams ^ self.salt[: len(grams)])

    def phrase(self, first: int, last: int) -> bytes:
        return b" ".join(self.memory[self.words.starts[first] : self.words.ends[last]].split())


def _places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = hashes >> np.uint64(64 - TABLE_BITS)
    return (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)


def _bit_table(phrases: DataFrame, length: int) -> np.ndarray:
    """The hashes of all ``phrases`` (``lang``, ``text``) of one length; at most ``2**TABLE_BITS`` bits reach the caller."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = _Slice(part)
                word, bit = _places(words.hashes(length)[words.words.bounds[:-1]])
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array((np.uint64(1) << bit).view(np.int64))], names=["word", "bits"])

    found = phrases.mapInArrow(places, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint64)


def _listed(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    word, bit = _places(hashes)
    return (table[word] >> bit & np.uint64(1)).astype(bool)


def count_phrases(docs: DataFrame, length: int, frequent: DataFrame | None = None, grown: DataFrame | None = None) -> DataFrame:
    """``lang, text, a``: how often each phrase of ``length`` words occurs in ``docs`` (``lang``, ``text``).

    Given ``frequent`` phrases one word shorter and the ``grown`` ones among
    them, counts only phrases that start with a grown one and end with a
    frequent one, and a few more.
    """
    tables = None
    if frequent is not None:
        tables = docs.sparkSession.sparkContext.broadcast(
            (_bit_table(frequent, length - 1), None if grown is None else _bit_table(grown, length - 1))
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                words = _Slice(part)
                n = len(words.piece) - length + 1
                if n <= 0:
                    continue
                chosen = words.piece[:n] == words.piece[length - 1 :]
                if tables is not None:
                    ends, starts = tables.value
                    shorter = words.hashes(length - 1)
                    known = _listed(ends, shorter)
                    chosen &= known[1 : n + 1] & (known[:n] if starts is None else _listed(starts, shorter[:n]))
                at = np.flatnonzero(chosen)
                _, first, count = np.unique(words.hashes(length)[at], return_index=True, return_counts=True)
                at = at[first]
                phrases = list(map(words.phrase, at.tolist(), (at + length - 1).tolist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang").take(pa.array(words.text[at])), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(count)],
                    names=["lang", "text", "a"],
                )

    return docs.mapInArrow(run, "lang string, text string, a long").groupBy("lang", "text").agg(F.sum("a").alias("a"))


def _words_of(first: int | Column, count: int | Column) -> Column:
    """Some of a phrase's words, joined."""
    return F.array_join(F.slice(F.split("text", " "), first, count), " ")


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(20,0)")


def scored(phrases: DataFrame, counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """``lang, text, a, l, r, n, score`` at each phrase's weakest cut; ``counts`` has all parts, ``sizes`` each ``n``."""
    words = F.size(F.split("text", " "))
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), words - 1)))
    cuts = cuts.select("*", _words_of(1, F.col("cut")).alias("left"), _words_of(F.col("cut") + 1, words - F.col("cut")).alias("right"))
    parts = (
        cuts.join(counts.select("lang", F.col("text").alias("left"), F.col("a").alias("l")), ["lang", "left"])
        .join(counts.select("lang", F.col("text").alias("right"), F.col("a").alias("r")), ["lang", "right"])
        .join(sizes, "lang")
    )
    product = (F.lit(1000).cast("decimal(4,0)") * _exact("a") * _exact("n")).cast("decimal(38,0)").alias("x")
    pair = (_exact("l") * _exact("r")).cast("decimal(38,0)").alias("y")
    score = parts.select("lang", "text", "a", "l", "r", "n", "cut", product, pair).withColumn("score", F.expr("x div y"))
    weakest = score.groupBy("lang", "text").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("x"))
    return weakest.select("lang", "text", "x.a", "x.l", "x.r", "x.n", "x.score")


def _not_absorbed(phrases: DataFrame, counts: DataFrame, percent: int) -> DataFrame:
    """``phrases`` without those that a longer one contains ``percent`` of the time.

    A longer phrase is never more frequent than what lies between the two, so those with one more word decide.
    """
    words = F.size(F.split("text", " "))
    shorter = F.explode(F.array(_words_of(1, words - 1), _words_of(2, words - 1)))
    longer = counts.where(words > 2).select("lang", "a", shorter.alias("text")).groupBy("lang", "text").agg(F.max("a").alias("most"))
    absorbed = F.coalesce(F.col("most") * 100 >= F.col("a") * percent, F.lit(False))
    return phrases.join(longer, ["lang", "text"], "left").where(~absorbed).drop("most")


def _best(phrases: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "text")
    return phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _starting_with(phrases: DataFrame, words: DataFrame, place: int = 1) -> DataFrame:
    """The phrases whose word at ``place`` is among ``words``."""
    listed = words.select("lang", F.col("text").alias("word"))
    return phrases.withColumn("word", F.split("text", " ")[place - 1]).join(listed, ["lang", "word"], "left_semi").select("lang", "text", "a")


def collocations(
    docs: DataFrame,
    longest: int = LONGEST,
    least_count: int = LEAST_COUNT,
    top: int = TOP,
    absorb_percent: int = ABSORB_PERCENT,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """Each language's ``top`` phrases: ``lang, rank, phrase, a, l, r, n, score``.

    Words stand between spaces and tabs, A-Z in small letters; a phrase doesn't
    cross ``. , ; : ! ?`` or a line end. It has 2 to ``longest`` words and
    occurs ``a >= least_count`` times. ``score`` is the least
    ``floor(1000 * a * n / (l * r))`` over its cuts in two, ``l`` and ``r`` the
    counts of the parts and ``n`` the words of the language. Phrases found
    inside a longer one in ``absorb_percent`` of cases or more are left out.

    A null text is empty, a null language is ``und``; repeated rows count each
    time; an empty table gives no rows; other columns are ignored.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = saved(count_phrases(docs, 1), "words")
    sizes = saved(words.groupBy("lang").agg(F.sum("a").alias("n")), "words")
    levels = [words.where(F.col("a") >= least_count)]
    counts, open_words = levels[0], levels[0]
    for length in range(2, longest + 1):
        frequent, grown = levels[-1], None
        if length >= max(4, longest - 1):
            # Phrases up to two words shorter are settled. What starts lower than the last wanted one can still be the
            # right part of a better phrase, or absorb one that it follows by a word.
            settled = counts.where(F.size(F.split("text", " ")).between(2, length - 2))
            best = _best(_not_absorbed(scored(_starting_with(settled, open_words), counts, sizes), counts, absorb_percent), top)
            least = sizes.join(best.where(F.col("rank") == top).select("lang", "score"), "lang", "left")
            reach = F.expr("(CAST(1000 AS DECIMAL(4,0)) * CAST(n AS DECIMAL(20,0))) div CAST(a AS DECIMAL(20,0)) >= coalesce(score, 0)")
            open_words = saved(levels[0].join(least, "lang").where(reach).select("lang", "text", "a"), "phrases")
            opened = _starting_with(frequent, open_words)
            grown = opened.union(_starting_with(frequent, open_words, place=2))
            if length < longest:
                tails = opened.select("lang", _words_of(2, length - 2).alias("head"))
                parts = frequent.withColumn("head", _words_of(1, length - 2)).join(tails, ["lang", "head"], "left_semi")
                grown = grown.union(parts.select("lang", "text", "a"))
        found = count_phrases(docs, length, frequent.select("lang", "text"), None if grown is None else grown.select("lang", "text"))
        levels.append(saved(found.where(F.col("a") >= least_count), "phrases"))
        counts = counts.union(levels[-1])
    phrases = _starting_with(counts.where(F.contains("text", F.lit(" "))), open_words)
    best = _best(_not_absorbed(scored(phrases, counts, sizes), counts, absorb_percent), top)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "l", "r", "n", "score")
