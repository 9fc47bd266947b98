"""Substring deduplication over words with a compressed FM-index for each shard.

The index of a shard is the Burrows-Wheeler transform of its segments in a
wavelet matrix: one bit vector for each bit of a word's number, packed 64 to a
word with a count for each. Backward search extends a match by the word before
it and counts its occurrences with two ranks a level. All windows of the shard
are streamed through the index side by side; one leaves as soon as its match
occurs only once, and those that reach the threshold are repeats.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.repeats import remove_repeats
from cardwatch.llm.tokens import Tokens, word_tokens

WINDOW_WORDS = 35
ANCHOR_WORDS = 6


def suffix_ranks(symbols: np.ndarray, depth: int) -> np.ndarray:
    """The order of all suffixes by their first ``depth`` symbols, by doubling the length compared."""
    _, rank = np.unique(symbols, return_inverse=True)
    rank, length = rank + 1, 1
    while length < depth:
        behind = np.zeros_like(rank)
        behind[:-length] = rank[length:]
        key = rank.astype(np.uint64) << np.uint64(32) | behind.astype(np.uint64)
        order = np.argsort(key)
        ranked = key[order]
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.concatenate([[1], ranked[1:] != ranked[:-1]]))
        length *= 2
        if rank.max() == len(rank):
            break
    return rank


class FmIndex:
    """Counts occurrences of patterns of at most ``depth`` symbols; symbols are numbers from 0."""

    def __init__(self, symbols: np.ndarray, depth: int):
        n = len(symbols)
        order = np.argsort(suffix_ranks(symbols, depth), kind="stable")
        column = symbols[order - 1]
        self.levels = max(1, int(symbols.max()).bit_length())
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=1 << self.levels))])
        self.bits, self.counts, self.zeros = [], [], []
        for level in range(self.levels - 1, -1, -1):
            bit = (column >> level & 1).astype(bool)
            packed = np.zeros((n >> 6) + 1, np.uint64)
            packed.view(np.uint8)[: -(-n // 8)] = np.packbits(bit, bitorder="little")
            self.bits.append(packed)
            self.counts.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)]))
            self.zeros.append(n - int(bit.sum()))
            column = np.concatenate([column[~bit], column[bit]])
        everything = np.arange(1 << self.levels)
        self.base = self.first[:-1] - self._descend(everything, np.zeros(len(everything), np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow positions through the wavelet matrix along each symbol's bits."""
        for k, (bits, counts, zeros) in enumerate(zip(self.bits, self.counts, self.zeros, strict=True)):
            word = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = counts[word] + np.bitwise_count(bits[word] & below)
            at = np.where(symbol >> (self.levels - 1 - k) & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix intervals of patterns with one more symbol in front."""
        both = self._descend(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
        base = self.base[symbol]
        return base + both[: len(low)], base + both[len(low) :]


def repeated_windows(tokens: Tokens, length: int) -> np.ndarray:
    """Whether the window at each token occurs at least twice in the shard."""
    out = np.zeros(len(tokens.values), bool)
    if not len(out):
        return out
    _, numbers = np.unique(tokens.values, return_inverse=True)
    ends = tokens.bounds[1:]
    symbols = np.insert(numbers + 1, ends, 0)  # a zero behind each segment keeps matches inside it
    segment = np.repeat(np.arange(len(ends)), np.diff(tokens.bounds))
    shifted = np.arange(len(numbers)) + segment
    start = np.flatnonzero(np.arange(len(numbers)) + length <= ends[segment])
    index = FmIndex(symbols, length)
    at = shifted[start] + length - 1
    low, high = index.first[symbols[at]], index.first[symbols[at] + 1]
    for _ in range(length - 1):
        several = high - low > 1
        start, at, low, high = start[several], at[several] - 1, low[several], high[several]
        if not len(start):
            return out
        low, high = index.extend(symbols[at], low, high)
    out[start[high - low > 1]] = True
    return out


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False
) -> DataFrame:
    """One row per document: ``n_words``, ``n_removed``, ``kept_sha256`` of the kept words joined by one space, ``n_spans``.

    A word goes if a window of ``window`` words over it also starts anywhere
    else in the corpus, the same document included; every copy goes.
    ``with_text`` adds the kept text. A null text has no words. Ids may
    repeat or be missing: each row is a document. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    gram = min(ANCHOR_WORDS, window)
    cut = remove_repeats(rows, word_tokens, window, gram, repeated_windows, b" ", "repeated_passages", with_text)
    return cut.select(
        F.col("id").alias(id_col), F.col("n").alias("n_words"), "n_removed", "kept_sha256", "n_spans",
        *([F.decode("kept", "UTF-8").alias("kept_text")] if with_text else []),
    )
