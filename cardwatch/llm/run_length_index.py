"""Suffix-array deduplication over bytes with a run-length compressed index.

The Burrows-Wheeler transform of repetitive text consists of few long runs of
equal bytes. Only at the ends of runs, a suffix's longest match with its
neighbour in suffix order has to be measured; elsewhere it is one shorter than
that of the suffix one byte earlier. So the sampled run ends give the matching
statistics of all positions in one pass over the text.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.repeats import remove_repeats
from cardwatch.llm.tokens import Tokens, byte_tokens

WINDOW_BYTES = 400
ANCHOR_BYTES = 32


class RunLengthIndex:
    """Suffix order of the segments of a text, as samples at the ends of its transform's runs."""

    def __init__(self, text: np.ndarray, bounds: np.ndarray):
        n = len(text)
        self.left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(n)  # bytes up to the segment's end
        self.steps: list[tuple[int, np.ndarray]] = []  # equal entries: equal stretches of so many bytes
        packed = text.astype(np.uint64) + np.uint64(1)  # nine bits a byte; zero lies behind an end
        self.steps.append((1, packed))
        for size in (1, 2):
            packed = packed << np.uint64(9 * size) | self._behind(packed, size)
            self.steps.append((2 * size, packed))
        key = packed << np.uint64(27) | self._behind(packed, 4) >> np.uint64(9)
        # Doubling from seven bytes on; a rank is the first place in the order that its equals share.
        order, rank, size = np.arange(n), np.ones(n, np.uint32), 7
        longest = int(np.diff(bounds).max(initial=0))
        tied = np.arange(n)  # places in the order whose suffixes are not told apart yet
        while True:
            at = order[tied]
            if size > 7:
                behind = np.where(self.left[at] > size // 2, rank[np.minimum(at + size // 2, n - 1)], 0)
                key = rank[at].astype(np.uint64) << np.uint64(32) | behind.astype(np.uint64)
            by_key = np.argsort(key)
            key, at = key[by_key], at[by_key]
            order[tied] = at
            new = np.concatenate([[True], key[1:] != key[:-1]])
            rank = rank.copy()
            rank[at] = np.maximum.accumulate(np.where(new, tied, 0)) + 1
            self.steps.append((size, rank))
            tied = tied[~(new & np.concatenate([new[1:], [True]]))]
            if size >= longest or not len(tied):
                break
            size *= 2
        before = text[order - 1].astype(np.int16)
        starts = np.zeros(n, bool)
        starts[bounds[:-1][np.diff(bounds) > 0]] = True
        run_end = (before[1:] != before[:-1]) | starts[order[1:]] | starts[order[:-1]]
        self.upper, self.lower = order[:-1][run_end], order[1:][run_end]
        self.runs = int(run_end.sum()) + 1

    def _behind(self, x: np.ndarray, size: int) -> np.ndarray:
        """The entry ``size`` places on, zero past the segment's end."""
        out = np.zeros_like(x)
        out[:-size] = x[size:]
        out[self.left <= size] = 0
        return out

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` share."""
        a, b = a.astype(np.int64), b.astype(np.int64)
        most = np.minimum(self.left[a], self.left[b])
        shared = np.zeros(len(a), np.int64)
        for size, step in reversed(self.steps):
            x, y = a + shared, b + shared
            fits = shared + size <= most
            x[~fits], y[~fits] = 0, 0
            shared += size * (fits & (step[x] == step[y]))
        return shared

    def matching_statistics(self) -> np.ndarray:
        """For each position, the longest stretch from there that also starts elsewhere."""
        reach = np.zeros(len(self.left), np.int64)
        shared = self.common(self.upper, self.lower)
        np.maximum.at(reach, self.upper, self.upper + shared)
        np.maximum.at(reach, self.lower, self.lower + shared)
        return np.maximum.accumulate(reach) - np.arange(len(reach))


def repeated_windows(tokens: Tokens, length: int) -> np.ndarray:
    """Whether the window at each byte occurs at least twice in the shard."""
    if len(tokens.values) < 2:
        return np.zeros(len(tokens.values), bool)
    text = (tokens.values - np.uint64(1)).astype(np.uint8)
    return RunLengthIndex(text, tokens.bounds).matching_statistics() >= length


def remove_repeated_bytes(
    docs: DataFrame, window: int = WINDOW_BYTES, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False
) -> DataFrame:
    """One row per document: ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256``.

    A byte goes if a string of ``window`` bytes over it also starts anywhere
    else in the corpus, the same document included; every copy goes.
    ``with_text`` adds the remaining bytes, which may break a character. A null
    text is empty. Ids may repeat or be missing: each row
    is a document. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    gram = min(ANCHOR_BYTES, window)
    cut = remove_repeats(rows, byte_tokens, window, gram, repeated_windows, b"", "repeated_bytes", with_text)
    return cut.select(
        F.col("id").alias(id_col), F.col("n").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256",
        *(["kept"] if with_text else []),
    )
