"""Byte-level BPE encoding and decoding with a segment tree over pair ranks.

A piece of text starts as single bytes. The tree's leaf at a byte position
holds the rank of the pair that begins there, and every inner node the least
rank below it, the leftmost at a tie. A merge reads the root and updates the
leaves of the merged token and its live neighbours, each in logarithmic time.
Pieces of similar length share arrays, so one vector step advances all of them.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.common import text_slices

# Contractions, words, numbers and symbol runs with the space before them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Encoded pieces that a worker remembers; beyond that it starts anew.
REMEMBERED_PIECES = 1_000_000

NO_PAIR = np.int64(2**62)


OTHER, LETTER, NUMBER, SPACE = range(4)

# What ``SPLIT_PATTERN`` cuts off together with an apostrophe that begins a piece.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Whether each character is a letter, a number, white space or another one."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kinds = np.full(0x110000, OTHER, np.uint8)
    for kind, members in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        kinds[np.frombuffer("".join(regex.findall(members, every)).encode("utf-32-le"), np.uint32)] = kind
    return kinds


def _cut(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The matches of ``SPLIT_PATTERN`` in all texts as bytes, and how many there are before each text and in all.

    Pieces are runs of one kind of character, but for the contractions and for
    the last white space before another character: it is a piece of its own, or
    part of the next one if it is a space.
    """
    text = "".join(texts)
    raw = text.encode()
    ascii_only = len(raw) == len(text)
    char = np.frombuffer(raw, np.uint8) if ascii_only else np.frombuffer(text.encode("utf-32-le"), np.uint32)
    begins = np.cumsum([0, *map(len, texts)])
    new_text = np.zeros(len(char) + 1, bool)
    new_text[begins] = True
    kind = _kinds()[char]
    start = new_text.copy()
    start[1:-1] |= kind[1:] != kind[:-1]
    last = np.flatnonzero((kind == SPACE) & start[1:] & ~new_text[1:])
    start[last] = True
    start[last[char[last] == ord(" ")] + 1] = False
    apostrophe = np.flatnonzero((char == ord("'")) & start[:-1])
    for letters in CONTRACTIONS:
        at = apostrophe[apostrophe + len(letters) < len(char)]
        for n, letter in enumerate(letters, 1):
            at = at[(char[at + n] == ord(letter)) & ~new_text[at + n]]
        start[at + 1] = False
        start[at + 1 + len(letters)] = True
    bounds = np.flatnonzero(start)
    before = np.searchsorted(bounds, begins)
    if not ascii_only:
        width = 1 + (char > 0x7F).astype(np.int64) + (char > 0x7FF) + (char > 0xFFFF)
        bounds = np.concatenate([[0], np.cumsum(width)])[bounds]
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(raw)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers), before


def cutter(pattern: str) -> Callable[[list[str]], tuple[pa.Array, np.ndarray]]:
    """Cuts texts into the matches of ``pattern``; see ``_cut``, which does it for the default one by whole arrays."""
    if pattern == SPLIT_PATTERN:
        return _cut
    find = regex.compile(pattern).findall

    def cut(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        pieces = [[p.encode() for p in find(text)] for text in texts]
        return pa.array(list(chain.from_iterable(pieces)), pa.binary()), np.cumsum([0, *map(len, pieces)])

    return cut


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """Cuts one text into the matches of ``pattern``."""
    cut = cutter(pattern)
    return lambda text: [piece.decode() for piece in cut([text])[0].to_pylist()]


class RankTable:
    """Ranks of a tokenizer: the bytes of each token, and the rank that each mergeable pair gets."""

    def __init__(self, ranks_file: bytes):
        lines = (line.split() for line in ranks_file.splitlines() if line)
        self.rank_of = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.token_of = {rank: token for token, rank in self.rank_of.items()}
        self.byte_rank = np.array([self.rank_of[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in self.rank_of.items():
            for cut in range(1, len(token)):
                left, right = self.rank_of.get(token[:cut]), self.rank_of.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        self.byte_pair_rank = self.merged(np.repeat(self.byte_rank, 256), np.tile(self.byte_rank, 256))

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each merged pair, or ``NO_PAIR``."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NO_PAIR)

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """The token ids of each piece as little-endian 32-bit integers."""
        out, by_width = {}, {}
        for piece in pieces:
            if (rank := self.rank_of.get(piece)) is not None:
                out[piece] = rank.to_bytes(4, "little")
            elif piece:
                by_width.setdefault(max(2, 1 << (len(piece) - 1).bit_length()), []).append(piece)
        for width, same in by_width.items():
            rows = max(1, (1 << 20) // width)
            for first in range(0, len(same), rows):
                part = same[first : first + rows]
                out.update(zip(part, self._merge(part, width), strict=True))
        return [out[piece] for piece in pieces]

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Token ids of pieces of at most ``width`` bytes, a power of two; arrays hold piece after piece."""
        n = len(pieces)
        text = np.frombuffer(b"".join([p.ljust(width, b"\0") for p in pieces]), np.uint8).reshape(n, width)
        length = np.fromiter(map(len, pieces), np.int64, n)
        here = np.arange(width)
        inside = here < length[:, None]
        token = np.where(inside, self.byte_rank[text], -1).ravel()
        after = np.arange(1, n * width + 1)  # the next live position, and the last one
        before = after - 2
        tree = np.full((n, 2 * width), NO_PAIR)
        rank = self.byte_pair_rank[text[:, :-1].astype(np.int64) << 8 | text[:, 1:]]
        tree[:, width:-1] = np.where(inside[:, 1:] & (rank < NO_PAIR), rank * width + here[:-1], NO_PAIR)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        tree, rows, bits = tree.ravel(), np.arange(n), width.bit_length() - 1
        while True:
            least = tree[2 * width * rows + 1]
            rows, least = rows[least < NO_PAIR], least[least < NO_PAIR]
            if not len(rows):
                break
            start = rows * width
            rank, at = least >> bits, start + (least & (width - 1))
            gone, left = after[at], before[at]
            right = after[gone]
            token[at], token[gone], after[at] = rank, -1, right
            has_right, has_left = np.flatnonzero(right < start + length[rows]), np.flatnonzero(left >= start)
            to_right, left = right[has_right], left[has_left]
            before[to_right] = at[has_right]
            value = np.full(2 * len(rows) + len(left), NO_PAIR)
            value[has_right] = self._leaf(rank[has_right], token[to_right], at[has_right], width)
            value[2 * len(rows) :] = self._leaf(token[left], rank[has_left], left, width)
            # A piece's tree begins at twice the place of its bytes; leaves follow its inner nodes.
            root = 2 * np.concatenate([start, start, start[has_left]])
            node = np.concatenate([at, gone, left]) - root // 2 + width
            tree[root + node] = value
            for _ in range(bits):
                node >>= 1
                below = root + 2 * node
                tree[root + node] = np.minimum(tree[below], tree[below + 1])
        live = token >= 0
        ids = token[live].astype("<u4").tobytes()
        ends = np.cumsum(live.reshape(n, width).sum(axis=1)) * 4
        return [ids[a:b] for a, b in zip(np.concatenate([[0], ends[:-1]]).tolist(), ends.tolist(), strict=True)]

    def _leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """The tree's entry for a pair: its rank, then its place in the piece."""
        rank = self.merged(left, right)
        return np.where(rank < NO_PAIR, rank * width + (at & (width - 1)), NO_PAIR)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class Encoder:
    """Encodes texts, remembering the pieces it has met."""

    def __init__(self, ranks_file: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = RankTable(ranks_file)
        self.cut = cutter(pattern)
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as little-endian 32-bit integers.

        Arrow numbers the distinct pieces, so that only those are looked up.
        """
        pieces, before = self.cut(texts)
        numbered = pieces.dictionary_encode()
        distinct = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED_PIECES:
            self.known = {}
        ids = list(map(self.known.get, distinct))
        new = [n for n, known in enumerate(ids) if known is None]
        for n, encoded in zip(new, self.ranks.encode_pieces([distinct[n] for n in new]), strict=True):
            ids[n] = self.known[distinct[n]] = encoded
        tokens = np.frombuffer(b"".join(ids), "<u4")
        length = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        first = np.cumsum(length) - length
        piece = numbered.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(length[piece])])
        out = tokens[np.repeat(first[piece] - ends[:-1], length[piece]) + np.arange(ends[-1])].tobytes()
        return [out[a:b] for a, b in pairwise((4 * ends[before]).tolist())]


@lru_cache(maxsize=2)
def _encoder(ranks_file: bytes, pattern: str) -> Encoder:
    return Encoder(ranks_file, pattern)


def encode_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    ranks_name: str = RANKS_FILE,
    pattern: str = SPLIT_PATTERN,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
    with_digests: bool = True,
    as_bytes: bool = False,
) -> DataFrame:
    """One row per document: ``n_tokens`` and the SHA-256 of the ids and of the bytes decoded from them.

    ``with_ids`` adds ``token_ids``; the digests can be left out. With
    ``as_bytes``, the ids are little-endian bytes, two for each id if all of the
    vocabulary fits, else four. The rank file is read once, by the caller,
    from ``tokenizer_dir`` (default: the environment's ``TOKENIZER_DIR``) and
    sent to the workers; its size is fixed. A null text counts as empty, with
    no tokens; repeated rows each get a result; other columns are ignored.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], ranks_name), "rb") as f:
        shipped = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shipped.value, pattern)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids = encoder.encode(part.column("text").to_pylist())
                columns = {
                    id_col: part.column("id"),
                    "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                }
                if with_digests:
                    columns["ids_sha256"] = [hashlib.sha256(x).hexdigest() for x in ids]
                    columns["decoded_sha256"] = [hashlib.sha256(encoder.ranks.decode(x)).hexdigest() for x in ids]
                if as_bytes:
                    narrow = max(encoder.ranks.token_of) < 1 << 16
                    columns["token_ids"] = [np.frombuffer(x, "<u2")[::2].tobytes() for x in ids] if narrow else ids
                elif with_ids:
                    columns["token_ids"] = pa.array([np.frombuffer(x, "<u4").astype(np.int32) for x in ids], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, n_tokens long" + ", ids_sha256 string, decoded_sha256 string" * with_digests
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(run, schema + (", token_ids binary" if as_bytes else ", token_ids array<int>" * with_ids))
