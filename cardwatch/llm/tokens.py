"""Tokens of many texts at once: where they lie in the bytes, and hashes of them and of their runs."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


class _Powers:
    """Powers of a number modulo 2**64, kept between calls."""

    def __init__(self, base: np.uint64):
        self.base, self.values = base, np.ones(1, np.uint64)

    def __call__(self, n: int) -> np.ndarray:
        if n > len(self.values):
            self.values = np.full(2 * n, self.base, np.uint64)
            self.values[0] = 1
            np.multiply.accumulate(self.values, out=self.values)
        return self.values[:n]


_up, _down = _Powers(BASE), _Powers(INVERSE)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def running_hash(values: np.ndarray) -> np.ndarray:
    """Prefix sums of ``values[i] * BASE**i``; the difference of two of them, shifted down, hashes what lies between."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _up(len(values)), out=sums[1:])
    return sums


class Tokens(NamedTuple):
    """Tokens of several documents: a value for each, where it lies in the bytes, and each document's first one."""

    values: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def byte_tokens(raw: np.ndarray, offsets: np.ndarray) -> Tokens:
    starts = np.arange(len(raw))
    return Tokens(raw.astype(np.uint64) + np.uint64(1), starts, starts + 1, offsets)


def runs(inside: np.ndarray, raw: np.ndarray, offsets: np.ndarray) -> Tokens:
    """Runs of bytes that are ``inside`` words, none across two texts; a word's value is a hash of its bytes."""
    first = np.zeros(len(raw) + 1, bool)
    first[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) & ~first[:-1]
    after = np.concatenate([inside[1:], [False]]) & ~first[1:]
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    sums = running_hash(raw.astype(np.uint64) + np.uint64(1))
    values = mixed((sums[ends] - sums[starts]) * _down(len(raw) + 1)[starts])
    return Tokens(values, starts, ends, np.searchsorted(starts, offsets))


def word_tokens(raw: np.ndarray, offsets: np.ndarray) -> Tokens:
    """Words between white space."""
    return runs(~((raw == 32) | ((raw >= 9) & (raw <= 13))), raw, offsets)


def gram_hashes(values: np.ndarray, gram: int) -> np.ndarray:
    """A hash of each ``gram`` consecutive token values."""
    sums = running_hash(values)
    n = max(0, len(values) - gram + 1)
    return mixed((sums[gram:] - sums[:n]) * _down(len(values))[:n])
