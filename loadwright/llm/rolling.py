"""Hashes of many substrings of one text at a time, in numpy."""

from __future__ import annotations

import functools

import numpy as np

BASE = 0x9E3779B97F4A7C15
WORD = np.uint64


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all of them."""
    h = (h ^ (h >> WORD(31))) * WORD(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> WORD(27))) * WORD(0x94D049BB133111EB)
    return h ^ (h >> WORD(31))


@functools.lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.ones(1, WORD)
    while len(out) < size:
        out = np.concatenate([out, out * WORD(pow(base, len(out), 1 << 64))])
    return out


class Substrings:
    """Hashes any substring of ``data`` from one pass of running sums."""

    def __init__(self, data: bytes):
        size = 1 << max(16, len(data).bit_length())
        self.inverse = _powers(pow(BASE, -1, 1 << 64), size)
        self.sums = np.zeros(len(data) + 1, WORD)
        letters = mix(np.arange(1, 257).astype(WORD))[np.frombuffer(data, np.uint8)]
        np.cumsum(letters * _powers(BASE, size)[: len(data)], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])
