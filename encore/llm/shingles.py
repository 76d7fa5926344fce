"""Hashes of words and of word shingles for whole batches of texts, without a loop over words."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finishing steps of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Hashes texts; made once in each task, it keeps the powers that texts of any length share."""

    def __init__(self, size: int = 5):
        self.size = size
        self.power = self.inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if n > len(self.power):
            for name, base in (("power", _BASE), ("inverse", _INVERSE)):
                steps = np.full(max(1 << 16, 1 << n.bit_length()), base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))

    def words(self, text: bytes) -> np.ndarray:
        """One number for each word of a text, A-Z taken as a-z."""
        data = _LOWER[np.frombuffer(text, np.uint8)]
        self._grow(len(data))
        inside = np.concatenate([[False], ~_BLANK[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * self.power[:len(data)])])
        return mix((sums[ends] - sums[starts]) * self.inverse[:len(data) + 1][starts])

    def shingles(self, text: bytes) -> np.ndarray:
        """Sorted distinct hashes of the shingles; all words as one if there are fewer; empty without words."""
        words = self.words(text)
        if not len(words):
            return words
        n = min(self.size, len(words))
        total = np.full(len(words) - n + 1, n, np.uint64)
        for i in range(n):
            total = total * np.uint64(_BASE) + words[i:len(words) - n + 1 + i]
        return np.unique(mix(total))
