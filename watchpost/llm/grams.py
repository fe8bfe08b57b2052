"""Hashes of word sequences, computed for all places of a text at once."""

from __future__ import annotations

import numpy as np
import xxhash

_BASE = 0x9E3779B97F4A7C15
_POWERS = {b: np.ones(1, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64))}


def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2^64."""
    if len(_POWERS[base]) < count:
        steps = np.full(1 << (count - 1).bit_length(), base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps)
    return _POWERS[base][:count]


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Polynomial hash of every ``size`` consecutive values, modulo 2^64.

    Prefix sums of ``value[i] * base^i`` give each window by one difference,
    which the inverse power moves back to the start.
    """
    count = len(values) - size + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * _powers(_BASE, len(values)), dtype=np.uint64)))
    return (sums[size:] - sums[:count]) * _powers(pow(_BASE, -1, 1 << 64), count)


class WordNumbers(dict):
    """Numbers words in order of appearance and keeps a 64-bit hash of each."""

    def __init__(self, first: tuple[bytes, ...] = ()):
        super().__init__()
        self._hashes = np.zeros(1 << 12, np.uint64)
        for word in first:
            self[word]

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        if number == len(self._hashes):
            self._hashes = np.concatenate((self._hashes, np.zeros_like(self._hashes)))
        self._hashes[number] = xxhash.xxh64_intdigest(word)
        return number

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))

    def hashes(self, numbers: np.ndarray) -> np.ndarray:
        return self._hashes[numbers]
