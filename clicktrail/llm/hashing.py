"""Hashed words and word windows, computed with NumPy inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, alike in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(31))


def window_hashes(hashed: np.ndarray, length: int) -> np.ndarray:
    """The hash of every window of ``length`` hashed words; window i starts at word i."""
    n = len(hashed) - length + 1
    if n < 1:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * _ODD + hashed[i : i + n]
    return mix(total)
