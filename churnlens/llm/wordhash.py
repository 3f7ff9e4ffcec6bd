"""Hashes of all runs of n words in a text, without a loop over its words.

The words are joined by single blanks and each byte stands for a random
64-bit number.  Running sums of these numbers times powers of an odd base give
the polynomial hash of any stretch of bytes from its two ends.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(20_240_229).integers(1 << 64, size=256, dtype=np.uint64) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]  # of the base, and of its inverse


def _ready(length: int) -> None:
    if len(_powers[0]) < length:
        size = 1 << (length - 1).bit_length()
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)


def run_hashes(words: list[bytes], size: int) -> np.ndarray:
    """One 64-bit hash per run of ``size`` words, in order; equal runs have equal hashes everywhere."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64)
    joined = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
    _ready(len(joined))
    total = np.zeros(len(joined) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[joined] * _powers[0][: len(joined)], out=total[1:])
    end = np.flatnonzero(joined == 32)
    start = np.concatenate([[0], end[:-1] + 1])[: len(end) - size + 1]
    found = (total[end[size - 1 :]] - total[start]) * _powers[1][start]
    return (found ^ (found >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
