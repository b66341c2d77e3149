"""Hashes of words and of runs of words or bytes, computed for a whole text at once.

A run is hashed as a polynomial over 64-bit integers: with running sums of
``value[i] * BASE**i``, any run's hash is one difference and one product.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C17  # odd, so it has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20240607).integers(0, 1 << 64, 256, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), (32, 9, 10, 11, 12, 13))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each number over all of them."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _power(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < length:
        size = max(length, 2 * len(_powers[0]))
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:length], _powers[1][:length]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:end]`` for each start and end; ``values`` are 64-bit."""
    up, down = _power(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` values."""
    starts = np.arange(max(0, len(values) - width + 1))
    return run_hashes(values, starts, starts + width)


def byte_values(text: bytes) -> np.ndarray:
    return _BYTES[np.frombuffer(text, np.uint8)]


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a UTF-8 text start and end; words are runs of anything but ASCII white space."""
    edges = np.flatnonzero(np.diff(_SPACE[np.frombuffer(text, np.uint8)], prepend=True, append=True))
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    starts, ends = word_bounds(text)
    return run_hashes(byte_values(text), starts, ends)
