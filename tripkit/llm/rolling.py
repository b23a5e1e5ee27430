"""Hashes of all windows of a sequence, and the smallest hash in every stretch."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, at least `n` of each."""
    if len(_powers[0]) < n:
        for i, factor in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(max(n, 1 << 16), factor, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running sums from which `span_hashes` takes the hash of any stretch of `values`."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_to(len(values))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches [start, end); equal content hashes alike wherever it stands."""
    hashes = (sums[ends] - sums[starts]) * _powers_to(len(sums))[1][starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def window_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """The hash of every window of `width` values, in order; empty when there is none."""
    starts = np.arange(max(0, len(sums) - width))
    return span_hashes(sums, starts, starts + width)


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value in every window of `width` values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    parts = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(parts, axis=1).ravel()
    behind = np.minimum.accumulate(parts[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])
