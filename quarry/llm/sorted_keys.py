"""Sorted integer keys: distinct ones, lookups, and bytes that shuffle small."""

from __future__ import annotations

import numpy as np


def distinct(keys: np.ndarray) -> np.ndarray:
    """The distinct keys in order; sorting is much faster here than the hash table of ``np.unique``."""
    keys = np.sort(keys)
    return keys[np.diff(keys, prepend=~keys[:1]) != 0]


def among(keys: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the ascending ``keys`` are among the ascending ``others``."""
    if not len(others):
        return np.zeros(len(keys), bool)
    return others[np.minimum(np.searchsorted(others, keys), len(others) - 1)] == keys


def packed(keys: np.ndarray) -> bytes:
    """Ascending 64-bit keys as the gaps between them, all lowest bytes first, then all second ones, and so on.

    The highest bytes of gaps are mostly zero and stand together, so that the compression of shuffles removes them.
    """
    return np.diff(keys.astype("<u8"), prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    gaps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()
    return np.cumsum(gaps, dtype=np.uint64)
