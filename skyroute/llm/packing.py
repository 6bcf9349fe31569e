"""Arrays of integers as compact binary values of a column."""

from __future__ import annotations

import numpy as np
import zstandard


def packed(values: np.ndarray) -> bytes:
    """Integers as bytes, those of the same weight together, compressed."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def packed_rising(values: np.ndarray) -> bytes:
    """The same for 64-bit unsigned integers that never fall, by their differences."""
    return packed(np.diff(values, prepend=np.uint64(0)))


def unpacked_rising(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)
