"""Sorted 64-bit values packed for a shuffle.

A row for each of billions of hashes would cost several times the hash. Tasks
instead sort their hashes, split them by range and send one binary value per
range. Bytes are stored plane by plane: the high planes of sorted values barely
change, so the shuffle's own compression removes them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def pack(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def by_range(ordered: np.ndarray, ranges: int) -> Iterator[tuple[int, slice]]:
    """Non-empty ranges of sorted hashes: the range's number and where it lies."""
    width = (1 << 64) // ranges + 1
    cuts = np.searchsorted(ordered, np.array([i * width for i in range(ranges)], np.uint64))
    cuts = np.append(cuts, len(ordered))
    for i in np.flatnonzero(np.diff(cuts)).tolist():
        yield i, slice(cuts[i], cuts[i + 1])
