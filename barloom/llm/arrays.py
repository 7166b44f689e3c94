"""Small NumPy helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def iter_batch_slices(
    sizes: Sequence[int], max_total_size: int, max_items: int = 1 << 30
) -> Iterator[slice]:
    """Yield consecutive slices within ``max_total_size``; an oversized item gets its own slice."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(cumulative_sizes):
        stop_by_size = int(
            np.searchsorted(
                cumulative_sizes,
                cumulative_sizes[start] - sizes[start] + max_total_size,
                "right",
            )
        )
        stop = min(max(stop_by_size, start + 1), start + max_items)
        yield slice(start, stop)
        start = stop


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the ranges ``[start, start + count)`` into arrays of (range indices, values)."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - (np.cumsum(counts) - counts))[range_idx],
    )


def find_true_runs(mask: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and exclusive end of each run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    boundaries = np.flatnonzero(padded[1:] != padded[:-1]).tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))
