"""Compact windows: the subsequences of a text, grouped by their min-hash.

In the Cartesian tree of a text's token hashes, each node is the minimum hash of its subtree's span.
All subsequences within that span that contain the node therefore share a min-hash, and one window
(left, pivot, right) represents them all. Only about ``2n / length`` nodes span ``length`` tokens or
more (Peng, Wang and Deng, 2023). Tokens are word shingles.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from xxhash import xxh32_intdigest

# The multipliers are odd, so multiplication is invertible modulo 2**64 and 2**32.
_HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE_32 = np.uint32(pow(int(_HASH_MULTIPLIER_32), -1, 1 << 32))
_HIGH_32_MASK = np.uint64(0xFFFFFFFF00000000)


class CompactWindows(NamedTuple):
    """Cartesian tree nodes: ``text`` index, ``min_hash``, and inclusive positions in that text."""

    text: np.ndarray
    min_hash: np.ndarray
    left: np.ndarray
    pivot: np.ndarray
    right: np.ndarray


def hash_words(text: bytes) -> np.ndarray:
    """Return a 32-bit hash of each word in UTF-8 text, lowercasing ASCII letters only."""
    return np.fromiter(map(xxh32_intdigest, text.lower().split()), np.uint32)


def hash_shingles(word_hashes: np.ndarray, shingle_words: int) -> np.ndarray:
    """Return a 64-bit hash of each shingle of ``shingle_words`` consecutive word hashes."""
    n_shingles = max(len(word_hashes) - shingle_words + 1, 0)
    hashes = word_hashes[:n_shingles].astype(np.uint64)
    for offset in range(1, shingle_words):
        hashes = (
            hashes * _HASH_MULTIPLIER_64 + word_hashes[offset : offset + n_shingles]
        )
    return _mix_hash(hashes)


def rehash(tokens: np.ndarray, seed: int) -> np.ndarray:
    """Rehash the tokens with the hash function selected by ``seed``."""
    return _mix_hash((tokens + np.uint64(seed + 1)) * _HASH_MULTIPLIER_64)


def build_compact_windows(
    hashes: np.ndarray, sizes: np.ndarray, length: int
) -> CompactWindows:
    """Return the nodes that span at least ``length`` tokens, for concatenated texts.

    All trees are built together, level by level from the root. Ties are broken by hashed position,
    which keeps the tree of a periodic text shallow. The position is encoded in the low 32 bits of
    the key, so the minimum key also gives the argmin.
    """
    offsets = np.cumsum(sizes) - sizes
    positions = (np.arange(len(hashes)) - np.repeat(offsets, sizes)).astype(np.uint32)
    keys = np.append(
        hashes & _HIGH_32_MASK | positions * _HASH_MULTIPLIER_32, np.uint64(0)
    )
    # Keep spans in reverse order so that reduceat skips the gaps between them.
    text_idx = np.flatnonzero(sizes >= length)[::-1]
    left = np.zeros_like(text_idx)
    right = sizes[text_idx] - 1
    levels = [
        CompactWindows(
            text_idx[:0], hashes[:0], text_idx[:0], text_idx[:0], text_idx[:0]
        )
    ]
    while len(text_idx):
        spans = np.c_[left, right + 1] + offsets[text_idx, None]
        min_keys = np.minimum.reduceat(keys[: spans[0, 1] + 1], spans.ravel())[::2]
        pivot = (min_keys.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE_32).astype(
            np.intp
        )
        levels.append(
            CompactWindows(
                text_idx, hashes[offsets[text_idx] + pivot], left, pivot, right
            )
        )
        left = np.c_[pivot + 1, left].ravel()
        right = np.c_[right, pivot - 1].ravel()
        is_wide = right - left + 1 >= length
        text_idx = np.repeat(text_idx, 2)[is_wide]
        left = left[is_wide]
        right = right[is_wide]
    return CompactWindows(*map(np.concatenate, zip(*levels)))


def count_overlaps(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Count the inclusive intervals covering each position from 0, using a sweep line."""
    end_counts = np.bincount(ends + 1)
    return np.cumsum(np.bincount(starts, minlength=len(end_counts)) - end_counts)


def hash_runs(tokens: np.ndarray, length: int) -> np.ndarray:
    """Return an order-independent rolling hash of each run of ``length`` tokens."""
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tokens)])
    return prefix_sums[length:] - prefix_sums[:-length]


def sliding_jaccard(a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Return the exact Jaccard similarity of each ``a[i : i + length]``, ``b[i : i + length]``."""
    if np.array_equal(a, b):
        return np.ones(len(a) - length + 1)
    n_union = _sliding_distinct_count(np.stack([a, b], axis=1), length)
    n_shared = (
        _sliding_distinct_count(a[:, None], length)
        + _sliding_distinct_count(b[:, None], length)
        - n_union
    )
    return n_shared / n_union


def _sliding_distinct_count(rows: np.ndarray, length: int) -> np.ndarray:
    """Count the distinct values in each sliding window of ``length`` rows.

    An occurrence counts toward the windows that contain it but not the previous occurrence.
    """
    sorted_values = np.sort(rows, axis=None)
    if (sorted_values[1:] != sorted_values[:-1]).all():
        return np.full(len(rows) - length + 1, length * rows.shape[1])
    order = np.argsort(rows.ravel(), kind="stable")
    row_idx = order // rows.shape[1]
    prev_idx = np.append(
        -1, np.where(sorted_values[1:] == sorted_values[:-1], row_idx[:-1], -1)
    )
    return count_overlaps(np.maximum(prev_idx, row_idx - length) + 1, row_idx)[
        : len(rows) - length + 1
    ]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> np.uint64(32)) * _HASH_MULTIPLIER_64
