"""Bit-sliced Hamming search: each word operation updates the distances of 64 fingerprints."""

from __future__ import annotations

import numpy as np

from barloom.llm.arrays import iter_batch_slices, expand_ranges

BITS = 64
LANES = 64

_ONE = np.uint64(1)
_ALL_ONES = ~np.uint64(0)
_PLANES_PER_CHECK = 8
_COMPARISONS_PER_BATCH = 1 << 15


def to_bit_matrix(words: np.ndarray) -> np.ndarray:
    """Unpack 64-bit words into a matrix with one row per word, least significant bit first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes, where ``planes[bit, block]`` holds that bit of 64 fingerprints."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    packed = np.packbits(to_bit_matrix(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)


def find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    block_idx: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> np.ndarray:
    """Return, per probe, a mask of the selected lanes in its block within the Hamming ``radius``.

    Distances are bit-sliced counters with one word per binary digit, initialized so that exceeding
    the radius overflows the top digit and deactivates the lane. Planes are added two at a time with
    a carry-save adder, and a block is pruned once it has no active lanes.
    """
    n_digits = max(radius.bit_length(), 1)
    initial_count = (1 << n_digits) - 1 - radius
    counter = [
        np.full_like(lane_masks, _ALL_ONES if initial_count >> digit & 1 else 0)
        for digit in range(n_digits)
    ]
    result = np.zeros_like(lane_masks)
    active_idx = np.arange(len(probes))
    active_lanes = lane_masks
    for start_bit in range(0, BITS, _PLANES_PER_CHECK):
        for bit in range(start_bit, start_bit + _PLANES_PER_CHECK, 2):
            a, b = (
                planes[i][block_idx] ^ -(probes >> np.uint64(i) & _ONE)
                for i in (bit, bit + 1)
            )
            partial_sum = a ^ b
            carry, counter[0] = (
                a & b | partial_sum & counter[0],
                partial_sum ^ counter[0],
            )
            for digit in range(1, n_digits):
                carry, counter[digit] = carry & counter[digit], carry ^ counter[digit]
            active_lanes = active_lanes & ~carry
        remaining = np.flatnonzero(active_lanes)
        active_idx, active_lanes, probes, block_idx = (
            active_idx[remaining],
            active_lanes[remaining],
            probes[remaining],
            block_idx[remaining],
        )
        counter = [word[remaining] for word in counter]
        if not len(remaining):
            break
    result[active_idx] = active_lanes
    return result


def find_bucket_roots(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component, for concatenated buckets.

    Each fingerprint is compared with the blocks holding earlier ones in its bucket. Matches merge
    into a union-find forest immediately, so a dense bucket uses no more memory than a sparse one.
    """
    planes = to_bit_planes(fingerprints)
    roots = np.arange(len(fingerprints))
    bucket_start = np.repeat(np.cumsum(bucket_sizes) - bucket_sizes, bucket_sizes)
    all_probe_idx = np.flatnonzero(roots > bucket_start)
    first_block = bucket_start[all_probe_idx] // LANES
    n_blocks = (all_probe_idx - 1) // LANES - first_block + 1
    for batch in iter_batch_slices(n_blocks, _COMPARISONS_PER_BATCH):
        range_idx, block_idx = expand_ranges(first_block[batch], n_blocks[batch])
        probe_idx = all_probe_idx[batch][range_idx]
        lanes_before = np.maximum(
            bucket_start[probe_idx] - block_idx * LANES, 0
        ).astype(np.uint64)
        lanes_after = np.maximum((block_idx + 1) * LANES - probe_idx, 0).astype(
            np.uint64
        )
        match_masks = find_lanes_within_radius(
            planes,
            fingerprints[probe_idx],
            block_idx,
            _ALL_ONES << lanes_before & _ALL_ONES >> lanes_after,
            radius,
        )
        matches = np.flatnonzero(match_masks)
        match_idx, lane_idx = np.nonzero(to_bit_matrix(match_masks[matches]))
        roots = _union_components(
            roots,
            probe_idx[matches[match_idx]],
            block_idx[matches[match_idx]] * LANES + lane_idx,
        )
    return roots


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
