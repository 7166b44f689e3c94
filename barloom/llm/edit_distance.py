"""Bit-parallel minimum edit distance from a pattern to any substring of a text (Myers, 1999).

Each column of the distance matrix is stored as two bitmasks, marking the rows whose vertical delta
is +1 and -1, so each character of the text costs only a few machine-word operations.
"""

from __future__ import annotations

import numpy as np

WORD_BITS = 64
# Batched searches compare code points modulo this value. Collisions can only lower a distance.
FOLDED_ALPHABET_SIZE = 128


def _advance_column(v_pos, v_neg, match_mask):
    """Return the next column's vertical and horizontal delta masks. Accepts integers or arrays."""
    x_h = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask
    h_pos, h_neg = v_neg | ~(x_h | v_pos), v_pos & x_h
    x_v = match_mask | v_neg
    return h_neg << 1 | ~(x_v | h_pos << 1), h_pos << 1 & x_v, h_pos, h_neg


def min_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance from ``pattern`` to any substring of ``text``.

    The pattern must be non-empty but has no maximum length.
    """
    masks: dict[str, int] = {}
    for i, character in enumerate(pattern):
        masks[character] = masks.get(character, 0) | 1 << i
    row_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos, v_neg = row_mask, 0
    min_distance = distance = len(pattern)
    for character in text:
        v_pos, v_neg, h_pos, h_neg = _advance_column(
            v_pos & row_mask, v_neg, masks.get(character, 0)
        )
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        min_distance = min(min_distance, distance)
    return min_distance


def build_pattern_masks(pattern: str) -> list[int]:
    """Return a bitmask of each folded character's positions in a short pattern."""
    masks = [0] * FOLDED_ALPHABET_SIZE
    for i, character in enumerate(pattern):
        masks[ord(character) % FOLDED_ALPHABET_SIZE] |= 1 << i
    return masks


def batch_min_edit_distance(
    masks: np.ndarray,
    pattern_indices: np.ndarray,
    lengths: np.ndarray,
    folded_text: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Compute a vectorized ``min_edit_distance`` for patterns that fit in a machine word.

    Search ``i`` scans ``width`` characters from ``starts[i]``. Its pattern has length
    ``lengths[i]``, and its ``build_pattern_masks`` output is ``masks[pattern_indices[i]]``.
    """
    flat_masks = masks.ravel()
    row_offsets = pattern_indices * FOLDED_ALPHABET_SIZE
    last_bit = (lengths - 1).astype(np.uint64)
    v_neg = np.zeros(len(pattern_indices), np.uint64)
    v_pos = ~v_neg
    min_distance = distance = lengths.astype(np.uint64)
    for step in range(width):
        match_mask = flat_masks[
            row_offsets + folded_text.take(starts + step, mode="clip")
        ]
        v_pos, v_neg, h_pos, h_neg = _advance_column(v_pos, v_neg, match_mask)
        distance = distance + (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        min_distance = np.minimum(min_distance, distance)
    return min_distance.astype(np.int64)
