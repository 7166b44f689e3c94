"""Encode texts as hyperdimensional vectors of letter trigrams (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random bipolar vector derived from its code point, so any script works
without a vocabulary. A trigram binds its letter vectors by rotating each by its position and
multiplying them, which is an XOR when signs are stored as bits. A text bundles its trigram vectors
by summing them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from barloom.llm.arrays import iter_batch_slices, to_code_points, find_equal_runs

NGRAM_SIZE = 3

_CHARS_PER_BATCH = 1 << 20
_TEXTS_PER_BATCH = 512
_NGRAMS_PER_BATCH = 512
# Trigrams in at least this fraction of the bundles are cheaper to sum with a matrix product.
_COMMON_NGRAM_FRACTION = 1 / 16


def letter_hypervector(letter: str, dimensions: int) -> np.ndarray:
    """Return a letter's pseudorandom vector as bits, with 0 for +1 and 1 for -1."""
    digest = hashlib.shake_128(letter.encode()).digest(dimensions // 8)
    return np.unpackbits(np.frombuffer(digest, np.uint8))


def iter_text_slices(texts: Sequence[str]) -> Iterator[slice]:
    """Yield slices of ``texts`` that are small enough to bundle in one batch."""
    return iter_batch_slices(
        [len(text) for text in texts], _CHARS_PER_BATCH, _TEXTS_PER_BATCH
    )


def bundle_trigrams(
    texts: Sequence[str], output_rows: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the trigram vectors of text ``i`` into row ``output_rows[i]`` of the result.

    Letters are lowercased, and anything between or around words becomes a single space. A trigram
    that occurs ``n`` times in a text has weight ``1 + floor(log2(n))``, so that repeated words
    don't dominate.
    """
    grams = _Trigrams.of(texts, dimensions)
    rows = output_rows[grams.text]
    n_rows = output_rows.max() + 1
    bit_sums = np.zeros((n_rows, dimensions), np.float32)
    is_common = np.bincount(grams.gram) >= n_rows * _COMMON_NGRAM_FRACTION
    common_grams = np.flatnonzero(is_common)
    is_dense = is_common[grams.gram]

    flat_indices = (
        rows[is_dense] * len(common_grams)
        + (np.cumsum(is_common) - 1)[grams.gram[is_dense]]
    )
    weights = np.bincount(
        flat_indices, grams.weight[is_dense], n_rows * len(common_grams)
    ).astype(np.float32)
    weights = weights.reshape(n_rows, len(common_grams))
    for start in range(0, len(common_grams), _NGRAMS_PER_BATCH):
        chunk = slice(start, start + _NGRAMS_PER_BATCH)
        bit_sums += weights[:, chunk] @ grams.bind(common_grams[chunk])

    sparse_indices = np.flatnonzero(~is_dense)
    for run_start, run_length in zip(*find_equal_runs(rows[sparse_indices])):
        for start in range(run_start, run_start + run_length, _NGRAMS_PER_BATCH):
            chunk = sparse_indices[
                start : min(start + _NGRAMS_PER_BATCH, run_start + run_length)
            ]
            bit_sums[rows[chunk[0]]] += grams.weight[chunk] @ grams.bind(
                grams.gram[chunk]
            )
    return np.bincount(rows, grams.weight, n_rows)[:, None] - 2 * bit_sums


@dataclass(frozen=True)
class _Trigrams:
    """Sparse (``text``, ``gram``, ``weight``) entries, plus the letters of each trigram."""

    text: np.ndarray
    gram: np.ndarray
    weight: np.ndarray
    letters: tuple[np.ndarray, ...]
    rotated: list[np.ndarray]

    @classmethod
    def of(cls, texts: Sequence[str], dimensions: int) -> _Trigrams:
        alphabet, letters, text_ids = _encode_letters(texts)
        count = max(len(letters) - NGRAM_SIZE + 1, 0)
        keys = text_ids[:count].astype(np.int64)
        for offset in range(NGRAM_SIZE):
            keys = keys * len(alphabet) + letters[offset : offset + count]
        keys, counts = np.unique(
            keys[text_ids[:count] == text_ids[NGRAM_SIZE - 1 :]], return_counts=True
        )
        text_idx, codes = np.divmod(keys, len(alphabet) ** NGRAM_SIZE)
        unique_codes, gram_idx = np.unique(codes, return_inverse=True)
        bits = np.stack([letter_hypervector(letter, dimensions) for letter in alphabet])
        return cls(
            text_idx,
            gram_idx,
            weight=np.frexp(counts)[1].astype(np.float32),
            letters=np.unravel_index(unique_codes, (len(alphabet),) * NGRAM_SIZE),
            rotated=[
                np.packbits(np.roll(bits, offset, axis=1), axis=1)
                for offset in range(NGRAM_SIZE)
            ],
        )

    def bind(self, gram_indices: np.ndarray) -> np.ndarray:
        """Return the vectors of the given trigrams as bits, with 0 for +1 and 1 for -1."""
        first, second, third = (
            table[letters[gram_indices]]
            for table, letters in zip(self.rotated, self.letters)
        )
        return np.unpackbits(first ^ second ^ third, axis=1).astype(np.float32)


def _encode_letters(texts: Sequence[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the alphabet (space first), and each character's alphabet index and text index."""
    padded = [f" {text.lower()} " for text in texts]
    codes = to_code_points("".join(padded))
    unique_codes = np.flatnonzero(np.bincount(codes)).tolist()
    alphabet = [" ", *filter(str.isalpha, map(chr, unique_codes))]
    code_to_index = np.zeros(unique_codes[-1] + 1, np.int32)
    code_to_index[list(map(ord, alphabet))] = np.arange(len(alphabet))
    letters = code_to_index[codes]
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), list(map(len, padded)))
    keep_mask = letters > 0
    keep_mask[1:] |= keep_mask[:-1] | (text_ids[1:] != text_ids[:-1])
    keep_mask[0] = True
    return alphabet, letters[keep_mask], text_ids[keep_mask]
