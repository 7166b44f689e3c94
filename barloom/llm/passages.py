"""Interval join and candidate verification for one text's linked windows, run within a task.

A *run* is ``PassageMatchConfig.length`` consecutive shingles, identified by its start index. An
*alignment* (source, shift, first, last) pairs the runs from first to last with those offset by
``shift`` in the document ``source``. A *segment* (an entry of ``stretches``) holds the shingles of
consecutive runs from ``start``, with a bit set in ``unmatched`` for each run that has no match yet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from barloom.llm.arrays import find_true_runs
from barloom.llm.compact_windows import (
    count_overlaps,
    hash_runs,
    hash_shingles,
    sliding_jaccard,
    hash_words,
)

# Source documents are fetched for verification in tiles of this many words.
TILE_WORDS = 256
# A segment's bitmask has one bit per run and must fit in a positive long.
RUNS_PER_SEGMENT = 63


def _struct_list_type(**fields: pa.DataType) -> pa.DataType:
    return pa.list_(pa.struct(fields))


_INT, _LONG = pa.int32(), pa.int64()
CANDIDATES_TYPE = pa.struct(
    {
        "alignments": _struct_list_type(
            source=_LONG, shift=_INT, first=_INT, last=_INT
        ),
        "elected": _struct_list_type(start=_INT, end=_INT),
    }
)
VERIFICATION_TYPE = pa.struct(
    {
        "passages": _struct_list_type(
            start=_INT, end=_INT, source_doc_id=_LONG, similarity=pa.float64()
        ),
        "stretches": _struct_list_type(
            start=_INT, shingles=pa.list_(_LONG), unmatched=_LONG
        ),
    }
)


@dataclass(frozen=True)
class PassageMatchConfig:
    """Thresholds for matching near-duplicate passages.

    Two runs of ``min_words`` words match if the Jaccard similarity of their shingle sets is at
    least ``similarity``. A run is a candidate for verification if at least ``min_votes`` of its
    ``n_hashes`` MinHash values occur earlier.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    n_hashes: int = 8
    min_votes: int = 4

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.min_words < 1 << 15:
            raise ValueError("min_words must be from shingle_words to 32,767")
        if not (1 <= self.min_votes <= self.n_hashes and 0 < self.similarity <= 1):
            raise ValueError(
                "min_votes must be from 1 to n_hashes, and similarity over 0 up to 1"
            )

    @property
    def length(self) -> int:
        """The number of shingles in a run."""
        return self.min_words - self.shingle_words + 1


def join_intervals(links: np.ndarray, config: PassageMatchConfig) -> tuple[list, list]:
    """Merge a text's linked windows, given as alignments, into a ``CANDIDATES_TYPE`` value.

    The windows of one hash function cover disjoint runs, so the number of windows covering a run
    equals the number of hash functions that vote for it.
    """
    firsts, lasts = links[:, 2], links[:, 3]
    votes = count_overlaps(firsts, lasts)
    cum_candidates = np.append(0, np.cumsum(votes >= config.min_votes))
    merged: list[tuple] = []
    for source, shift, first, last in sorted(
        links[cum_candidates[lasts + 1] > cum_candidates[firsts]].tolist()
    ):
        if (
            merged
            and merged[-1][:2] == (source, shift)
            and first <= merged[-1][3] + config.length
        ):
            _, _, first, prev_last = merged.pop()
            last = max(last, prev_last)
        merged.append((source, shift, first, last))
    return merged, find_true_runs(votes >= config.min_votes)


def split_into_tiles(text: bytes) -> list[bytes]:
    """Split a text's word hashes into tiles of at most ``TILE_WORDS`` words."""
    hashes = hash_words(text)
    return [
        hashes[i : i + TILE_WORDS].tobytes() for i in range(0, len(hashes), TILE_WORDS)
    ]


def verify_candidates(record: Mapping, config: PassageMatchConfig) -> tuple[list, list]:
    """Verify a text's candidates by comparing its ``tiles`` with the source ``excerpts``.

    Returns a ``VERIFICATION_TYPE`` value. The segments hold every candidate run that isn't an exact
    duplicate. Near duplicates are included because a later run may match one but not its source.
    """
    shingles = _shingles_from_tiles(record["tiles"], config)
    run_hashes = hash_runs(shingles, config.length)
    excerpts = {
        (entry["source"], entry["tile"]): entry["hashes"]
        for entry in record["excerpts"] or ()
    }
    is_first = np.zeros(len(shingles), bool)
    is_first[np.unique(shingles, return_index=True)[1]] = True
    passages = []
    has_exact_match = np.zeros(len(run_hashes), bool)
    has_match = np.zeros_like(has_exact_match)
    for alignment in record["alignments"]:
        source, shift, first, last = alignment.values()
        if has_exact_match[first : last + 1].all():
            continue
        first_tile = max(first + shift - config.min_words, 0) // TILE_WORDS
        last_tile = max(last + shift + 2 * config.min_words, 0) // TILE_WORDS
        tiles = (
            excerpts.get((source, tile), b"")
            for tile in range(first_tile, last_tile + 1)
        )
        target_shingles = shingles[first : last + config.length]
        source_shingles = _shingles_from_tiles(tiles, config)
        is_exact = _isin(
            run_hashes[first : last + 1], hash_runs(source_shingles, config.length)
        )
        has_exact_match[first : last + 1] |= is_exact
        if is_exact.all():
            passages.append(
                (
                    first,
                    first + len(target_shingles) + config.shingle_words - 1,
                    source,
                    1.0,
                )
            )
            continue
        is_shared = _isin(target_shingles, source_shingles)
        if _may_match(is_first[first : last + config.length] & ~is_shared, config):
            offset = first + shift - first_tile * TILE_WORDS
            similarity = _compute_run_similarities(
                target_shingles, source_shingles, offset, is_exact, config.length
            )
            has_match[first : last + 1] |= similarity >= config.similarity
            for start, end, min_similarity in merge_matching_runs(
                similarity, is_shared, config
            ):
                passages.append((first + start, first + end, source, min_similarity))
    is_candidate = np.zeros_like(has_exact_match)
    for span in record["elected"]:
        is_candidate[span["start"] : span["end"]] = True
    return passages, list(
        _iter_segments(
            shingles, is_candidate & ~has_exact_match, ~has_match, config.length
        )
    )


def encode_run_mask(flags: np.ndarray) -> np.ndarray:
    """Pack a segment's per-run flags into an integer bitmask along the first axis."""
    return (1 << np.arange(len(flags), dtype=np.int64)) @ flags


def _iter_segments(
    shingles: np.ndarray, is_selected: np.ndarray, is_unmatched: np.ndarray, length: int
) -> Iterator[tuple]:
    for first, end in find_true_runs(is_selected):
        for start in range(first, end, RUNS_PER_SEGMENT):
            stop = min(start + RUNS_PER_SEGMENT, end)
            segment_shingles = shingles[start : stop + length - 1].view(np.int64)
            yield start, segment_shingles, int(
                encode_run_mask(is_unmatched[start:stop])
            )


def _isin(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    """Test membership like ``np.isin``, with less per-call overhead."""
    if not len(lookup):
        return np.zeros(len(values), bool)
    lookup = np.sort(lookup)
    return lookup.take(lookup.searchsorted(values), mode="clip") == values


def _may_match(is_missing: np.ndarray, config: PassageMatchConfig) -> bool:
    """Return False if every run has too many distinct shingles missing from the source."""
    cum_missing = np.concatenate([[0], is_missing.cumsum()])
    min_missing = (cum_missing[config.length :] - cum_missing[: -config.length]).min()
    return (config.length - min_missing) / config.length >= config.similarity


def _shingles_from_tiles(
    tiles: Iterable[bytes], config: PassageMatchConfig
) -> np.ndarray:
    return hash_shingles(
        np.frombuffer(b"".join(tiles), np.uint32), config.shingle_words
    )


def _compute_run_similarities(
    target: np.ndarray,
    source: np.ndarray,
    shift: int,
    is_exact: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return each target run's Jaccard similarity to the source run offset by ``shift``.

    Runs flagged in ``is_exact`` always score 1.
    """
    similarity = is_exact.astype(float)
    start = max(-shift, 0)
    end = min(len(target), len(source) - shift)
    if end - start >= length:
        jaccard = sliding_jaccard(
            target[start:end], source[start + shift : end + shift], length
        )
        runs = slice(start, start + len(jaccard))
        similarity[runs] = np.maximum(similarity[runs], jaccard)
    return similarity


def merge_matching_runs(
    similarity: np.ndarray, is_shared: np.ndarray, config: PassageMatchConfig
) -> Iterator[tuple[int, int, float]]:
    """Merge consecutive matching runs into word ranges, each with its minimum similarity.

    A range extends from its first shared shingle to its last.
    """
    for start, end in find_true_runs(similarity >= config.similarity):
        shared = start + np.flatnonzero(is_shared[start : end + config.length - 1])
        yield shared[0], shared[-1] + config.shingle_words, similarity[start:end].min()
