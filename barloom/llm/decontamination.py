"""Find benchmark items in documents, within a maximum character edit distance.

An item that allows ``k`` edits is split into ``k + 1`` pieces, so by the pigeonhole principle any
match contains one piece exactly. An Aho-Corasick automaton finds all pieces in one pass over the
text. The same argument applies to segments of consecutive pieces: some segment of ``g`` pieces
matches with fewer than ``g`` edits. Each hit is therefore filtered on its segment, which fits in a
machine word, and only the remaining candidates are verified against the whole item.

The search never shuffles documents. The benchmark is sent to the tasks in blocks of bounded size,
with one scan of the documents per block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import batched, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct

from barloom.llm import edit_distance
from barloom.llm.arrays import iter_batch_slices, to_code_points, expand_ranges
from barloom.llm.expressions import text_or_empty
from barloom.llm.frames import ROW_KEY, apply_findings, row_key_columns
from barloom.operators.keyed import null_safe_join
from barloom.sources.scratch import settle, workspace

ERROR_RATE = 0.1
MIN_ITEM_CHARS = 20
BLOCK_CHARS = 1_000_000

_MATCH_SCHEMA = "doc_id long, text_key long, item_id long, distance long"
_CHARS_PER_BATCH = 1 << 21
_HITS_PER_BATCH = 1 << 13

BenchmarkItem = tuple[int | None, str]


def normalize_text(text: str) -> str:
    """Lowercase the text and collapse whitespace for comparison."""
    return " ".join(text.lower().split())


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_chars: int = MIN_ITEM_CHARS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return each matching (``doc_id``, ``text_key``, ``item_id``) and its minimum ``distance``.

    ``benchmark`` has the columns ``item_id`` and ``text``. An item of ``n`` normalized characters
    matches a document containing a substring within ``floor(error_rate * n)`` edits of it. Items
    shorter than ``min_item_chars`` are skipped because they would match by chance. Null items and
    null or empty documents never match. Duplicate rows on either side produce one match, and null
    ids are preserved. ``block_chars`` limits the benchmark text held by each task and doesn't
    affect the result.
    """
    if not 0 <= error_rate < 1 or min_item_chars < 1:
        raise ValueError(
            "error_rate must be from 0 to below 1, and min_item_chars positive"
        )
    texts = docs.select(*row_key_columns(), text_or_empty().alias("text"))
    with workspace(docs.sparkSession) as persist_result:
        block_matches = [
            settle(
                texts.mapInArrow(
                    partial(_search_batches, items, error_rate), _MATCH_SCHEMA
                )
            )
            for items in _iter_item_blocks(benchmark, min_item_chars, block_chars)
        ]
        matches = reduce(DataFrame.unionByName, block_matches).groupBy(
            *ROW_KEY, "item_id"
        )
        return persist_result(matches.agg(F.min("distance").alias("distance")))


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and the closest benchmark item to every row of ``docs``.

    ``closest_item_id`` and ``distance`` are null for clean documents. Ties are broken by the lowest
    item id. See ``find_benchmark_matches`` for ``options`` and null and duplicate handling.
    """
    matches = find_benchmark_matches(docs, benchmark, **options)
    summary = matches.groupBy(*ROW_KEY).agg(
        count("*").alias("n_items"),
        F.min(struct("distance", "item_id")).alias("closest"),
    )
    return apply_findings(
        docs,
        summary,
        contaminated=isnotnull("n_items"),
        n_items=coalesce("n_items", lit(0)),
        closest_item_id=col("closest.item_id"),
        distance=col("closest.distance"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` with no match in ``find_benchmark_matches``, unchanged."""
    matches = find_benchmark_matches(docs, benchmark, **options).select(*ROW_KEY)
    keyed_docs = docs.select(*row_key_columns(), struct("*").alias("doc"))
    return null_safe_join(keyed_docs, matches, ROW_KEY, "anti").select("doc.*")


class PieceIndex:
    """An Aho-Corasick index mapping pieces of normalized items to the segments containing them."""

    def __init__(self, items: Sequence[str], error_rate: float):
        self.items = items
        self.budgets = [int(error_rate * len(item)) for item in items]
        postings = defaultdict(list)
        segments = []
        masks = []
        for idx, (item, max_edits) in enumerate(zip(items, self.budgets)):
            for bounds in _segment_boundaries(len(item), max_edits + 1):
                for start, end in pairwise(bounds):
                    postings[item[start:end]].append((len(segments), end - bounds[0]))
                # Only a single-piece segment can exceed a machine word; its hit is already exact.
                segment = item[bounds[0] : bounds[-1]][: edit_distance.WORD_BITS]
                segments.append((idx, bounds[0], len(segment), len(bounds) - 2))
                masks.append(
                    np.array(edit_distance.build_pattern_masks(segment), np.uint64)
                )
        self._item, self._offset, self._length, self._edits = np.array(segments).T
        self._places = np.stack(masks)
        self._uses = np.array(
            [entry for entries in postings.values() for entry in entries]
        )
        self._n_uses = np.array([len(entries) for entries in postings.values()])
        self._first_use = np.cumsum(self._n_uses) - self._n_uses
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for idx, piece in enumerate(postings):
            self._automaton.add_word(piece, idx)
        self._automaton.make_automaton()

    def search(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, minimum distance) for each match in normalized texts."""
        lengths = np.array([len(text) + 1 for text in texts])
        offsets = np.cumsum(lengths) - lengths
        candidates = defaultdict(set)
        for ends, item_indices, starts in self._candidates("\n".join(texts)):
            text_indices = np.searchsorted(offsets, ends, "right") - 1
            for text_idx, item_idx, start in np.c_[
                text_indices, item_indices, starts - offsets[text_indices]
            ].tolist():
                candidates[text_idx, item_idx].add(start)
        for (text_idx, item_idx), starts in candidates.items():
            pattern, max_edits = self.items[item_idx], self.budgets[item_idx]
            distance = min(
                edit_distance.min_edit_distance(pattern, texts[text_idx][start:end])
                for start, end in _find_candidate_regions(
                    sorted(starts), len(pattern), max_edits
                )
            )
            if distance <= max_edits:
                yield text_idx, item_idx, distance

    def _candidates(
        self, text: str
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (inclusive ends, item indices, implied starts) for hits whose segment matches."""
        folded_text = (
            to_code_points(text) % edit_distance.FOLDED_ALPHABET_SIZE
        ).astype(np.uint8)
        for hits in batched(self._automaton.iter(text), _HITS_PER_BATCH):
            hit_ends, pieces = np.array(hits).T
            for chunk in iter_batch_slices(self._n_uses[pieces], 2 * _HITS_PER_BATCH):
                hit_idx, posting_idx = expand_ranges(
                    self._first_use[pieces[chunk]], self._n_uses[pieces[chunk]]
                )
                segments, end_offsets = self._uses[posting_idx].T
                lengths = self._length[segments]
                max_edits = self._edits[segments]
                ends = hit_ends[chunk][hit_idx]
                starts = ends + 1 - end_offsets
                width = (lengths + 2 * max_edits).max()
                is_match = max_edits >= edit_distance.batch_min_edit_distance(
                    self._places,
                    segments,
                    lengths,
                    folded_text,
                    starts - max_edits,
                    width,
                )
                segments = segments[is_match]
                yield ends[is_match], self._item[segments], starts[
                    is_match
                ] - self._offset[segments]


def _segment_boundaries(length: int, n_pieces: int) -> Iterator[list[int]]:
    """Yield the piece boundaries of each segment.

    Pieces and segments are evenly sized. A segment fits in a machine word if a single piece does.
    """
    bounds = [length * piece // n_pieces for piece in range(n_pieces + 1)]
    max_piece_length = -(-length // n_pieces)
    n_segments = -(-n_pieces // max(edit_distance.WORD_BITS // max_piece_length, 1))
    for first, last in pairwise(
        n_pieces * segment // n_segments for segment in range(n_segments + 1)
    ):
        yield bounds[first : last + 1]


def _find_candidate_regions(
    starts: Sequence[int], length: int, max_edits: int
) -> list[list[int]]:
    """Return the merged text ranges that could contain an item starting near one of ``starts``."""
    regions: list[list[int]] = []
    for start in starts:
        if not regions or regions[-1][1] < start - max_edits:
            regions.append([max(start - max_edits, 0), 0])
        regions[-1][1] = start + length + max_edits
    return regions


def _iter_item_blocks(
    benchmark: DataFrame, min_chars: int, block_chars: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield at least one block of normalized items; an item over ``block_chars`` gets its own."""
    block, n_chars = [], 0
    items = benchmark.select(col("item_id").cast("long"), text_or_empty())
    for item_id, text in items.toLocalIterator():
        if len(item := normalize_text(text)) < min_chars:
            continue
        if block and n_chars + len(item) > block_chars:
            yield block
            block, n_chars = [], 0
        block.append((item_id, item))
        n_chars += len(item)
    yield block


def _search_batches(
    items: list[BenchmarkItem], error_rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not items:
        return
    item_ids = pa.array([item_id for item_id, _ in items], pa.int64())
    index = PieceIndex([text for _, text in items], error_rate)
    for batch in batches:
        texts = [normalize_text(text.as_py()) for text in batch["text"]]
        for chunk in iter_batch_slices([len(text) for text in texts], _CHARS_PER_BATCH):
            if matches := list(index.search(texts[chunk])):
                row_indices, item_indices, distances = map(pa.array, zip(*matches))
                keys = batch[chunk].select(ROW_KEY).take(row_indices)
                keys = keys.append_column("item_id", item_ids.take(item_indices))
                yield keys.append_column("distance", distances)
