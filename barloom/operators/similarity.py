"""Compute cosine similarity between a query batch and a bounded corpus block within a task.

Scores are held in a small in-memory matrix; only each query's top-k matches are emitted as rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Maximum number of scores or term weights held in one matrix.
_MATRIX_CELLS = 1 << 20
_TIE_DECIMALS = 9


def to_normalized_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty list array of equal-length vectors to L2-normalized float64 rows."""
    matrix = np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class DenseMetric:
    """Cosine similarity for dense embeddings. Every corpus vector is a candidate."""

    @staticmethod
    def pack(vectors: pa.Array) -> np.ndarray:
        return np.ascontiguousarray(to_normalized_matrix(vectors).T)

    @staticmethod
    def score(queries: pa.Array, packed: np.ndarray) -> np.ndarray:
        return to_normalized_matrix(queries) @ packed


class SparseMetric:
    """Cosine similarity for L2-normalized sparse vectors of (term, weight > 0).

    A candidate must share at least one term with the query.
    """

    @staticmethod
    def pack(vectors: pa.Array) -> tuple:
        entries = vectors.flatten()
        terms = np.asarray(entries.field("term"))
        weights = np.asarray(entries.field("weight"))
        rows = np.repeat(np.arange(len(vectors)), np.asarray(vectors.value_lengths()))
        term_order = np.argsort(terms, kind="stable")
        return len(vectors), terms[term_order], rows[term_order], weights[term_order]

    @staticmethod
    def score(queries: pa.Array, packed: tuple) -> np.ndarray:
        packed_queries = SparseMetric.pack(queries)
        shared_terms = np.intersect1d(packed_queries[1], packed[1])
        scores = np.zeros((packed_queries[0], packed[0]))
        batch_size = max(1, _MATRIX_CELLS // max(scores.shape))
        for start in range(0, len(shared_terms), batch_size):
            terms = shared_terms[start : start + batch_size]
            scores += (
                SparseMetric._columns(packed_queries, terms)
                @ SparseMetric._columns(packed, terms).T
            )
        return np.where(scores > 0, scores, -np.inf)

    @staticmethod
    def _columns(packed: tuple, selected_terms: np.ndarray) -> np.ndarray:
        """Return a dense weight matrix for the sorted ``selected_terms``, one row per vector."""
        num_vectors, terms, rows, weights = packed
        span = slice(
            terms.searchsorted(selected_terms[0]),
            terms.searchsorted(selected_terms[-1], "right"),
        )
        columns = selected_terms.searchsorted(terms[span])
        match_mask = selected_terms[columns] == terms[span]
        matrix = np.zeros((num_vectors, len(selected_terms)))
        matrix[rows[span][match_mask], columns[match_mask]] = weights[span][match_mask]
        return matrix


def pack_block(corpus: pa.Table, metric: type) -> tuple:
    """Pack a table of (``id``, ``vector``) into the block format ``top_k_matches`` expects."""
    sorted_corpus = corpus.sort_by("id")
    vectors = sorted_corpus["vector"].combine_chunks()
    return sorted_corpus["id"].to_numpy(), (
        metric.pack(vectors) if len(vectors) else None
    )


def top_k_matches(queries: pa.Array, block: tuple, metric: type, k: int) -> pa.Array:
    """Return each query's top ``k`` (id, score) pairs by descending score; empty for a null query.

    Scores are compared at nine decimals, with ties broken by the smaller id.
    """
    ids, packed = block
    top_ids = np.zeros((len(queries), min(k, len(ids))), dtype=np.int64)
    top_scores = np.full(top_ids.shape, -np.inf)
    valid_indices = np.flatnonzero(np.asarray(queries.is_valid())) if len(ids) else []
    batch_size = max(1, _MATRIX_CELLS // max(1, len(ids)))
    for start in range(0, len(valid_indices), batch_size):
        query_indices = valid_indices[start : start + batch_size]
        scores = metric.score(queries.take(query_indices), packed)
        remaining_scores = scores.round(_TIE_DECIMALS)
        rows = np.arange(len(query_indices))
        for rank in range(top_ids.shape[1]):
            best_cols = remaining_scores.argmax(axis=1)
            top_ids[query_indices, rank], top_scores[query_indices, rank] = (
                ids[best_cols],
                scores[rows, best_cols],
            )
            remaining_scores[rows, best_cols] = scores[rows, best_cols] = -np.inf
    match_mask = np.isfinite(top_scores)
    matches = pa.StructArray.from_arrays(
        [top_ids[match_mask], top_scores[match_mask]], ["id", "score"]
    )
    return pa.ListArray.from_arrays(
        np.append(0, match_mask.sum(axis=1).cumsum()), matches
    )
