"""Approximate nearest neighbour search for corpora too large for brute-force search.

Uses an inverted file (IVF) index: the corpus is partitioned into cells around k-means centroids,
and each query probes only its nearest cells. Centroids are trained without sampling: in each pass,
tasks compute partial vector sums per cell, and only those sums are shuffled. Every query gets
results, and scores are exact cosine similarities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, explode, lit, xxhash64

from barloom.operators.keyed import first_n_per_key
from barloom.operators.neighbours import TILE_ROWS, ExactIndex, search_tiles
from barloom.operators.similarity import to_normalized_matrix
from barloom.sources.scratch import stage

TRAINING_PASSES = 6

_INITIAL_PROBES = 2
_ROWS_PER_MATMUL = 1024
# Sum vectors in fixed point so the result does not depend on row order.
_FIXED_POINT_UNIT = 2.0**-24


def approx_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    cells: int | None = None,
    probes: int | None = None,
    tolerance: float = 0.03,
    passes: int = TRAINING_PASSES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours in ``corpus`` for each query.

    ``cells`` is the number of centroids, which every task holds in memory; it defaults to the
    square root of the number of indexed vectors. Each query probes its nearest ``probes`` cells,
    plus more if needed to cover ``k`` vectors. By default, the probe count is doubled for all
    queries until the fraction of hits replaced is at most ``tolerance``. The output is
    deterministic and has the same schema as ``ExactIndex.search``.
    """
    # Among duplicate vectors, only the k smallest ids can ever be returned.
    candidates = stage(
        first_n_per_key(corpus.select("id", "vector"), ["vector"], ["id"], k).drop(
            "rank"
        )
    )
    n_candidates = candidates.count()
    if n_candidates <= k:
        return ExactIndex(candidates, tile_rows=tile_rows).search(queries, k)

    centres = _fit_centroids(candidates, cells or math.isqrt(n_candidates), passes)
    assign_cell_udf = arrow_udf(
        lambda batch: pa.array(_assign_cells(to_normalized_matrix(batch), centres)),
        "bigint",
    )
    indexed_df = stage(candidates.withColumn("cell", assign_cell_udf("vector")))
    counts = dict(indexed_df.groupBy("cell").count().collect())
    cell_sizes = np.array([counts.get(cell, 0) for cell in range(len(centres))])

    def probe_cells(prev_probes: int, target_probes: int) -> DataFrame:
        select_cells_udf = arrow_udf(
            lambda batch: _select_probe_cells(
                batch, centres, cell_sizes, k, prev_probes, target_probes
            ),
            "array<bigint>",
        )
        routed_queries = stage(queries.withColumn("cells", select_cells_udf("vector")))
        query_cells = routed_queries.select(
            "query_id", "vector", explode("cells").alias("cell")
        )
        return search_tiles(query_cells, indexed_df, k, tile_rows=tile_rows).withColumn(
            "done", lit(prev_probes)
        )

    n_probes = probes or _INITIAL_PROBES
    hits = probe_cells(0, n_probes)
    replaced_fraction = 1.0
    while not probes and replaced_fraction > tolerance and n_probes < len(centres):
        combined_hits = hits.unionByName(probe_cells(n_probes, 2 * n_probes))
        hits = stage(
            first_n_per_key(
                combined_hits, ["query_id"], [F.round("score", 9).desc(), "id"], k
            )
        )
        replaced_fraction = (
            hits.agg(avg((col("done") == n_probes).cast("int"))).first()[0] or 0.0
        )
        n_probes *= 2
    return hits.drop("done")


def _fit_centroids(corpus: DataFrame, cells: int, passes: int) -> np.ndarray:
    """Fit spherical k-means on all vectors, seeded from those with the smallest id hashes."""
    seeds = corpus.orderBy(xxhash64("id"), "id").limit(cells).toArrow().sort_by("id")
    centres = to_normalized_matrix(seeds["vector"].combine_chunks())
    vector_sum = array(
        *(F.sum(col("sums")[dim]) for dim in range(centres.shape[1]))
    ).alias("sums")
    for _ in range(passes):
        partial_sums = corpus.mapInArrow(
            partial(_sum_vectors_by_cell, centres), "cell bigint, sums array<bigint>"
        )
        for cell, sums in partial_sums.groupBy("cell").agg(vector_sum).collect():
            if norm := math.hypot(*sums):
                centres[cell] = np.divide(sums, norm)
    return centres


def _sum_vectors_by_cell(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(centres.shape, np.int64)
    for batch in batches:
        vectors = to_normalized_matrix(batch["vector"])
        np.add.at(
            sums,
            _assign_cells(vectors, centres),
            np.rint(vectors / _FIXED_POINT_UNIT).astype(np.int64),
        )
    nonzero_cells = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        {
            "cell": nonzero_cells,
            "sums": pa.array(list(sums[nonzero_cells]), pa.list_(pa.int64())),
        }
    )


def _iter_centroid_similarities(
    vectors: np.ndarray, centres: np.ndarray
) -> Iterator[np.ndarray]:
    for start in range(0, len(vectors), _ROWS_PER_MATMUL):
        yield (vectors[start : start + _ROWS_PER_MATMUL] @ centres.T).round(9)


def _assign_cells(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            scores.argmax(axis=1)
            for scores in _iter_centroid_similarities(vectors, centres)
        ]
    )


def _select_probe_cells(
    vectors: pa.Array,
    centres: np.ndarray,
    cell_sizes: np.ndarray,
    k: int,
    prev_probes: int,
    target_probes: int,
) -> pa.Array:
    """Return each query's additional cells when going from ``prev_probes`` to ``target_probes``."""
    cells = []
    lengths = []
    ranks = np.arange(len(centres))
    for scores in _iter_centroid_similarities(to_normalized_matrix(vectors), centres):
        nearest_cells = np.argsort(-scores, axis=1, kind="stable")
        min_probes = (cell_sizes[nearest_cells].cumsum(axis=1) < k).sum(
            axis=1, keepdims=True
        ) + 1
        probe_mask = ranks < np.maximum(target_probes, min_probes)
        if prev_probes:
            probe_mask &= ranks >= np.maximum(prev_probes, min_probes)
        cells.append(nearest_cells[probe_mask])
        lengths.append(probe_mask.sum(axis=1))
    offsets = np.append(0, np.concatenate(lengths).cumsum())
    return pa.ListArray.from_arrays(offsets, np.concatenate(cells))
