"""Exact nearest neighbour search by cosine similarity, for a corpus of any size.

The corpus schema is (``id``, ``vector``), queries are (``query_id``, ``vector``), and hits are
(``query_id``, ``rank``, ``id``, ``score``). The cross join of queries and corpus is never
materialized as rows.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from barloom.operators.keyed import first_n_per_key
from barloom.operators.similarity import DenseMetric, top_k_matches, pack_block

# A corpus is broadcast only if it holds at most this many vector elements, 32 MB of doubles.
BROADCAST_ELEMENTS = 4_000_000
# Approximate number of rows per tile from each side (queries and corpus).
TILE_ROWS = 20_000

_NEIGHBOURS_SCHEMA = "array<struct<id: bigint, score: double>>"
_TILE_KEY = ["cell", "query_shard", "corpus_shard"]


class ExactIndex:
    """Brute-force nearest neighbour index over ``corpus``.

    The corpus size is computed up front. A small corpus is broadcast so that queries are scored
    map-side, without a shuffle. A larger one is searched in tiles.
    """

    def __init__(
        self,
        corpus: DataFrame,
        metric: type = DenseMetric,
        broadcast_elements: int = BROADCAST_ELEMENTS,
        tile_rows: int = TILE_ROWS,
    ):
        self._corpus = corpus.select("id", "vector")
        self._metric = metric
        self._tile_rows = tile_rows
        self._block = None
        if (corpus.agg(F.sum(size("vector"))).first()[0] or 0) <= broadcast_elements:
            block = pack_block(self._corpus.toArrow(), metric)
            self._block = corpus.sparkSession.sparkContext.broadcast(block)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` hits for each query."""
        if self._block is not None:
            return _explode_hits(self.attach(queries, "query_id", col("vector"), k))
        single_cell_dfs = (
            df.withColumn("cell", lit(0)) for df in (queries, self._corpus)
        )
        return search_tiles(*single_cell_dfs, k, self._metric, self._tile_rows)

    def attach(self, df: DataFrame, key: str, vector: Column, k: int) -> DataFrame:
        """Add ``neighbours``, the top ``k`` (id, score) in rank order; empty for a null ``vector``."""
        block, metric = self._block, self._metric
        if block is not None:
            search_udf = arrow_udf(
                lambda batch: top_k_matches(batch, block.value, metric, k),
                _NEIGHBOURS_SCHEMA,
            )
            # Mark the UDF nondeterministic so the optimizer doesn't repeat it in downstream filters.
            return df.withColumn("neighbours", search_udf.asNondeterministic()(vector))
        queries = df.select(col(key).alias("query_id"), vector.alias("vector")).dropna()
        hit = struct("id", "score").alias("hit")
        ranked_hits = sort_array(collect_list(struct("rank", hit)))
        grouped_hits = self.search(queries, k).groupBy(col("query_id").alias(key))
        joined = df.join(
            grouped_hits.agg(ranked_hits["hit"].alias("neighbours")), key, "left"
        )
        return joined.withColumn(
            "neighbours", coalesce("neighbours", array().cast(_NEIGHBOURS_SCHEMA))
        )


def search_tiles(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    metric: type = DenseMetric,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the top ``k`` hits for each query among the corpus vectors in the same ``cell``.

    Each side of a cell is hashed into shards of about ``tile_rows`` rows, and each pair of shards
    forms a tile scored by one task. This bounds the input per task even for a skewed cell, and
    each tile returns only ``k`` hits per query.
    """
    tiled_queries = _replicate_to_tiles(
        queries, "query_id", "query_shard", corpus, "corpus_shard", tile_rows
    )
    tiled_corpus = _replicate_to_tiles(
        corpus, "id", "corpus_shard", queries, "query_shard", tile_rows
    )

    def score_tile(query_table: pa.Table, corpus_table: pa.Table) -> pa.Table:
        vectors = query_table["vector"].combine_chunks()
        matches = top_k_matches(vectors, pack_block(corpus_table, metric), metric, k)
        return pa.table({"query_id": query_table["query_id"], "neighbours": matches})

    tiles = tiled_queries.groupBy(_TILE_KEY).cogroup(tiled_corpus.groupBy(_TILE_KEY))
    hits = _explode_hits(
        tiles.applyInArrow(
            score_tile, f"query_id bigint, neighbours {_NEIGHBOURS_SCHEMA}"
        )
    )
    return first_n_per_key(hits, ["query_id"], [F.round("score", 9).desc(), "id"], k)


def _replicate_to_tiles(
    df: DataFrame,
    key: str,
    shard_column: str,
    other_df: DataFrame,
    other_shard_column: str,
    tile_rows: int,
) -> DataFrame:
    """Hash each row of ``df`` to one shard and replicate it for every shard of ``other_df``."""

    def count_shards(input_df: DataFrame, alias: str) -> DataFrame:
        return input_df.groupBy("cell").agg(ceil(count("*") / tile_rows).alias(alias))

    shard_counts = count_shards(df, "own").join(count_shards(other_df, "other"), "cell")
    # Safe to broadcast: one row per cell is smaller than the centroids every task already holds.
    return df.join(broadcast(shard_counts), "cell").select(
        col("cell").alias("cell"),
        pmod(xxhash64(key), col("own")).alias(shard_column),
        explode(sequence(lit(0), col("other") - 1)).alias(other_shard_column),
        col(key).alias(key),
        col("vector").alias("vector"),
    )


def _explode_hits(df: DataFrame) -> DataFrame:
    hits = df.select("query_id", posexplode("neighbours").alias("index", "hit"))
    return hits.select(
        "query_id", (col("index") + 1).alias("rank"), "hit.id", "hit.score"
    )
