"""Remove passages that are near-duplicates of a passage in an earlier document.

1. Compact windows group each text's subsequences by min-hash, using several hash functions.
2. Each window is linked to the earliest one with the same min-hash, which avoids an all-pairs join.
3. An interval join within each text finds candidate runs of words, where linked windows from enough
   hash functions overlap. Each of those links gives a source and an alignment to verify.
4. The exact Jaccard similarity is computed along each alignment.
5. Two similar runs may both be linked only to even earlier texts that are not similar. Both are
   still candidates, so an exact search also compares candidate runs to each other (``similar_runs``).

Exact duplicates are always found. A near-duplicate is missed only if too few min-hashes collide or
an edit shifts it out of alignment. Every reported passage has been verified.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from barloom.llm.expressions import WHITESPACE_PATTERN, WORD_PATTERN, remove_ranges
from barloom.llm.frames import ROW_KEY, apply_findings, row_key_columns
from barloom.llm.passages import (
    CANDIDATES_TYPE,
    TILE_WORDS,
    VERIFICATION_TYPE,
    PassageMatchConfig,
    join_intervals,
    split_into_tiles,
    verify_candidates,
)
from barloom.llm.shared_windows import find_shared_windows
from barloom.llm.similar_runs import find_similar_runs
from barloom.operators.keyed import (
    earliest,
    join_group_lookup,
    link_duplicates_to_earliest,
)
from barloom.sources.scratch import settle, workspace


def remove_repeated_passages(
    docs: DataFrame, config: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove the words matched by ``find_repeated_passages``, along with their trailing whitespace.

    Adds ``n_words_removed``, the sorted ``source_doc_ids`` of the removed passages, and
    ``shares_passage``, which is also true for the source documents. The remaining text is preserved
    byte for byte, and null text stays null. All rows are returned; empty input produces empty output.
    """
    passages = find_repeated_passages(docs, config)
    removals = passages.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "end")).alias("cuts"),
        sort_array(collect_set("source_doc_id")).alias("sources"),
    )
    matched_ids = passages.select(
        explode(array("doc_id", "source_doc_id")).alias("doc_id")
    )
    matched_keys = (
        docs.select(*row_key_columns())
        .join(matched_ids.distinct(), "doc_id", "semi")
        .distinct()
    )
    findings = matched_keys.withColumn("shares", lit(True)).join(
        removals, list(ROW_KEY), "left"
    )

    text = col("doc.text")
    is_unchanged = isnull("cuts")
    remaining_words = remove_ranges(
        regexp_extract_all(text, lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0),
        col("cuts"),
    )
    deduped_text = concat_ws(
        "", regexp_extract(text, f"^{WHITESPACE_PATTERN}*", 0), remaining_words
    )
    return apply_findings(
        docs,
        findings,
        text=when(is_unchanged, text).otherwise(deduped_text),
        n_words_removed=when(is_unchanged, 0)
        .otherwise(_count_covered_positions(col("cuts")))
        .cast("long"),
        source_doc_ids=coalesce("sources", array()),
        shares_passage=isnotnull("shares"),
    )


def find_repeated_passages(
    docs: DataFrame, config: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Find passages that match one in a document with a smaller id. Results may overlap.

    Columns: ``doc_id``, ``text_key``, the word offsets ``start`` and ``end`` (exclusive),
    ``source_doc_id``, and the minimum ``similarity`` across the passage's runs. A passage is a
    sequence of matching runs, trimmed to the first and last shingle it shares with the source.

    Matching is case-insensitive for ASCII letters. Null and short texts have no passages, and rows
    with a null id are ignored. Duplicate rows count as one document, as do different texts with the
    same id, whose passages are still verified but may be missed. ``docs`` is read several times and
    in batches, so pass a materialized table to ensure that retried tasks see the same row order.
    """
    texts = docs.select(*row_key_columns(), col("text").cast("binary")).dropna(
        subset=["doc_id", "text"]
    )
    with workspace(docs.sparkSession) as persist:
        verified = _verify_candidate_texts(texts, _candidates(texts, config), config)
        aligned_passages = verified.select(*ROW_KEY, inline("passages"))
        additional_passages = find_similar_runs(
            verified.select(*ROW_KEY, inline("stretches")), config
        )
        return persist(
            reduce(DataFrame.unionByName, additional_passages, aligned_passages)
        )


def _candidates(texts: DataFrame, config: PassageMatchConfig) -> DataFrame:
    """Return each ``doc_id``'s ``alignments`` to verify and runs with enough hash votes (``elected``)."""

    @arrow_udf(from_arrow_type(CANDIDATES_TYPE))
    def select_candidates(links: pa.Array) -> pa.Array:
        link_matrix = np.column_stack(
            [field.to_numpy() for field in links.flatten().flatten()]
        )
        link_groups = np.split(
            link_matrix, np.cumsum(links.value_lengths().to_numpy())[:-1]
        )
        return pa.array(
            [join_intervals(doc_links, config) for doc_links in link_groups],
            CANDIDATES_TYPE,
        )

    with workspace(texts.sparkSession) as persist:
        windows = settle(
            find_shared_windows(
                texts, config.shingle_words, config.length, config.n_hashes
            )
        )
        linked = link_duplicates_to_earliest(windows, ["min_hash"], ["doc_id", "pivot"])
        link = struct(
            col("earliest.doc_id").alias("source"),
            (col("earliest.pivot") - col("pivot")).alias("shift"),
            (col("pivot") - col("before")).alias("first"),
            (col("pivot") + col("after") - (config.length - 1)).alias("last"),
        )
        duplicates = linked.where(struct("doc_id", "pivot") > col("earliest"))
        links_by_doc = duplicates.groupBy("doc_id").agg(
            collect_list(link).alias("links")
        )
        candidates = links_by_doc.where(size("links") >= config.min_votes).select(
            "doc_id", inline(array(select_candidates("links")))
        )
        return persist(candidates.where(size("alignments") > 0))


def _verify_candidate_texts(
    texts: DataFrame, candidates: DataFrame, config: PassageMatchConfig
) -> DataFrame:
    """Return each candidate text's verified ``passages`` and segments to search further (``stretches``)."""

    @arrow_udf("array<binary>")
    def tile_texts(text_batch: pa.Array) -> pa.Array:
        return pa.array(
            [split_into_tiles(text.as_py()) for text in text_batch],
            pa.list_(pa.binary()),
        )

    @arrow_udf(from_arrow_type(VERIFICATION_TYPE))
    def verify_batch(rows: pa.Array) -> pa.Array:
        return pa.array(
            [verify_candidates(row.as_py(), config) for row in rows], VERIFICATION_TYPE
        )

    with workspace(texts.sparkSession) as persist:
        required_tiles = settle(_find_required_tiles(candidates, config.min_words))
        required_ids = (
            candidates.select("doc_id")
            .union(required_tiles.select("source"))
            .distinct()
        )
        distinct_texts = earliest(
            texts.join(required_ids, "doc_id", "semi"), ROW_KEY, "text_key"
        )
        tiled_docs = settle(
            distinct_texts.select(*ROW_KEY, tile_texts("text").alias("tiles"))
        )
        candidate_docs = tiled_docs.join(candidates, "doc_id").join(
            _fetch_excerpts(required_tiles, tiled_docs), "doc_id", "left"
        )
        result = verify_batch(struct("tiles", "alignments", "elected", "excerpts"))
        return persist(candidate_docs.select(*ROW_KEY, inline(array(result))))


def _find_required_tiles(candidates: DataFrame, run_length: int) -> DataFrame:
    """Return the tiles of other documents that each text aligns with, padded by one run on each side."""
    alignments = candidates.select("doc_id", inline("alignments")).where(
        "source < doc_id"
    )
    first_tile, last_tile = (
        floor(greatest(position + col("shift"), lit(0)) / TILE_WORDS).cast("int")
        for position in (col("first") - run_length, col("last") + 2 * run_length)
    )
    tile = explode(sequence(first_tile, last_tile)).alias("tile")
    return alignments.select("doc_id", "source", tile).distinct()


def _fetch_excerpts(required_tiles: DataFrame, tiled_docs: DataFrame) -> DataFrame:
    """Collect the source ``excerpts`` for each text. Their size is bounded by that text's length."""
    join_keys = ["source", "tile"]
    tiles = tiled_docs.select(
        col("doc_id").alias("source"),
        "text_key",
        posexplode("tiles").alias("tile", "hashes"),
    )
    tile_lookup = (
        required_tiles.groupBy(*join_keys)
        .agg(count("*").alias("n_rows"))
        .join(tiles, join_keys)
    )
    excerpts = settle(earliest(tile_lookup, join_keys, "text_key").drop("text_key"))
    joined = join_group_lookup(required_tiles, excerpts, join_keys, "excerpt").where(
        isnotnull("excerpt")
    )
    excerpt = struct(*join_keys, "excerpt.hashes")
    return joined.groupBy("doc_id").agg(collect_list(excerpt).alias("excerpts"))


def _count_covered_positions(ranges: Column) -> Column:
    """Count the positions covered by the union of ``ranges``."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reached"], span["end"])
        newly_covered = max_end - greatest(acc["reached"], span["start"])
        return struct(
            max_end.alias("reached"), (acc["count"] + newly_covered).alias("count")
        )

    initial = struct(lit(0).alias("reached"), lit(0).alias("count"))
    return aggregate(sort_array(ranges), initial, add_span)["count"]
