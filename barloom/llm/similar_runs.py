"""Exact similarity search for runs of shingles across text segments, using prefix filtering.

Shingles are ordered by frequency. Two similar runs differ in only a few shingles, so their rarest
shared shingle falls within a short prefix of both (Xiao, Wang, Lin and Yu, 2008). Only segments
that share a prefix shingle are compared, so a frequent phrase alone produces no candidate pairs.

Each run is compared with its candidates, earliest first and in growing batches, until one matches
or none remain. A large group of duplicates therefore costs about one comparison per copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from barloom.llm.frames import ROW_KEY
from barloom.llm.passages import (
    VERIFICATION_TYPE,
    PassageMatchConfig,
    merge_matching_runs,
    encode_run_mask,
)
from barloom.operators.keyed import first_n_per_key, join_group_lookup
from barloom.sources.scratch import settle, workspace

# Each pass multiplies the candidate limit by this factor. It does not affect which runs match.
_GROWTH_FACTOR = 8
# Prevents rounding errors from excluding a pair that is exactly at the similarity threshold.
_EPSILON = 1e-6

_GROUP_COLUMNS = ["shingle", "size", "room"]
_PREFIX_SCHEMA = pa.schema(
    dict.fromkeys(
        ["stretch", "doc_id", *_GROUP_COLUMNS, "runs", "own_room"], pa.int64()
    )
)
_MATCHES_TYPE = pa.struct(
    [VERIFICATION_TYPE.field("passages"), ("matched", pa.int64())]
)


def find_similar_runs(segments: DataFrame, rule: PassageMatchConfig) -> list[DataFrame]:
    """Return DataFrames of passages for unmatched runs that match a run in an earlier document.

    ``segments`` must have the ``ROW_KEY`` and the fields of the ``stretches`` returned by
    ``passages.verify_candidates``. The results are materialized in the caller's workspace.
    """
    segments = segments.withColumn("stretch", xxhash64(*ROW_KEY, "start"))
    prefix_index = _build_prefix_index(segments, rule)
    probes = prefix_index.where("runs != 0").select(
        "stretch",
        "doc_id",
        "shingle",
        col("size").alias("own_size"),
        "own_room",
        "runs",
    )
    results, prev_max_rank = [], 0
    while True:
        max_rank = max(prev_max_rank * _GROWTH_FACTOR, 2)
        with workspace(segments.sparkSession) as persist:
            probes = persist(
                _join_candidates(probes, prefix_index, prev_max_rank, max_rank)
            )
            if probes.isEmpty():
                return results
            matches = persist(_find_matches(probes, segments, rule))
        results.append(matches.select(*ROW_KEY, inline("passages")))
        matched_runs = matches.groupBy("stretch").agg(
            bit_or("matched").alias("matched")
        )
        remaining_runs = col("runs").bitwiseAND(
            bitwise_not(coalesce("matched", lit(0)))
        )
        probes = probes.where("may_have_more").join(matched_runs, "stretch", "left")
        probes = probes.withColumn("runs", remaining_runs).where("runs != 0")
        probes = probes.drop("partners", "may_have_more", "matched")
        prev_max_rank = max_rank


def _build_prefix_index(segments: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Index each segment by every ``shingle`` that could be the rarest one a run shares with a match.

    Among the segment's runs with that shingle in their prefix, ``size`` is the minimum distinct
    shingle count, and ``room`` is the maximum count a matching run can have. ``runs`` is a bitmask
    of those still unmatched, and ``own_room`` is the same maximum over only the unmatched runs.
    """
    occurrences = segments.select(
        "stretch", "doc_id", posexplode("shingles").alias("at", "shingle")
    )
    counts = occurrences.groupBy("shingle").agg(
        count("*").alias("n_rows"), (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    with workspace(segments.sparkSession) as persist:
        shared_counts = settle(counts.where("shared").drop("shared"))
        with_counts = join_group_lookup(
            occurrences.drop("doc_id"), shared_counts, ["shingle"], "count"
        )
        with_counts = with_counts.where(isnotnull("count"))
        counts_by_segment = with_counts.groupBy("stretch").agg(
            collect_list(struct("at", "count.n_rows")).alias("counts")
        )
        index_input = segments.join(counts_by_segment, "stretch").select(
            "stretch", "doc_id", "unmatched", "shingles", "counts.at", "counts.n_rows"
        )
        return persist(
            index_input.mapInArrow(
                partial(_iter_prefix_batches, rule), from_arrow_schema(_PREFIX_SCHEMA)
            )
        )


def _join_candidates(
    probes: DataFrame, prefix_index: DataFrame, prev_max_rank: int, max_rank: int
) -> DataFrame:
    """Join probes to candidate ``partners`` from earlier documents that pass the size filter.

    Only ranks in ``(prev_max_rank, max_rank]`` are considered. Probes with no candidates are dropped.
    """
    probe_counts = probes.groupBy("shingle").agg(count("*").alias("n_rows"))
    members = prefix_index.select("stretch", "doc_id", *_GROUP_COLUMNS)
    members = first_n_per_key(
        members, _GROUP_COLUMNS, ["doc_id", "stretch"], max_rank
    ).where(col("rank") > prev_max_rank)
    member = struct("stretch", "doc_id", "size", "room", "rank")
    groups = members.join(probe_counts, "shingle").groupBy("shingle", "n_rows")
    groups = settle(groups.agg(collect_list(member).alias("members")))
    candidates = F.filter(
        "group.members",
        lambda candidate: (candidate["doc_id"] < col("doc_id"))
        & (candidate["size"] <= col("own_room"))
        & (candidate["room"] >= col("own_size")),
    )
    joined = join_group_lookup(probes, groups, ["shingle"], "group").withColumn(
        "partners", candidates
    )
    return joined.where(size("partners") > 0).select(
        *probes.columns,
        col("partners.stretch").alias("partners"),
        array_contains("partners.rank", max_rank).alias("may_have_more"),
    )


def _find_matches(
    probes: DataFrame, segments: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Compare segments with their candidates, returning ``passages`` and a ``matched`` run bitmask."""

    @arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def compare(rows: pa.Array) -> pa.Array:
        return pa.array([_compare_runs(row, rule) for row in rows], _MATCHES_TYPE)

    pairs = settle(
        probes.select("stretch", explode("partners").alias("partner")).distinct()
    )
    sources = segments.select(col("stretch").alias("partner"), "doc_id", "shingles")
    source_lookup = (
        pairs.groupBy("partner")
        .agg(count("*").alias("n_rows"))
        .join(sources, "partner")
    )
    comparisons = join_group_lookup(pairs, settle(source_lookup), ["partner"], "source")
    run_masks = probes.groupBy("stretch").agg(bit_or("runs").alias("runs"))
    comparisons = comparisons.join(segments.join(run_masks, "stretch"), "stretch")
    result = compare(struct("start", "shingles", "runs", "source"))
    return comparisons.select(*ROW_KEY, "stretch", inline(array(result))).where(
        "matched != 0"
    )


def _iter_prefix_batches(
    rule: PassageMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = [
            chunk
            for segment in batch.to_struct_array()
            for chunk in _segment_prefix_columns(segment, rule)
        ]
        if chunks:
            yield pa.record_batch(list(np.concatenate(chunks, axis=1)), _PREFIX_SCHEMA)


def _segment_prefix_columns(
    segment: pa.StructScalar, rule: PassageMatchConfig
) -> Iterator[np.ndarray]:
    """Yield the ``_build_prefix_index`` columns for one segment, or nothing if it has no entries."""
    shingles, codes = np.unique(
        segment["shingles"].values.to_numpy(), return_inverse=True
    )
    counts = np.zeros_like(shingles)
    counts[codes[segment["at"].values.to_numpy()]] = segment["n_rows"].values.to_numpy()
    order = np.argsort(counts, kind="stable")
    membership = _run_membership_matrix(codes, order, rule.length)
    suffix_sizes = membership[:, ::-1].cumsum(axis=1)[:, ::-1]
    sizes = suffix_sizes[:, :1]
    # The overlap is at most ``suffix_sizes``, so a larger candidate would make the union too large.
    max_match_sizes = (
        suffix_sizes * (1 + 1 / rule.similarity) - sizes + _EPSILON
    ).astype(np.int64)
    in_prefix = (
        membership
        & (counts[order] > 0)
        & (suffix_sizes + _EPSILON >= rule.similarity * sizes)
    )
    if len(prefix_indices := np.flatnonzero(in_prefix.any(axis=0))):
        in_prefix = in_prefix[:, prefix_indices]
        max_match_sizes = max_match_sizes[:, prefix_indices]
        unmatched = (
            in_prefix
            & _decode_run_mask(segment["unmatched"].as_py(), len(in_prefix))[:, None]
        )
        yield np.stack(
            [
                np.full(len(prefix_indices), segment["stretch"].as_py()),
                np.full(len(prefix_indices), segment["doc_id"].as_py()),
                shingles[order[prefix_indices]],
                np.where(in_prefix, sizes, rule.length).min(axis=0),
                (in_prefix * max_match_sizes).max(axis=0),
                encode_run_mask(unmatched),
                (unmatched * max_match_sizes).max(axis=0),
            ]
        )


def _compare_runs(pair: pa.StructScalar, rule: PassageMatchConfig) -> tuple[list, int]:
    """Compare a segment's selected ``runs`` with every run of its ``source`` by Jaccard similarity."""
    probe_shingles, source_shingles = (
        segment["shingles"].values.to_numpy() for segment in (pair, pair["source"])
    )
    vocab = np.union1d(probe_shingles, source_shingles)
    a, b = (
        _run_membership_matrix(tokens, vocab, rule.length).astype(np.float32)
        for tokens in (probe_shingles, source_shingles)
    )
    intersection = np.einsum("ik,jk->ij", a, b).astype(float)
    similarity = (
        intersection / (a.sum(axis=1)[:, None] + b.sum(axis=1) - intersection)
    ).max(axis=1)
    similarity *= _decode_run_mask(pair["runs"].as_py(), len(similarity))
    offset = pair["start"].as_py()
    source_doc_id = pair["source"]["doc_id"].as_py()
    passages = [
        (offset + start, offset + end, source_doc_id, min_similarity)
        for start, end, min_similarity in merge_matching_runs(
            similarity, np.isin(probe_shingles, source_shingles), rule
        )
    ]
    return passages, int(encode_run_mask(similarity >= rule.similarity))


def _run_membership_matrix(
    tokens: np.ndarray, values: np.ndarray, length: int
) -> np.ndarray:
    """Return a boolean matrix marking which ``values`` occur in each run of ``length`` tokens."""
    cumulative_counts = np.zeros((len(tokens) + 1, len(values)), np.int32)
    np.cumsum(
        tokens[:, None] == values, axis=0, dtype=np.int32, out=cumulative_counts[1:]
    )
    return cumulative_counts[length:] > cumulative_counts[:-length]


def _decode_run_mask(mask: int, n_runs: int) -> np.ndarray:
    return (mask >> np.arange(n_runs, dtype=np.int64) & 1).astype(bool)
