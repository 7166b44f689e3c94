"""Detect near-duplicate documents by comparing SimHash fingerprints on bit planes.

Fingerprints are deduplicated first, so exact copies add no search cost. The bits are split into
``radius + 1`` blocks. Two fingerprints within the Hamming radius must agree on a whole block, so
only those that share a block's value are compared. Buckets that are too large for one task are
split recursively in the same way, on the bits that still vary within them. No matches are missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    asc_nulls_last,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from barloom.llm.arrays import iter_batch_slices
from barloom.llm.bit_slices import BITS, to_bit_matrix, find_bucket_roots
from barloom.llm.expressions import text_or_empty
from barloom.llm.frames import apply_findings, row_key_columns
from barloom.operators.components import connected_components
from barloom.operators.keyed import earliest, join_group_lookup
from barloom.sources.scratch import settle, workspace

SHINGLE_WORDS = 3
RADIUS = 2
MAX_BUCKET_SIZE = 16_384
SEED = 42

_FINGERPRINTS_PER_BATCH = 1 << 15


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the unsigned SimHash of UTF-8 text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased, and every occurrence of a shingle counts. A text with fewer than ``shingle_words``
    words is treated as one shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    majority = to_bit_matrix(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int.from_bytes(np.packbits(majority, bitorder="little"), "little")


def label_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add a signed ``fingerprint`` and a near-duplicate ``component_id`` to ``docs``.

    Fingerprints are linked if their Hamming distance is at most ``radius``, and ``component_id`` is
    the smallest ``doc_id`` in the connected component. Null, empty and blank texts have fingerprint
    zero and are linked as usual. All rows are returned, including duplicates. Rows with a null id
    are also linked; a component with only null ids has a null ``component_id``.
    ``max_bucket`` limits the bucket size compared in one task and does not affect the result.
    """
    components = _assign_components(docs, shingle_words, radius, max_bucket)
    return apply_findings(
        docs,
        components,
        fingerprint=col("fingerprint"),
        component_id=col("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each ``label_near_duplicates`` component.

    Null ids sort last, ties on id are broken by text hash, and only one copy of a duplicate row is
    kept.
    """
    components = _assign_components(docs, shingle_words, radius, max_bucket)
    representatives = earliest(
        components, ["root"], asc_nulls_last("doc_id"), "text_key"
    )
    # Plain, non-null join keys let the deduplication reuse the join's shuffle.
    join_keys = ["text_key", "id_key"]
    id_key = xxhash64("doc_id").alias("id_key")
    packed = docs.select(*row_key_columns(), struct("*").alias("doc")).select(
        "text_key", id_key, "doc"
    )
    retained_docs = packed.join(
        representatives.select("text_key", id_key), join_keys, "semi"
    )
    return earliest(retained_docs, join_keys, "id_key").select("doc.*")


def link_fingerprints(
    fingerprints: DataFrame, radius: int = RADIUS, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges give the same connected components as linking every pair within ``radius``.
    """
    if not 0 <= radius < BITS or max_bucket < 2**radius:
        raise ValueError(
            "radius must be from 0 to 63, and max_bucket at least 2 ** radius"
        )
    buckets = reduce(
        DataFrame.unionByName,
        _iter_bounded_buckets(fingerprints, radius + 1, max_bucket),
    )
    by_bucket = buckets.groupBy("bucket").agg(
        collect_list("fingerprint").alias("prints")
    )
    return by_bucket.select("prints").mapInArrow(
        partial(_compare_buckets, radius), "a long, b long"
    )


def _iter_bounded_buckets(
    fingerprints: DataFrame, n_blocks: int, max_bucket: int
) -> Iterator[DataFrame]:
    """Yield the members of buckets with 2 to ``max_bucket`` fingerprints, one split level at a time."""
    [initial_masks] = (
        fingerprints.sparkSession.range(1)
        .select(_split_mask_round_robin(lit(-1), n_blocks))
        .first()
    )
    to_split = fingerprints.select(
        "fingerprint", lit(0).alias("bucket"), lit(initial_masks).alias("masks")
    )
    bucket_key = xxhash64("bucket", "mask", col("fingerprint").bitwiseAND(col("mask")))
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    masks = when(
        col("n_rows") > max_bucket, _split_mask_round_robin(col("varying"), n_blocks)
    )
    while True:
        exploded = to_split.withColumn("mask", explode("masks"))
        members = exploded.select("fingerprint", bucket_key.alias("bucket"))
        sizes = members.groupBy("bucket").agg(count("*").alias("n_rows"), varying_bits)
        sizes = settle(
            sizes.filter("n_rows > 1").select("bucket", "n_rows", masks.alias("masks"))
        )
        bucketed = join_group_lookup(members, sizes, ["bucket"], "size").filter(
            isnotnull("size")
        )
        bucketed = settle(bucketed.select("fingerprint", "bucket", "size.masks"))
        yield bucketed.filter(isnull("masks"))
        to_split = bucketed.filter(isnotnull("masks"))
        if to_split.isEmpty():
            return


def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, max_bucket: int
) -> DataFrame:
    """Return the ``fingerprint``, ``root`` and ``component_id`` for each ``ROW_KEY``.

    ``root`` is the component's smallest fingerprint, and ``component_id`` its smallest ``doc_id``.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        hashes = [compute_simhash(text.as_py(), shingle_words) for text in texts]
        return pa.array(np.array(hashes, np.uint64).view(np.int64))

    with workspace(docs.sparkSession) as persist:
        fingerprint = simhash(text_or_empty().cast("binary")).alias("fingerprint")
        hashed_docs = settle(docs.select(*row_key_columns(), fingerprint).distinct())
        min_doc_id = F.min("doc_id").alias("doc_id")
        n_rows = count("*").alias("n_rows")
        fingerprints = settle(
            hashed_docs.groupBy("fingerprint").agg(min_doc_id, n_rows)
        )
        roots = connected_components(
            link_fingerprints(fingerprints, radius, max_bucket)
        )
        with_roots = fingerprints.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        with_roots = settle(
            with_roots.withColumn("root", coalesce("root", "fingerprint"))
        )
        components = settle(
            with_roots.groupBy("root").agg(min_doc_id, n_rows).filter("n_rows > 1")
        )
        component_id = coalesce("group.doc_id", "doc_id").alias("component_id")
        labels = join_group_lookup(with_roots, components, ["root"], "group")
        labels = settle(labels.select("fingerprint", "n_rows", "root", component_id))
        labelled_docs = join_group_lookup(hashed_docs, labels, ["fingerprint"], "group")
        return persist(
            labelled_docs.select(
                *hashed_docs.columns, "group.root", "group.component_id"
            )
        )


def _split_mask_round_robin(mask: Column, n_blocks: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``n_blocks`` masks.

    Because the blocks interleave, any small group of bit planes includes bits that vary within a
    bucket, so distant fingerprints are pruned early.
    """
    single_bit_masks = lit([1 << bit for bit in range(BITS - 1)] + [-(1 << BITS - 1)])
    set_bits = F.filter(single_bit_masks, lambda bit: mask.bitwiseAND(bit) != 0)

    def build_block_mask(block: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, i: i % n_blocks == block)
        return aggregate(
            block_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(lit(list(range(n_blocks))), build_block_mask)


def _compare_buckets(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["prints"].value_lengths().to_numpy()
        for batch_slice in iter_batch_slices(sizes, _FINGERPRINTS_PER_BATCH):
            fingerprints = batch["prints"][batch_slice].flatten().to_numpy()
            roots = fingerprints[
                find_bucket_roots(
                    fingerprints.view(np.uint64), sizes[batch_slice], radius
                )
            ]
            is_linked = roots != fingerprints
            yield pa.record_batch({"a": fingerprints[is_linked], "b": roots[is_linked]})
