"""Find the compact windows whose min-hash occurs in more than one document.

A corpus has one window for every few words, and nearly all are unique. Windows are therefore
shuffled as packed arrays, one per batch of texts and min-hash bucket, and only shared windows are
unpacked into rows. Each batch routes at most one window of a shared min-hash to that hash's bucket;
the rest are known duplicates and are salted across buckets. This prevents skew even when a passage
appears in a third of all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from barloom.llm.arrays import iter_batch_slices, find_equal_runs
from barloom.llm.compact_windows import (
    build_compact_windows,
    rehash,
    hash_shingles,
    hash_words,
)

_COLUMN_DTYPES = {
    "min_hash": "i8",
    "doc_id": "i8",
    "pivot": "i4",
    "before": "i2",
    "after": "i2",
}
_SCHEMA = "min_hash long, doc_id long, pivot int, before short, after short"
_PACKED_DTYPE = np.dtype([*_COLUMN_DTYPES.items(), ("shared", "?")])

_BYTES_PER_BATCH = 4 << 20
_BYTES_PER_BUCKET = 8 << 20


def find_shared_windows(
    texts: DataFrame, shingle_words: int, length: int, n_hashes: int
) -> DataFrame:
    """Return the windows shared across documents, using ``n_hashes`` hash functions.

    ``texts`` must have ``doc_id`` and binary ``text``. Each output row has the ``min_hash``, the
    ``doc_id``, the ``pivot`` position, and the window's extent ``before`` and ``after`` the pivot.
    Extents are capped at ``length - 1``, the most that a run containing the pivot can use.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(total_bytes // _BYTES_PER_BUCKET, 4 * n_partitions)
    pack = partial(_pack_windows, shingle_words, length, n_hashes, n_buckets)
    packed = texts.select("doc_id", "text").mapInArrow(
        pack, "bucket long, windows binary"
    )
    return packed.groupBy("bucket").applyInArrow(_filter_shared, _SCHEMA)


def _pack_windows(
    shingle_words: int,
    length: int,
    n_hashes: int,
    n_buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in iter_batch_slices(
            pc.binary_length(batch["text"]).to_numpy(), _BYTES_PER_BATCH
        ):
            windows = np.concatenate(
                list(_iter_windows(batch[batch_slice], shingle_words, length, n_hashes))
            )
            windows, representative_indices = _mark_shared(windows)
            needs_salt = windows["shared"].copy()
            needs_salt[representative_indices] = False
            bucket = (
                windows["min_hash"] + needs_salt * np.arange(len(windows))
            ) % n_buckets
            order = np.argsort(bucket, kind="stable")
            starts, counts = find_equal_runs(bucket[order])
            payloads = [
                windows[order[start : start + n]].tobytes()
                for start, n in zip(starts, counts)
            ]
            yield pa.record_batch(
                {
                    "bucket": bucket[order[starts]],
                    "windows": pa.array(payloads, pa.binary()),
                }
            )


def _iter_windows(
    batch: pa.RecordBatch, shingle_words: int, length: int, n_hashes: int
) -> Iterator[np.ndarray]:
    shingles_by_text = [
        hash_shingles(hash_words(text.as_py()), shingle_words) for text in batch["text"]
    ]
    tokens = np.concatenate(shingles_by_text)
    sizes = np.array([len(shingles) for shingles in shingles_by_text])
    for hash_index in range(n_hashes):
        nodes = build_compact_windows(rehash(tokens, hash_index), sizes, length)
        windows = np.zeros(len(nodes.text), _PACKED_DTYPE)
        windows["min_hash"] = nodes.min_hash.view(np.int64)
        windows["doc_id"] = batch["doc_id"].to_numpy()[nodes.text]
        windows["pivot"] = nodes.pivot
        windows["before"] = np.minimum(nodes.pivot - nodes.left, length - 1)
        windows["after"] = np.minimum(nodes.right - nodes.pivot, length - 1)
        yield windows


def _mark_shared(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Set ``shared`` on windows whose min-hash occurs in multiple documents.

    Return the marked copy and the index of one representative window per min-hash.
    """
    order = np.argsort(windows["min_hash"])
    starts, counts = find_equal_runs(windows["min_hash"][order])
    doc_ids = windows["doc_id"][order]
    is_shared = windows["shared"][order] | (
        doc_ids != np.repeat(doc_ids[starts], counts)
    )
    marked = windows.copy()
    marked["shared"][order] = np.repeat(
        np.logical_or.reduceat(is_shared, starts), counts
    )
    return marked, order[starts]


def _filter_shared(parcels: pa.Table) -> pa.Table:
    windows, _ = _mark_shared(
        np.frombuffer(b"".join(parcels["windows"].to_pylist()), _PACKED_DTYPE)
    )
    return pa.table({name: windows[name][windows["shared"]] for name in _COLUMN_DTYPES})
