"""Read and write sorted, sharded WARC archives with byte-for-byte reproducible output.

Records are globally sorted by URL and id. Spark's range partitioner samples at random, so shard
bounds come from a deterministic, hash-based sample weighted by record size instead. This also
handles skew: a host with a third of the pages spans a third of the shards. Payloads are shuffled
only once: revisits are detected from digests, and their marker rows sort just before their pages.

Each task writes to a temporary file and renames it on completion. Final names include a content
digest, so task retries are idempotent. Committing the manifest publishes the archive. Readers only
open files listed in the manifest, so a failed run leaves the previous archive intact.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    get,
    isnotnull,
    isnull,
    lit,
    lpad,
    octet_length,
    sha2,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barloom.llm.expressions import nested_literal
from barloom.llm.warc_format import Page, decode_records, encode_record
from barloom.operators.keyed import link_duplicates_to_earliest
from barloom.sources import filesystem
from barloom.sources.scratch import settle, workspace
from barloom.sources.text_files import resolve_filesystem
from barloom.sources.versioned import read_stored_table, overwrite_table

MAX_SHARDS = 10_000

_SAMPLES_PER_SHARD = 16
_SORTED_URL_CHARS = 200
_HEADER_BYTES = 600
_BATCH_BYTES = 16 << 20
_RECORD_KEY = ("sort_key", "digest", "url")

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
    }
)


@dataclass(frozen=True)
class WarcLayout:
    """Writer settings that, together with the input pages, fully determine an archive's bytes.

    The writer rolls over to a new file after the record that brings the compressed size to
    ``file_bytes``. There is one shard per ``shard_bytes`` of uncompressed data, clamped between
    ``min_shards`` and ``MAX_SHARDS``. Each shard is written by a single task.
    """

    date: str = "1970-01-01T00:00:00Z"
    file_bytes: int = 1_000_000_000
    shard_bytes: int = 8_000_000_000
    min_shards: int = 24
    min_revisit_bytes: int = 100
    compression_level: int = 6


def write_warc(
    pages: DataFrame, path: str, layout: WarcLayout = WarcLayout()
) -> DataFrame:
    """Write (``page_id``, ``url``, ``html``) rows as WARC under ``path`` and return the manifest.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest id gets a response record and
    the rest get revisit records. Duplicate rows each get a record of the same type, a row with a
    null id is always a response, and a null or empty URL is written as ``about:blank``. Other
    columns are ignored. Empty input produces no WARC files.
    """
    spark = pages.sparkSession
    root = filesystem.qualify_path(spark, path)
    records = _prepare_records(pages)
    with workspace(spark), filesystem.temporary_folder(
        spark, root, "_drafts"
    ) as staging_dir:
        index = settle(
            records.withColumn("size", octet_length("payload")).drop("payload")
        )
        bounds = _compute_shard_bounds(index, layout)
        revisit_markers = _find_revisits(index, layout.min_revisit_bytes)
        sorted_df = (
            records.unionByName(revisit_markers, allowMissingColumns=True)
            .withColumn("shard", _bisect_right(bounds, col("sort_key")))
            .repartitionById(len(bounds) + 1, "shard")
            .sortWithinPartitions(*_RECORD_KEY, isnull("original"))
        )
        for folder in (staging_dir, f"{root}/archives"):
            filesystem.make_folder(spark, folder)
        write_partition = partial(
            _write_shards, staging_dir, f"{root}/archives", layout
        )
        return overwrite_table(
            sorted_df.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA)),
            f"{root}/manifest",
        )


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the records of the latest archive committed by ``write_warc``.

    The columns are the fields of ``warc_format.Record`` plus the source ``file``; ``payload`` is
    included only if ``payloads`` is true. Each record is validated against its digests, and each
    file against the size and record count in the manifest. Any mismatch fails the job.
    """
    root = filesystem.qualify_path(spark, path)
    manifest = read_stored_table(spark, f"{root}/manifest")
    schema = (
        _RECORD_SCHEMA.append(pa.field("payload", pa.binary()))
        if payloads
        else _RECORD_SCHEMA
    )
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        partial(_read_files, f"{root}/archives", schema), from_arrow_schema(schema)
    )


def _prepare_records(pages: DataFrame) -> DataFrame:
    page_id = col("page_id").cast("long")
    payload = coalesce(col("html"), lit("")).cast("binary")
    url_prefix = substring(coalesce(col("url"), lit("")), 1, _SORTED_URL_CHARS)
    sort_key = concat_ws(
        " ", url_prefix, coalesce(lpad(F.hex(page_id), 16, "0"), lit("none"))
    )
    return pages.select(
        sort_key.alias("sort_key"),
        sha2(payload, 256).alias("digest"),
        "url",
        page_id.alias("page_id"),
        payload.alias("payload"),
    )


def _find_revisits(index: DataFrame, min_bytes: int) -> DataFrame:
    candidates = index.where((col("size") >= min_bytes) & isnotnull("page_id"))
    duplicates = link_duplicates_to_earliest(
        candidates, ["digest"], Page._fields
    ).where("page_id > earliest.page_id")
    return duplicates.select(*_RECORD_KEY, col("earliest").alias("original"))


def _compute_shard_bounds(index: DataFrame, layout: WarcLayout) -> list[str]:
    """Compute range partition bounds for shards of similar byte size from a bounded sample."""
    weight = col("size").cast("long") + _HEADER_BYTES
    total_bytes = index.agg(F.sum(weight)).first()[0] or 1
    n_shards = min(
        max(math.ceil(total_bytes / layout.shard_bytes), layout.min_shards), MAX_SHARDS
    )
    priority = shiftrightunsigned(xxhash64(*_RECORD_KEY), 1) / weight
    sample = (
        index.orderBy(priority, "sort_key")
        .select("sort_key")
        .take(n_shards * _SAMPLES_PER_SHARD)
    )
    keys = sorted(row["sort_key"] for row in sample)
    return list(dict.fromkeys(keys[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD]))


def _bisect_right(bounds: list[str], key: Column) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``key`` using binary search."""

    def search_step(acc: Column, stride: Column) -> Column:
        bound = get(nested_literal(bounds, "array<string>"), acc + stride - 1)
        return when(bound <= key, acc + stride).otherwise(acc)

    strides = [1 << power for power in range(len(bounds).bit_length(), -1, -1)]
    return aggregate(lit(strides), lit(0), search_step)


def _write_shards(
    drafts: str, archives: str, layout: WarcLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (fs, drafts), (_, archives) = resolve_filesystem(drafts), resolve_filesystem(
        archives
    )
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        records = _encode_records(shard_rows, layout)
        for file_index, first_record in enumerate(records):
            temp_path = f"{drafts}/{uuid.uuid4().hex}"
            digest = hashlib.sha256()
            n_records = 0
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    digest.update(record)
                    n_records, n_bytes = n_records + 1, file.tell()
                    if n_bytes >= layout.file_bytes:
                        break
            file_name = (
                f"{shard:05d}-{file_index:05d}-{digest.hexdigest()[:16]}.warc.gz"
            )
            fs.move(temp_path, f"{archives}/{file_name}")
            yield pa.record_batch(
                [[file_name], [n_records], [n_bytes], [digest.hexdigest()]],
                _MANIFEST_SCHEMA,
            )


def _encode_records(rows: Iterable[dict], layout: WarcLayout) -> Iterator[bytes]:
    for _, group in groupby(rows, itemgetter(*_RECORD_KEY)):
        original, occurrence = None, 0
        for row in group:
            if row["original"]:
                original = Page(**row["original"])
                continue
            page = Page(row["page_id"], row["url"])
            level = layout.compression_level
            yield encode_record(
                page, row["payload"], original, occurrence, layout.date, level
            )
            occurrence += 1


def _read_files(
    archives: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, archives = resolve_filesystem(archives)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        rows, buffered_bytes, n_records = [], 0, 0
        with fs.open_input_file(f"{archives}/{entry['file']}") as file:
            for n_records, record in enumerate(decode_records(file), 1):
                rows.append({**record._asdict(), "file": entry["file"]})
                buffered_bytes += len(record.payload or b"") + _HEADER_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
            if (n_records, file.size()) != (entry["n_records"], entry["n_bytes"]):
                raise ValueError(f"{entry['file']} doesn't match the manifest")
        yield pa.RecordBatch.from_pylist(rows, schema)
