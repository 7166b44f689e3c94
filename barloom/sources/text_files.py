"""Read and write directories of individually named files on the executors.

Spark's built-in file sources don't suit a file-per-ticker layout: its writers generate their own
file names, and its readers skip zero-byte files and names that start with ``_`` or ``.``.
Tasks access files through ``pyarrow.fs``, which supports shared mounts, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import posixpath
import shutil
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    xxhash64,
)

from barloom.sources import filesystem

_DRAFTS = "_drafts"
_BATCH_BYTES = 16 << 20
_LISTING = pa.schema({"path": pa.string(), "size": pa.int64()})

Batches = Iterator[pa.RecordBatch]


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List files recursively as (relative ``path``, ``size``). Empty if ``root`` does not exist."""
    root = filesystem.qualify_path(spark, root)
    names = [
        name
        for name in filesystem.list_names(spark, root)
        if not name.startswith(_DRAFTS)
    ]
    parallelism = spark.sparkContext.defaultParallelism
    entry = get(lit(names).cast("array<string>"), col("id").cast("int"))
    return (
        spark.range(0, len(names), numPartitions=max(1, min(parallelism, len(names))))
        .select(entry.alias("name"))
        .mapInArrow(partial(_list_files, root), "path string, size bigint")
    )


def with_contents(files: DataFrame, root: str) -> DataFrame:
    """Add the ``content`` of each ``path`` under ``root``, or null if the file cannot be read.

    Spark pushes down filters on the other columns, so filtered-out files are never opened.
    """
    spark = files.sparkSession
    root = filesystem.qualify_path(spark, root)

    @arrow_udf("binary")
    def read(paths: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _read_contents(root, paths)

    partitioned = files.repartition(spark.sparkContext.defaultParallelism, "path")
    return partitioned.withColumn("content", read("path"))


def list_files_with_contents(spark: SparkSession, root: str) -> DataFrame:
    """Return the output of ``list_files`` with an added ``content`` column."""
    return with_contents(list_files(spark, root), root)


def read_file(spark: SparkSession, path: str) -> DataFrame:
    """Read one file as a (``path``, ``content``) row without listing its directory."""
    folder, _, name = filesystem.qualify_path(spark, path).rpartition("/")
    files = spark.range(1).select(lit(name).alias("path"))
    return with_contents(files, f"{folder}/").withColumn("path", lit(path))


def copy_files(files: DataFrame, root: str) -> None:
    """Write each ``content`` to ``root/<path>`` byte for byte, replacing files via rename."""
    root = filesystem.qualify_path(files.sparkSession, root)
    with filesystem.temporary_folder(files.sparkSession, root, _DRAFTS) as staging_dir:
        copy = partial(_copy_contents, staging_dir, root)
        copied = files.select("path", "content").mapInArrow(copy, "path string")
        copied.write.format("noop").mode("append").save()


def write_files(
    df: DataFrame, root: str, order_by: Sequence[str], line: Column, header: str = ""
) -> None:
    """Write each row as a ``line`` of the UTF-8 file ``root/<path>``, sorted by ``order_by``.

    Only the named files are replaced, each via rename, so readers never see a partial file. Lines
    are range-partitioned: a very large file is sorted and written as part files by multiple tasks,
    and the parts are then concatenated byte for byte. Tasks are safe to retry at any point.
    """
    spark = df.sparkSession
    root = filesystem.qualify_path(spark, root)
    header_bytes = f"{header}\n".encode() if header else b""
    # Paths share long prefixes, so sorting is much faster with the path hash as the first key.
    sort_keys = ["_file", "path", *order_by]
    with filesystem.temporary_folder(spark, root, _DRAFTS) as staging_dir:
        part_files = (
            df.withColumn("_file", xxhash64("path"))
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("path", line.alias("line"))
            .mapInArrow(
                partial(_write_part_files, staging_dir, header_bytes),
                "path string, piece string",
            )
        )
        committed = (
            part_files.repartition(spark.sparkContext.defaultParallelism, "path")
            .groupBy("path")
            .agg(sort_array(collect_list("piece")).alias("pieces"))
            .mapInArrow(partial(_commit_files, root, len(header_bytes)), "path string")
        )
        committed.write.format("noop").mode("append").save()


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and path, for use on executors."""
    scheme, _, location = uri.partition(":")
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    return FileSystem.from_uri(f"{scheme}:{quote(location, safe='/:@')}")


def _list_files(root: str, batches: Batches) -> Batches:
    fs, base = resolve_filesystem(root)
    for batch in batches:
        for name in batch["name"].to_pylist():
            entry = fs.get_file_info(f"{base}/{name}")
            selector = FileSelector(entry.path, allow_not_found=True, recursive=True)
            file_infos = [entry] if entry.is_file else fs.get_file_info(selector)
            sizes = {
                file.path[len(base) + 1 :]: file.size
                for file in file_infos
                if file.is_file and f"/{_DRAFTS}-" not in file.path[len(base) :]
            }
            yield pa.record_batch([list(sizes), list(sizes.values())], _LISTING)


def _read_contents(root: str, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    fs, base = resolve_filesystem(root)
    for paths in batches:
        contents, buffered_bytes = [], 0
        for file_count, path in enumerate(paths.to_pylist(), 1):
            try:
                with fs.open_input_file(f"{base}/{path}") as file:
                    contents.append(file.read())
            except OSError:
                contents.append(None)
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= _BATCH_BYTES or file_count == len(paths):
                yield pa.array(contents, pa.binary())
                contents, buffered_bytes = [], 0


def _copy_contents(drafts: str, root: str, batches: Batches) -> Batches:
    (fs, drafts), (_, base) = resolve_filesystem(drafts), resolve_filesystem(root)
    for batch in batches:
        targets = [f"{base}/{path}" for path in batch["path"].to_pylist()]
        for folder in {drafts, *map(posixpath.dirname, targets)}:
            fs.create_dir(folder)
        for target, content in zip(targets, batch["content"]):
            if not content.is_valid:
                raise OSError(f"the source of {target} could not be read")
            temp_path = f"{drafts}/{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as file:
                file.write(content.as_py())
            fs.move(temp_path, target)
        yield batch.select(["path"])


def _group_lines_by_path(batches: Batches) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield (path, newline-joined lines) for each run of rows with the same path in a batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["path"])
        lines = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], batch["line"])
        texts = pc.binary_join(lines, pa.scalar("\n", batch["line"].type))
        yield from zip(runs.values.to_pylist(), (text.as_buffer() for text in texts))


def _write_part_files(drafts: str, opening: bytes, batches: Batches) -> Batches:
    """Write one part file per output path in this partition. Part paths sort by partition ID."""
    fs, base = resolve_filesystem(drafts)
    task_dir = f"{base}/{TaskContext.get().partitionId():010d}-{uuid.uuid4().hex}"
    fs.create_dir(task_dir)
    parts = []
    for path, blocks in groupby(_group_lines_by_path(batches), key=itemgetter(0)):
        part_path = f"{task_dir}/{len(parts)}"
        with fs.open_output_stream(part_path) as file:
            file.write(opening)
            for _, block in blocks:
                file.write(block)
                file.write(b"\n")
        parts.append({"path": path, "piece": part_path})
    yield pa.RecordBatch.from_pylist(
        parts, pa.schema({"path": pa.string(), "piece": pa.string()})
    )


def _merge_part_files(fs: FileSystem, parts: list[str], opening_size: int) -> str:
    merged_path = f"{parts[0]}-{uuid.uuid4().hex}"
    with fs.open_output_stream(merged_path) as file:
        for index, part_path in enumerate(parts):
            with fs.open_input_file(part_path) as source:
                source.seek(opening_size if index else 0)
                shutil.copyfileobj(source, file, _BATCH_BYTES)
    return merged_path


def _commit_files(root: str, opening_size: int, batches: Batches) -> Batches:
    fs, base = resolve_filesystem(root)
    for batch in batches:
        targets = [f"{base}/{path}" for path in batch["path"].to_pylist()]
        for folder in set(map(posixpath.dirname, targets)):
            fs.create_dir(folder)
        for target, parts in zip(targets, batch["pieces"].to_pylist()):
            temp_path = (
                parts[0]
                if len(parts) == 1
                else _merge_part_files(fs, parts, opening_size)
            )
            try:
                fs.move(temp_path, target)
            except OSError:
                # An earlier attempt of this task may have already moved the temporary file.
                file_types = [
                    info.type for info in fs.get_file_info([temp_path, target])
                ]
                if file_types != [FileType.NotFound, FileType.File]:
                    raise
        yield batch.select(["path"])
