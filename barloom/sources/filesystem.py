"""Helpers for small metadata files and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified, so it resolves to the same location on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. ``path`` must not already exist."""
    folder, _, name = path.rpartition("/")
    fs, temp_path = _get_fs_and_path(spark, unique_path(folder, f"_{name}"))
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, temp_path.toString(), path)


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staged file or directory ``draft`` to ``path``, which must not already exist."""
    (fs, source), (_, target) = _get_fs_and_path(spark, draft), _get_fs_and_path(
        spark, path
    )
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(path)


def unique_path(parent: str, label: str) -> str:
    """Return a unique path under ``parent``, named ``label`` plus a random suffix."""
    return f"{str(parent).rstrip('/')}/{label}-{uuid.uuid4().hex[:16]}"


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a unique directory path under ``parent`` and delete only that directory on exit."""
    folder = unique_path(parent, label)
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)
