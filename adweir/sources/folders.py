"""File operations on any Hadoop-compatible file system.

Only paths owned (created) by this process can be deleted. Paths supplied by a caller or left by an
earlier run are never deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession

_owned_paths: set[str] = set()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder. Raise if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).isDirectory()


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically. Raise ``FileExistsError`` if it already exists."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = reserve_path(hadoop_path.getParent().toString(), "_pending")
    _, temp_hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = filesystem.create(temp_hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if filesystem.exists(hadoop_path) or not filesystem.rename(
        temp_hadoop_path, hadoop_path
    ):
        remove_owned_paths(spark, lambda owned_path: owned_path == temp_path)
        raise FileExistsError(path)
    _owned_paths.add(path)


def reserve_path(parent: str, prefix: str) -> str:
    """Generate a unique path under ``parent`` and register it as owned by this run."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    _owned_paths.add(path)
    return path


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a new folder under ``parent`` that is deleted when the application exits."""
    path = reserve_path(qualify_path(spark, parent), prefix)
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return path


def list_data_paths(spark: SparkSession, path: str) -> list[str]:
    """List a folder's data files or partitions, marking them as owned if the folder is owned."""
    data_paths = [
        f"{path}/{name}"
        for name in children(spark, path)
        if not name.startswith(("_", "."))
    ]
    if is_owned_path(path):
        _owned_paths.update(data_paths)
    return data_paths


def list_partitions(spark: SparkSession, path: str) -> dict[str, str]:
    """Return a mapping from partition value to partition folder."""
    return {
        folder.rpartition("=")[2]: folder for folder in list_data_paths(spark, path)
    }


def get_ancestor_folders(paths: Iterable[str]) -> set[str]:
    """Return all ancestor folders of the given paths."""
    return {
        path[:end] for path in paths for end, char in enumerate(path) if char == "/"
    }


def is_owned_path(path: str) -> bool:
    """Return whether this run created ``path`` and has not deleted it."""
    return path in _owned_paths


def remove_owned_paths(spark: SparkSession, predicate: Callable[[str], bool]) -> None:
    """Delete the files and folders owned by this run that match ``predicate``."""
    for path in filter(predicate, sorted(_owned_paths)):
        filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
        filesystem.delete(hadoop_path, True)
        _owned_paths.discard(path)
