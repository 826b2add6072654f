"""File listing for a landing bucket: a folder on a shared disk, HDFS or an object store.

A listing contains only metadata. Tasks read files directly from the bucket, after those already in
the ledger have been filtered out. Files are never copied to local disk.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from adweir.schema import LANDING_SCHEMA
from adweir.sources import folders, parquet, unpack
from adweir.sources.scratch import materialize

cloudpickle.register_pickle_by_value(unpack)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY_SCHEMA = pa.schema(
    {
        "object_name": pa.string(),
        "uploaded_at": pa.timestamp("us"),
        "size_bytes": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
_ENTRIES_PER_BATCH = 10_000

# Folder levels to distribute across tasks before each task lists its subtrees recursively.
_PARALLEL_LISTING_DEPTH = 4


def open_landing(spark: SparkSession, location: str) -> DataFrame:
    """Read a .parquet location as a table of file contents; otherwise list it as a bucket."""
    if not _is_table(location):
        return list_bucket(spark, location)
    return parquet.ensure_min_partitions(
        parquet.read(spark, [location], LANDING_SCHEMA), "object_name"
    )


def watch_landing(
    spark: SparkSession, location: str
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return a stream and a function that maps each micro-batch to its candidate files.

    Spark's file source skips empty files and names that start with ``_`` or a dot, and tracks
    every path indefinitely. Buckets therefore use a rate source to trigger a listing per batch.
    """
    if _is_table(location):
        files_df = parquet.stream(spark, location, LANDING_SCHEMA, whole_backlog=True)
        return files_df, lambda batch_df: batch_df
    trigger_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return trigger_df, lambda batch_df: _build_listing(batch_df.sparkSession, location)


def list_bucket(spark: SparkSession, location: str) -> DataFrame:
    """List all objects recursively, with ``object_name``, ``uploaded_at`` (UTC) and ``size_bytes``.

    The listing runs on executors and, unlike Spark's file index, includes empty and hidden files.
    The result is materialized so that all steps of a load see the same objects.
    """
    return materialize(_build_listing(spark, location), "listing")


def _build_listing(spark: SparkSession, location: str) -> DataFrame:
    bucket = _address(spark, location)
    schema = from_arrow_schema(_ENTRY_SCHEMA, prefer_timestamp_ntz=True)
    entries_df = spark.createDataFrame([("", None, None, True)], schema)
    for _ in range(_PARALLEL_LISTING_DEPTH):
        entries_df = entries_df.mapInArrow(
            partial(_expand_folders, bucket=bucket, recursive=False), schema
        )
        entries_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "object_name"
        )
    entries_df = entries_df.mapInArrow(
        partial(_expand_folders, bucket=bucket, recursive=True), schema
    )
    return (
        entries_df.where(~col("is_folder"))
        .drop("is_folder")
        .withColumn("bucket", lit(bucket))
    )


def _expand_folders(
    batches: Iterator[pa.RecordBatch], bucket: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    filesystem, root = unpack.resolve_bucket_filesystem(bucket)
    for batch in batches:
        entries = batch.to_pylist()
        yield batch.filter(
            pa.array([not entry["is_folder"] for entry in entries], pa.bool_())
        )
        for folder in (entry["object_name"] for entry in entries if entry["is_folder"]):
            child_entries = (
                {
                    "object_name": info.path.removeprefix(f"{root}/"),
                    "uploaded_at": info.mtime,
                    "size_bytes": info.size,
                    "is_folder": info.type == FileType.Directory,
                }
                for info in _list_folder_entries(
                    filesystem, f"{root}/{folder}".rstrip("/"), recursive
                )
            )
            while chunk := list(islice(child_entries, _ENTRIES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, _ENTRY_SCHEMA)


def _list_folder_entries(
    filesystem: FileSystem, folder: str, recursive: bool
) -> Iterator[FileInfo]:
    """Yield folder entries. Local folders are listed lazily; PyArrow lists other stores eagerly."""
    if filesystem.type_name == "local":
        entries = (filesystem.get_file_info(entry.path) for entry in os.scandir(folder))
    else:
        entries = filesystem.get_file_info(FileSelector(folder))
    for entry in entries:
        if recursive and entry.type == FileType.Directory:
            yield from _list_folder_entries(filesystem, entry.path, recursive)
        elif entry.type != FileType.NotFound:
            yield entry


def _is_table(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def _address(spark: SparkSession, location: str) -> str:
    return folders.qualify_path(spark, location).removeprefix("file:")
