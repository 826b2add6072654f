"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from adweir.session import WIDE_ROW_SETTINGS, temporary_settings
from adweir.sources import folders, parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SAVE_SETTINGS = {
    # Shuffle files are not read again after materialization, so clean them up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the size of Arrow batches sent to Python, as several copies of each are held off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks share one JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = folders.create_temp_folder(spark, tempfile.gettempdir(), "adweir")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    return folders.create_temp_folder(spark, get_shared_folder(spark), label)


@contextmanager
def cache_scope(rows: DataFrame) -> Iterator[None]:
    """Cache ``rows`` within a ``with`` block. Partitions are recomputed after executor loss."""
    aqe_settings = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    with temporary_settings(rows.sparkSession, WIDE_ROW_SETTINGS | aqe_settings):
        rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving partitioning and ordering."""
    get_shared_folder(rows.sparkSession)
    with temporary_settings(rows.sparkSession, WIDE_ROW_SETTINGS):
        return rows.checkpoint()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet, giving downstream plans size statistics and column pruning."""
    return _write_and_read_back(
        rows, f"{create_scratch_folder(rows.sparkSession, label)}/rows"
    )


@contextmanager
def materialization_scope(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames, and delete its output when the block exits."""
    folder = create_scratch_folder(spark, label)
    counter = count()
    try:
        yield lambda rows: _write_and_read_back(rows, f"{folder}/{next(counter)}")
    finally:
        folders.remove_owned_paths(spark, lambda path: path == folder)


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    with temporary_settings(rows.sparkSession, _SAVE_SETTINGS):
        parquet.write(rows, path)
    return parquet.read(rows.sparkSession, [path], rows.schema)
