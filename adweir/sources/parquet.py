"""Read, stream and write Parquet with explicit schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adweir.operators.columns import align_to_schema
from adweir.session import WIDE_ROW_SETTINGS, temporary_settings
from adweir.sources import folders

# By default, Spark skips files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Missing or corrupt files must fail the job, regardless of the session's defaults.
_STRICT_READ_OPTIONS = {"ignoreMissingFiles": "false", "ignoreCorruptFiles": "false"}

# Micro-batch input limit, in bytes per cluster core.
_BATCH_BYTES_PER_CORE = 1 << 30


def read(spark: SparkSession, paths: Sequence[str], schema: StructType) -> DataFrame:
    """Read files and folders into one DataFrame, which is empty if no paths are given."""
    if not paths:
        return align_to_schema(spark.range(0).select(), schema).limit(0)
    return spark.read.schema(schema).options(**_STRICT_READ_OPTIONS).parquet(*paths)


def ensure_min_partitions(df: DataFrame, *by: str) -> DataFrame:
    """Repartition ``df`` only if it has fewer partitions than the default parallelism.

    Spark sizes input splits by bytes, which greatly underestimates unpacking and validation cost.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *by)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def stream(
    spark: SparkSession, path: str, schema: StructType, whole_backlog: bool = False
) -> DataFrame:
    """Stream rows from a single file, or from a folder as new files arrive."""
    reader = spark.readStream.schema(schema).options(
        **UNLIMITED_FILE_AGE_OPTIONS, **_STRICT_READ_OPTIONS
    )
    if not whole_backlog:
        batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if not folders.is_folder(spark, path):
        # The streaming file source requires a folder or glob, so match a single file with a glob.
        parent, _, name = folders.qualify_path(spark, path).rpartition("/")
        path = f"{parent}/{{{name}}}"
    return reader.parquet(path)


def write(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write rows to a new folder. Raise if the folder already exists."""
    with temporary_settings(rows.sparkSession, WIDE_ROW_SETTINGS):
        rows.write.parquet(path, partitionBy=partition_by)
