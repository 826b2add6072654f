"""Reconciliation of the landing bucket with the ledger of processed files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    isnull,
    length,
    row_number,
    sha2,
    struct,
    when,
)

from adweir.functions.clock import timestamp_ntz_literal
from adweir.functions.filenames import base_name, detect_file_format
from adweir.operators.joins import (
    estimate_broadcast_size,
    join_group_summary,
    may_broadcast,
    with_bloom_filter_flag,
)
from adweir.operators.ordering import sort_with_position
from adweir.sources.scratch import materialize


def describe_files(files: DataFrame) -> DataFrame:
    """Return each object's name, base name, format, stored size and upload time."""
    size = col("size_bytes") if "size_bytes" in files.columns else length("file_bytes")
    return _with_filename(files).select(
        "object_name",
        "filename",
        detect_file_format("object_name").alias("format"),
        size.cast("bigint").alias("size_bytes"),
        "uploaded_at",
    )


def filter_unrecorded_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return objects whose base name, added as ``filename``, is not in the ledger."""
    return _with_filename(files).join(
        ledger.select("filename"), "filename", "left_anti"
    )


def filter_recorded_files(
    files: DataFrame, ledger: DataFrame, path_column: str = "object_name"
) -> DataFrame:
    """Return rows whose file's base name, added as ``filename``, is in the ledger."""
    return _with_filename(files, path_column).join(
        ledger.select("filename"), "filename", "left_semi"
    )


def filter_files_by_name(files: DataFrame, names: DataFrame) -> DataFrame:
    """Return files whose ``object_name`` is in ``names``, avoiding a shuffle of other files' bytes.

    The names are broadcast if small enough. Otherwise, a Bloom filter precedes the exact join.
    """
    names = names.select("object_name")
    if may_broadcast(
        files.sparkSession, names.agg(estimate_broadcast_size("object_name")).first()[0]
    ):
        return files.join(broadcast(names), "object_name", "left_semi")
    candidates = with_bloom_filter_flag(
        files, "object_name", names, "_is_likely"
    ).filter("_is_likely")
    return candidates.drop("_is_likely").join(names, "object_name")


def deduplicate_by_filename(files: DataFrame) -> DataFrame:
    """Keep the earliest uploaded object for each ``filename``."""
    window = Window.partitionBy("filename").orderBy("uploaded_at", "object_name")
    ranked = files.withColumn("_arrival", row_number().over(window))
    return ranked.filter(col("_arrival") == 1).drop("_arrival")


def build_ledger_entries(
    new_files: DataFrame, ledger: DataFrame, processed_at: datetime
) -> DataFrame:
    """Build one ledger row per new ``filename``, continuing the id sequence in filename order."""
    names = new_files.select("filename").distinct()
    last_id = ledger.agg(F.max("id")).first()[0] or 0
    return sort_with_position(names, [col("filename")]).select(
        (col("position") + last_id).alias("id"),
        "filename",
        timestamp_ntz_literal(processed_at).alias("processed_at"),
    )


def reconcile(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Classify each filename in the bucket or ledger as pending, gone, changed or recorded."""
    objects = _with_filename(files).select("filename", "object_name", "uploaded_at")
    file_stats = (
        objects.unionByName(
            ledger.select("filename", "processed_at"), allowMissingColumns=True
        )
        .groupBy("filename")
        .agg(
            count("object_name").alias("object_count"),
            count_if(isnull("object_name")).alias("ledger_count"),
            F.max("uploaded_at").alias("last_uploaded_at"),
            F.max("processed_at").alias("last_processed_at"),
        )
    )
    status = (
        when(col("ledger_count") == 0, "pending")
        .when(col("object_count") == 0, "gone")
        .when(col("last_uploaded_at") > col("last_processed_at"), "changed")
        .otherwise("recorded")
    )
    return file_stats.select(
        "filename", status.alias("status"), *file_stats.columns[1:]
    )


def find_redelivered_files(files: DataFrame) -> DataFrame:
    """Return objects whose ``file_bytes`` duplicate an earlier upload, with the original's name.

    Contents are read once and compared by size and SHA-256, so no content is shuffled.
    """
    fingerprints = files.filter(length("file_bytes") > 0).select(
        "object_name",
        "uploaded_at",
        length("file_bytes").cast("bigint").alias("size_bytes"),
        sha2("file_bytes", 256).alias("digest"),
    )
    original_name = F.min(struct("uploaded_at", "object_name"))["object_name"]
    duplicates = join_group_summary(
        materialize(fingerprints, "fingerprints"),
        group=["digest", "size_bytes"],
        summary=[original_name.alias("original_name"), count("*").alias("copies")],
        having=col("copies") > 1,
        spread_by=["object_name"],
    )
    return duplicates.filter(col("object_name") != col("original_name")).select(
        "object_name",
        "original_name",
        "size_bytes",
        (base_name("object_name") == base_name("original_name")).alias(
            "same_base_name"
        ),
    )


def _with_filename(files: DataFrame, path_column: str = "object_name") -> DataFrame:
    return files.withColumn("filename", base_name(path_column))
