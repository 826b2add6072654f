"""Schema evolution and delivery rollback for the impression table."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType

from adweir.functions.clock import day_partition_value, timestamp_ntz_literal
from adweir.functions.keys import has_non_null_key, key_hash, row_digest
from adweir.jobs import summaries
from adweir.jobs.intake import LoadOptions, stage_intake
from adweir.jobs.upsert import (
    day_and_epoch_hour,
    compact_small_files,
    read_files,
    stage_merge,
    source_file_path,
)
from adweir.operators.columns import align_to_schema
from adweir.operators.conform import ACCEPTED
from adweir.operators.joins import with_bloom_filter_flag
from adweir.operators.ledger import filter_files_by_name
from adweir.operators.merge import keep_latest
from adweir.schema import COLUMN_TYPES, COLUMNS, KEY, REVENUE, get_storage_types
from adweir.sources import logfiles, tables
from adweir.sources.scratch import materialize
from adweir.sources.store import Store, repartition_by_day
from adweir.sources.tables import IMPRESSIONS

# Intermediate columns used by loads and merges, reserved in addition to stored table columns.
_RESERVED_COLUMNS = {
    "kind",
    "outcome",
    "is_new",
    "action",
    "stored_time",
    "stored_revenue",
}


def add_column(
    store: Store,
    name: str,
    kind: DataType,
    files_df: DataFrame,
    options: LoadOptions = LoadOptions(),
) -> None:
    """Append a column to the impression table and load the files rejected only for having it.

    Existing files are not rewritten for the column; it reads as null there. The column and the
    merged rows are committed atomically, and later loads accept files with or without it. The
    ledger is neither read nor updated, since it already records the rejected files.
    """
    name = name.lower()
    reserved_names = _RESERVED_COLUMNS.union(
        *(table.schema.names for table in tables.ALL_TABLES)
    )
    if name in reserved_names or not re.fullmatch("[a-z][a-z0-9_]*", name):
        raise ValueError(f"{name} cannot be the name of a new column")
    if get_storage_types({name: kind})[name] not in COLUMN_TYPES.values():
        raise ValueError(f"Log fields cannot be read as {kind.simpleString()}")
    with store.transaction() as txn:
        other_columns = [column for column in txn.added_columns if column != name]
        if txn.added_columns.setdefault(name, kind) != kind:
            raise ValueError(f"{name} was added with another type")
        read_options = logfiles.ReadOptions(
            bare_nan=options.bare_nan, added_fields=other_columns
        )
        rejected_df = logfiles.check_files(files_df, read_options).filter(
            (col("missing_columns") == "") & (col("unknown_columns") == name)
        )
        names_df = txn.stage(
            rejected_df.select(col("source_file").alias("object_name")), "names"
        )
        staged, _ = stage_intake(txn, filter_files_by_name(files_df, names_df), options)
        stage_merge(txn, staged.read(ACCEPTED).select(*COLUMNS, *txn.added_columns))


def roll_back_deliveries(
    store: Store, archive_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Roll back the records received in ``[start, end)`` and return the changes.

    ``archive_df`` holds every record ever merged into the table, with ``received_at``, which is
    null for the oldest records. Only keys received in the interval are merged again, and only
    files containing a changed key are rewritten. Other keys are prefiltered before any shuffle.
    Each change is ``removed`` or ``restored``, with the time and revenue of the stored row before
    and after the rollback.
    """
    received_at = col("received_at")
    is_rolled_back = (received_at >= timestamp_ntz_literal(start)) & (
        received_at < timestamp_ntz_literal(end)
    )
    with store.transaction() as txn:
        archive_df = align_to_schema(archive_df, txn.schema(IMPRESSIONS)).filter(
            has_non_null_key()
        )
        keys_df = txn.stage(
            archive_df.filter(is_rolled_back).select(KEY).distinct(), "keys"
        )
        remaining_df = _filter_by_keys(
            archive_df.filter(received_at.isNull() | ~is_rolled_back), keys_df
        )
        replacements_df = txn.stage(keep_latest(remaining_df), "successors")

        digest = row_digest([*COLUMNS, *txn.added_columns])
        file_col = (
            source_file_path() if txn.parts(IMPRESSIONS) else lit("").alias("file")
        )
        before_df = txn.read(IMPRESSIONS).select(
            *KEY,
            *_audit_columns("before"),
            digest.alias("old"),
            file_col,
            *day_and_epoch_hour("time"),
        )
        after_df = replacements_df.select(*KEY, "time", digest.alias("new"))
        changed_df = _filter_by_keys(before_df, keys_df).join(after_df, KEY, "left")
        changed_df = txn.stage(changed_df.filter("NOT old <=> new"), "changed")

        file_hours = changed_df.select("file", "day", "hour")
        file_hours = file_hours.union(
            changed_df.select("file", *day_and_epoch_hour("time"))
        )
        if file_hours := file_hours.distinct().collect():
            paths, existing_df = read_files(txn, (row.file for row in file_hours))
            restored_df = replacements_df.join(changed_df, KEY, "left_semi").drop(
                "received_at"
            )
            txn.replace_files(
                IMPRESSIONS,
                paths,
                _apply_corrections(existing_df, changed_df, restored_df),
            )
            compact_small_files(txn)
            summaries.refresh_hourly_summaries(
                txn, {row.day for row in file_hours}, {row.hour for row in file_hours}
            )

        current_df, _ = _split_by_key_prefilter(
            txn.read(IMPRESSIONS).select(*KEY, *_audit_columns("after")), changed_df
        )
        current_df = current_df.withColumn("action", lit("restored"))
        report_df = changed_df.join(current_df, KEY, "left").fillna(
            {"action": "removed"}
        )
        columns = [
            "action",
            "time_before",
            "revenue_before",
            "time_after",
            "revenue_after",
        ]
        return materialize(report_df.select(*KEY, *columns), "retracted")


def _split_by_key_prefilter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows by Bloom filter into possible matches and definite misses, without a shuffle."""
    hashed_key = key_hash("retraction")
    flagged_df = with_bloom_filter_flag(
        df, hashed_key, keys_df.select(hashed_key.alias("key")), "_is_likely"
    )
    candidates_df = flagged_df.filter("_is_likely")
    unmatched_df = flagged_df.filter("NOT _is_likely")
    return candidates_df.drop("_is_likely"), unmatched_df.drop("_is_likely")


def _filter_by_keys(df: DataFrame, distinct_keys_df: DataFrame) -> DataFrame:
    candidates_df, _ = _split_by_key_prefilter(df, distinct_keys_df)
    # Spark would push a semi or anti join below the Bloom filter and shuffle every row.
    return candidates_df.join(distinct_keys_df, KEY)


def _apply_corrections(
    existing_df: DataFrame, changed_df: DataFrame, restored_df: DataFrame
) -> DataFrame:
    """Replace rows whose key is in ``changed_df`` with ``restored_df`` and add a ``day`` column."""
    candidates_df, unmatched_df = _split_by_key_prefilter(existing_df, changed_df)
    deletes_df = changed_df.select(*KEY, lit(True).alias("_leaves"))
    retained_df = candidates_df.join(deletes_df, KEY, "left").filter("_leaves IS NULL")
    repartitioned_df = repartition_by_day(
        retained_df.unionByName(restored_df, True).select(existing_df.columns)
    )
    return repartitioned_df.unionByName(
        unmatched_df.withColumn("day", day_partition_value())
    )


def _audit_columns(suffix: str) -> list[Column]:
    return [
        col("time").alias(f"time_{suffix}"),
        col(REVENUE).alias(f"revenue_{suffix}"),
    ]
