"""Upsert typed batches into the impression table.

The key has no date component, so a merge scans the keys and timestamps of every partition. It then
rewrites only the files that contain a replaced row, and appends new keys to their day partitions.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, count_if, lit, size

from adweir.functions.clock import (
    day_partition_value,
    event_day,
    event_hour,
    to_epoch_hour,
)
from adweir.functions.keys import has_non_null_key
from adweir.jobs import summaries
from adweir.operators import merge
from adweir.operators.columns import align_to_schema
from adweir.operators.joins import estimate_broadcast_size, may_broadcast
from adweir.schema import KEY
from adweir.sources import folders, parquet
from adweir.sources.scratch import materialize
from adweir.sources.store import Transaction, Store, repartition_by_day
from adweir.sources.tables import IMPRESSIONS, KEYLESS_RECORDS

logger = logging.getLogger(__name__)

_SMALL_FILE_BYTES = 16 << 20


@dataclass(frozen=True)
class MergeResult:
    """Row count metrics for a merge."""

    batch_rows: int
    keyless_rows: int
    duplicates_dropped: int
    table_rows: int


def upsert(store: Store, batch_df: DataFrame) -> MergeResult:
    """Merge a batch and commit. Rows with a null key column go to ``KEYLESS_RECORDS``."""
    with store.transaction() as txn:
        return stage_merge(txn, batch_df)


def stage_merge(
    txn: Transaction, batch_df: DataFrame, batch_wins_ties: bool = True
) -> MergeResult:
    """Stage a merge into the impression table, creating the table if it is missing.

    If ``batch_wins_ties`` is false, the later ``received_at`` wins ties and is stored in the table.
    An empty or bootstrapped table is rewritten in full, partitioned by day.
    """
    txn.create(IMPRESSIONS)
    batch_df = align_to_schema(batch_df, txn.schema(IMPRESSIONS))
    metrics_df = batch_df.agg(
        F.count("*"), count_if(~has_non_null_key()), estimate_broadcast_size("keypart")
    )
    batch_rows, null_key_rows, key_bytes = metrics_df.first()
    rows_before = table_rows = txn.count(IMPRESSIONS)
    if null_key_rows:
        txn.append(
            KEYLESS_RECORDS, batch_df.filter(~has_non_null_key()).hint("rebalance")
        )
    if batch_rows > null_key_rows:
        use_broadcast = batch_rows < rows_before and may_broadcast(txn.spark, key_bytes)
        if rows_before and txn.is_by_day(IMPRESSIONS):
            table_rows += _merge_into_files(
                txn, batch_df, use_broadcast, batch_wins_ties
            )
        else:
            merge_fn = merge.merge_small_batch if use_broadcast else merge.merge_latest
            merged_df = merge_fn(txn.read(IMPRESSIONS), batch_df, batch_wins_ties)
            txn.replace_days(IMPRESSIONS, _to_stored_rows(merged_df, batch_wins_ties))
            summaries.rebuild_summaries(txn)
            table_rows = txn.count(IMPRESSIONS)
        txn.row_counts[IMPRESSIONS.name] = table_rows
    duplicates_dropped = batch_rows - null_key_rows + rows_before - table_rows
    result = MergeResult(batch_rows, null_key_rows, duplicates_dropped, table_rows)
    logger.info("Merged into %s: %s", txn.store.root, result)
    return result


def partition_by_day(store: Store) -> None:
    """Rewrite a bootstrapped table into day partitions, unless it is already partitioned."""
    with store.transaction() as txn:
        txn.create(IMPRESSIONS)
        if not txn.is_by_day(IMPRESSIONS):
            txn.replace_days(IMPRESSIONS, txn.read(IMPRESSIONS))


def upsert_changes_only(store: Store, batch_df: DataFrame) -> DataFrame:
    """Upsert only new or changed rows and return the row count changes per day.

    Full rows are compared first, so a partition that receives only exact duplicates is not
    rewritten. This suits batches that are mostly redeliveries.
    """
    partition_by_day(store)
    with store.transaction() as txn:
        batch_df = align_to_schema(batch_df, txn.schema(IMPRESSIONS))
        before_df = txn.read(IMPRESSIONS)
        classified_df = merge.classify_batch(before_df, batch_df)
        changes_df = classified_df.filter(
            col("action").isin(merge.INSERT, merge.UPDATE)
        )
        changes_df = txn.stage(changes_df, "changes")
        stage_merge(
            txn,
            changes_df.select(batch_df.columns).union(
                batch_df.filter(~has_non_null_key())
            ),
        )
        updates_df = changes_df.filter(col("action") == merge.UPDATE)
        metrics_df = _count_by_day(
            rows_before=before_df.select(event_day()),
            rows_removed=updates_df.select(event_day("stored_time")),
            rows_added=changes_df.select(event_day()),
            rows_after=txn.read(IMPRESSIONS).select(event_day()),
        )
        return materialize(metrics_df, "day-changes")


def replay_backlog(store: Store, backlog_df: DataFrame) -> DataFrame:
    """Merge a multi-day backlog and return the metrics that daily merges would have produced.

    Later arrivals win ties, so a single merge of the whole backlog produces the same table as one
    merge per day.
    """
    with store.transaction() as txn:
        metrics_df = merge.compute_daily_merge_metrics(
            txn.read(IMPRESSIONS), backlog_df
        )
        metrics_df = materialize(metrics_df, "daily-figures")
        stage_merge(txn, backlog_df)
    return metrics_df


def compact_small_files(txn: Transaction, beyond: int = 16) -> None:
    """Compact the small files in each day partition that has more than ``beyond`` of them."""
    part_counts = Counter(part.day for part in txn.parts(IMPRESSIONS) if part.day)
    if not (days := {day for day, count in part_counts.items() if count > beyond}):
        return
    small_files_df = txn.read(IMPRESSIONS, days).filter(
        col("_metadata.file_size") < _SMALL_FILE_BYTES
    )
    files_by_day_df = small_files_df.groupBy(day_partition_value()).agg(
        collect_set(source_file_path()).alias("files")
    )
    days_to_compact = files_by_day_df.filter(size("files") > max(beyond, 1)).collect()
    paths, df = read_files(txn, (file for day in days_to_compact for file in day.files))
    if paths:
        txn.replace_files(IMPRESSIONS, paths, repartition_by_day(df))


def source_file_path() -> Column:
    """Return a ``file`` column with the URI of the data file that each row was read from."""
    return col("_metadata.file_path").alias("file")


def day_and_epoch_hour(time: str) -> list[Column]:
    """Return the ``day`` partition and epoch ``hour`` columns used to refresh summary tables."""
    epoch_hour = to_epoch_hour(event_day(time), event_hour(time))
    return [day_partition_value(time).alias("day"), epoch_hour.alias("hour")]


def read_files(
    txn: Transaction, uris: Iterable[str | None]
) -> tuple[list[str], DataFrame]:
    """Return the paths and rows of the data files identified by ``source_file_path`` URIs."""
    paths = [
        folders.qualify_path(txn.spark, unquote(uri)) for uri in set(uris) - {None}
    ]
    return paths, parquet.read(txn.spark, paths, txn.schema(IMPRESSIONS))


def _merge_into_files(
    txn: Transaction, batch_df: DataFrame, use_broadcast: bool, batch_wins_ties: bool
) -> int:
    """Merge by rewriting only the files with replaced rows, and return the number of new keys."""
    keys_df = merge.get_latest_times(batch_df)
    stored_time = col("time").alias("stored_time")
    history_df = txn.read(IMPRESSIONS).select(*KEY, stored_time, source_file_path())
    matched_df = txn.stage(
        history_df.join(broadcast(keys_df) if use_broadcast else keys_df, KEY),
        "contested",
    )
    is_stale = merge.is_later("stored_time", "time")
    upserts_df = batch_df.join(matched_df.filter(is_stale), KEY, "left_anti")

    # Collect one row per file and hour, so the result is bounded by file count and time range.
    removed_df = matched_df.filter(~is_stale).select(
        "file", *day_and_epoch_hour("stored_time")
    )
    added_df = merge.get_latest_times(upserts_df).select(
        lit(None), *day_and_epoch_hour("time")
    )
    changes = (
        removed_df.union(added_df).groupBy("file", "day", "hour").count().collect()
    )
    if not changes:
        return 0

    paths, existing_df = read_files(txn, (change.file for change in changes))
    candidates_df, unmatched_df = (
        merge.split_by_keys(existing_df, upserts_df)
        if use_broadcast
        else (existing_df, existing_df.limit(0))
    )
    merged_df = _to_stored_rows(
        merge.merge_latest(candidates_df, upserts_df, batch_wins_ties), batch_wins_ties
    )
    output_df = repartition_by_day(merged_df).unionByName(
        unmatched_df.withColumn("day", day_partition_value())
    )
    txn.replace_files(IMPRESSIONS, paths, output_df.select(*existing_df.columns, "day"))
    compact_small_files(txn)
    summaries.refresh_hourly_summaries(
        txn, {row.day for row in changes}, {row.hour for row in changes}
    )
    return sum(
        -change["count"] if change.file else change["count"] for change in changes
    )


def _to_stored_rows(merged_df: DataFrame, batch_wins_ties: bool) -> DataFrame:
    """Set ``received_at`` to null for non-streaming merges, so any streamed row counts as later."""
    cleared_df = merged_df.withColumn("received_at", lit(None).cast("timestamp_ntz"))
    return cleared_df if batch_wins_ties else merged_df


def _count_by_day(**days: DataFrame) -> DataFrame:
    labeled_dfs = [
        df.toDF("day").withColumn("figure", lit(name)) for name, df in days.items()
    ]
    counts = [count_if(col("figure") == name).alias(name) for name in days]
    return reduce(DataFrame.union, labeled_dfs).groupBy("day").agg(*counts)
