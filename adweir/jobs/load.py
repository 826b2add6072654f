"""Incremental load of new log files into the impression table and ledger.

The table, ledger, quarantine and file reports are committed atomically in a single version, so a
load that fails at any point is safe to rerun.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adweir.functions.filenames import base_name
from adweir.jobs.intake import Intake, LoadOptions, stage_intake, stage_validation
from adweir.jobs.upsert import stage_merge
from adweir.operators import reports
from adweir.operators.conform import ACCEPTED
from adweir.operators.ledger import (
    filter_files_by_name,
    deduplicate_by_filename,
    build_ledger_entries,
    filter_unrecorded_files,
)
from adweir.schema import COLUMNS
from adweir.sources.bucket import open_landing
from adweir.sources.scratch import cache_scope
from adweir.sources.store import Transaction, Store
from adweir.sources.tables import (
    IMPRESSIONS,
    LEDGER,
    bootstrap_from_existing,
    read_impressions,
)
from adweir.sources.unpack import FILE

DEFAULT_OPTIONS = LoadOptions()


@dataclass(frozen=True)
class LoadPaths:
    """Paths for a load. An existing Parquet table and ledger can bootstrap a new store."""

    landing: str
    store: str
    table: str | None = None
    ledger: str | None = None


@dataclass(frozen=True)
class LoadResult:
    """Ingestion metrics and final row counts for a load."""

    intake: Intake
    duplicates_dropped: int
    table_rows: int
    ledger_rows: int


def load_and_report(
    spark: SparkSession, paths: LoadPaths, options: LoadOptions = DEFAULT_OPTIONS
) -> dict[str, DataFrame]:
    """Run a load, then build the five standard reports from the committed table."""
    store = bootstrap_from_existing(
        Store(spark, paths.store), paths.table, paths.ledger
    )
    result = run_load(store, open_landing(spark, paths.landing), options)
    return reports.build_standard_reports(
        read_impressions(store), result.duplicates_dropped
    )


def run_load(
    store: Store, files_df: DataFrame, options: LoadOptions = DEFAULT_OPTIONS
) -> LoadResult:
    """Load the files not yet recorded in the ledger and commit the result."""
    with store.transaction() as txn:
        return stage_load(txn, files_df, options)


def stage_load(
    txn: Transaction,
    files_df: DataFrame,
    options: LoadOptions = DEFAULT_OPTIONS,
    in_upload_order: bool = False,
) -> LoadResult:
    """Stage a load without committing it, creating the table and the ledger if missing.

    With ``in_upload_order``, the result matches loading the files one at a time in upload order:
    only the first file with each name is loaded, and the later upload wins ties on key and time.
    """
    txn.create(IMPRESSIONS, LEDGER)
    ledger_df = txn.read(LEDGER)
    names_df = filter_unrecorded_files(
        files_df.select("object_name", "uploaded_at"), ledger_df
    )
    names_df = (
        deduplicate_by_filename(names_df) if in_upload_order else names_df
    ).select("object_name")
    # Resolve file names separately so the ledger join never shuffles file contents.
    with cache_scope(names_df):
        if names_df.isEmpty():
            return LoadResult(Intake(), 0, txn.count(IMPRESSIONS), ledger_df.count())
        staged, intake = stage_intake(
            txn, filter_files_by_name(files_df, names_df), options
        )

    run_time = options.run_time or datetime.now()
    arrival_cols = [col("uploaded_at").alias("received_at")] if in_upload_order else []
    accepted_df = staged.read(ACCEPTED).select(
        *COLUMNS, *txn.added_columns, *arrival_cols
    )
    merge_result = stage_merge(txn, accepted_df, batch_wins_ties=not in_upload_order)
    processed_files_df = staged.read(FILE).select(
        base_name("source_file").alias("filename")
    )
    txn.append(LEDGER, build_ledger_entries(processed_files_df, ledger_df, run_time))
    txn.compact(LEDGER)
    ledger_rows = txn.read(LEDGER).count()
    return LoadResult(
        intake, merge_result.duplicates_dropped, merge_result.table_rows, ledger_rows
    )


def mark_files_processed(
    store: Store, files_df: DataFrame, processed_at: datetime
) -> None:
    """Record files in the ledger without loading them, creating the ledger if it is missing."""
    with store.transaction() as txn:
        txn.create(LEDGER)
        ledger_df = txn.read(LEDGER)
        entries_df = build_ledger_entries(
            filter_unrecorded_files(files_df, ledger_df), ledger_df, processed_at
        )
        if not entries_df.isEmpty():
            txn.append(LEDGER, entries_df)


def backfill(store: Store, raw_df: DataFrame) -> None:
    """Validate archived raw records and merge them into the table, bypassing the ledger."""
    with store.transaction() as txn:
        accepted_df = stage_validation(txn, raw_df).read(ACCEPTED)
        stage_merge(txn, accepted_df.select(*COLUMNS, *txn.added_columns))
