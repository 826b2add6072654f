"""Streams that ingest files and records into a store."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adweir.functions.clock import timestamp_ntz_literal
from adweir.jobs.intake import LoadOptions, stage_clean_records
from adweir.jobs.load import DEFAULT_OPTIONS, stage_load
from adweir.jobs.upsert import stage_merge
from adweir.operators.ledger import filter_unrecorded_files
from adweir.operators.ordering import sort_with_position
from adweir.sources.bucket import watch_landing
from adweir.sources.scratch import cache_scope, materialization_scope
from adweir.sources.store import Transaction, Store
from adweir.sources.tables import CLEAN_RECORDS, IMPRESSIONS, LEDGER, QUARANTINE
from adweir.streaming.runner import StoreStream

FILES_PER_LOAD = 50_000


def build_file_stream(
    landing_path: str,
    store: Store,
    options: LoadOptions = DEFAULT_OPTIONS,
    files_per_load: int = FILES_PER_LOAD,
) -> StoreStream:
    """Build a stream that loads files as they arrive, keeping only the first per base name.

    The whole backlog is processed in upload order, ``files_per_load`` at a time. Only the ledger
    tracks completed files, so an interruption never loses a file or records one twice.
    """
    source, get_files = watch_landing(store.spark, landing_path)
    uploaded_at = col("uploaded_at")
    name = col("object_name")

    def split_batch(batch_df: DataFrame) -> Iterator[DataFrame]:
        with materialization_scope(batch_df.sparkSession, "arrivals") as materialize:
            files = get_files(batch_df)
            # Materialize file listings so that every step sees the same objects.
            files = files if "file_bytes" in files.columns else materialize(files)
            pending = filter_unrecorded_files(
                files.select(uploaded_at, name), store.read(LEDGER)
            )
            if (pending_count := pending.count()) > files_per_load:
                ranked = sort_with_position(pending, [uploaded_at, name])
                for boundary in sorted(
                    ranked.filter(col("position") % files_per_load == 0).collect()
                ):
                    cutoff = timestamp_ntz_literal(boundary.uploaded_at)
                    within_boundary = (uploaded_at < cutoff) | (
                        name <= boundary.object_name
                    )
                    yield files.filter((uploaded_at <= cutoff) & within_boundary)
            if pending_count:
                yield files

    def load_files(txn: Transaction, files: DataFrame) -> None:
        stage_load(txn, files, options, in_upload_order=True)

    return StoreStream(
        "arrivals", source, store, load_files, [IMPRESSIONS, LEDGER], split_batch
    )


def build_upsert_stream(records: DataFrame, store: Store) -> StoreStream:
    """Build a stream that upserts typed impression records and updates any stored reports."""

    def upsert_batch(txn: Transaction, batch_df: DataFrame) -> None:
        # Cache the micro-batch: the merge reads it several times, and each read is a full scan.
        with cache_scope(batch_df):
            stage_merge(txn, batch_df, batch_wins_ties=False)

    return StoreStream("upsert", records, store, upsert_batch, [IMPRESSIONS])


def build_validation_stream(records: DataFrame, store: Store) -> StoreStream:
    """Build a stream that casts raw records and appends each to the clean or quarantine table."""
    outputs = [CLEAN_RECORDS, QUARANTINE]
    return StoreStream("validation", records, store, stage_clean_records, outputs)
