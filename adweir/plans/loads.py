"""Load log files into the impression table, in each supported load mode."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import DataType, VarcharType

from adweir.functions.clock import timestamp_ntz_literal
from adweir.jobs import load
from adweir.jobs.intake import BatchRefused, LoadOptions
from adweir.jobs.load import LoadPaths, run_load, stage_load
from adweir.jobs.revisions import add_column
from adweir.jobs.upsert import partition_by_day
from adweir.operators.ledger import filter_unrecorded_files
from adweir.operators.reports import union_reports
from adweir.plans.figures import build_metrics_table
from adweir.schema import REVENUE
from adweir.sources.dataset import Dataset
from adweir.sources.scratch import create_scratch_folder
from adweir.sources.store import Store
from adweir.sources.tables import LEDGER, read_impressions

logger = logging.getLogger(__name__)

DEFAULT_FIRST_RUN = datetime(2024, 3, 29)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files not yet in the ledger and return the published impression table."""
    dataset = Dataset(spark, data_dir)
    store = dataset.scratch_store(with_ledger=True)
    run_load(store, dataset.landing())
    return read_impressions(store)


def load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new files and return the five standard reports in one table."""
    dataset = Dataset(spark, data_dir)
    paths = LoadPaths(
        landing=dataset.path("landing_files"),
        store=create_scratch_folder(spark, "store"),
        table=dataset.path("ad_data"),
        ledger=dataset.path("processed_files"),
    )
    return union_reports(load.load_and_report(spark, paths))


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the impression table and ledger by loading the landing files into an empty store."""
    store = Store.in_scratch(spark)
    run_load(store, Dataset(spark, data_dir).landing())
    return read_impressions(store)


def trial_load(
    spark: SparkSession, data_dir: str, max_records_per_file: int = 1000
) -> DataFrame:
    """Run a trial load on the first ``max_records_per_file`` records of each new file."""
    dataset = Dataset(spark, data_dir)
    store = dataset.scratch_store(with_ledger=True)
    options = LoadOptions(max_records_per_file=max_records_per_file)
    run_load(store, dataset.landing(), options)
    return read_impressions(store)


def backfill_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill records lost by earlier loads by merging the full archive again."""
    dataset = Dataset(spark, data_dir)
    store = dataset.scratch_store()
    load.backfill(store, dataset.text_records())
    return read_impressions(store)


def widen_table(
    spark: SparkSession,
    data_dir: str,
    column_name: str = "consentstate",
    data_type: DataType = VarcharType(255),
) -> DataFrame:
    """Add a new log column to the table schema and load the files rejected for containing it."""
    dataset = Dataset(spark, data_dir)
    store = dataset.scratch_store()
    add_column(store, column_name, data_type, dataset.landing())
    return read_impressions(store)


def strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new files only if all pass validation, and return the load metrics."""
    dataset = Dataset(spark, data_dir)
    store = dataset.scratch_store(with_ledger=True)
    try:
        intake = run_load(store, dataset.landing(), LoadOptions(strict=True)).intake
        published = True
    except BatchRefused as error:
        logger.warning("The batch was refused: %s", error)
        intake, published = error.intake, False
    metrics = (
        published,
        intake.skipped_files,
        intake.refused_files,
        intake.records_read,
        intake.records_rejected,
        read_impressions(store).count(),
        store.read(LEDGER).count(),
    )
    return build_metrics_table(
        spark,
        [metrics],
        "published boolean, skipped_files bigint, refused_files bigint, records_read bigint,"
        " invalid_records bigint, table_rows bigint, ledger_rows bigint",
    )


def repeated_loads(
    spark: SparkSession, data_dir: str, first_run: datetime = DEFAULT_FIRST_RUN
) -> DataFrame:
    """Return metrics for three loads: at ``first_run``, after all uploads, and a no-op rerun."""
    dataset = Dataset(spark, data_dir)
    store = dataset.scratch_store(with_ledger=True)
    landing_files = dataset.landing()
    first_run_files = landing_files.filter(
        col("uploaded_at") < timestamp_ntz_literal(first_run)
    )
    results = [
        run_load(store, files)
        for files in (first_run_files, landing_files, landing_files)
    ]
    metrics = [
        (
            run_number,
            result.intake.new_files,
            result.intake.records_read,
            result.intake.records_rejected,
            result.duplicates_dropped,
            result.table_rows,
            result.ledger_rows,
        )
        for run_number, result in enumerate(results, start=1)
    ]
    return build_metrics_table(
        spark,
        metrics,
        "run int, new_files bigint, records_read bigint, records_rejected bigint,"
        " duplicates_dropped bigint, table_rows bigint, ledger_rows bigint",
    )


def load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery and report the published state after each of three load attempts.

    The first attempt stops before publishing and the second before cleanup. The third runs to
    completion. Each reopens the store and determines what to load from the persisted state.
    The third also deletes the orphaned staging data and superseded files, but only because this
    process wrote them. After a real restart they remain unread and ``Store.obsolete`` lists them.
    """
    dataset = Dataset(spark, data_dir)
    root = dataset.scratch_store(with_ledger=True).root
    partition_by_day(Store(spark, root))
    landing_files = dataset.landing()

    def collect_snapshot_metrics(attempt: int) -> tuple:
        snapshot = Store(spark, root).snapshot()
        ledger = snapshot.read(LEDGER)
        table_rows, revenue = (
            read_impressions(snapshot).agg(count("*"), F.sum(REVENUE)).first()
        )
        return (
            attempt,
            table_rows,
            revenue,
            ledger.count(),
            filter_unrecorded_files(landing_files, ledger).count(),
        )

    stage_load(Store(spark, root).begin(), landing_files)
    metrics = [collect_snapshot_metrics(1)]

    transaction = Store(spark, root).begin()
    stage_load(transaction, landing_files)
    transaction.publish()
    metrics.append(collect_snapshot_metrics(2))

    run_load(Store(spark, root), landing_files)
    metrics.append(collect_snapshot_metrics(3))
    return build_metrics_table(
        spark,
        metrics,
        "attempt int, table_rows bigint, total_revenue double, ledger_rows bigint,"
        " pending_files bigint",
    )
