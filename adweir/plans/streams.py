"""Streaming jobs, each run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from adweir.jobs.summaries import enable_buyer_totals, enable_hourly_totals
from adweir.operators.conform import ACCEPTED
from adweir.sources import tables
from adweir.sources.dataset import Dataset
from adweir.sources.store import Store
from adweir.streaming import monitors
from adweir.streaming.loads import (
    build_file_stream,
    build_upsert_stream,
    build_validation_stream,
)


def stream_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landing files as a stream and return the impression table."""
    dataset = Dataset(spark, data_dir)
    store = dataset.scratch_store(with_ledger=True)
    build_file_stream(dataset.path("landing_files"), store).catch_up()
    return tables.read_impressions(store)


def stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of typed records and return the impression table."""
    dataset = Dataset(spark, data_dir)
    store = dataset.scratch_store()
    build_upsert_stream(dataset.stream("new_impressions"), store).catch_up()
    return tables.read_impressions(store)


def stream_hourly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain record counts and revenue per hour during streaming upserts."""
    dataset = Dataset(spark, data_dir)
    store = dataset.scratch_store()
    enable_hourly_totals(store)
    build_upsert_stream(dataset.stream("new_impressions"), store).catch_up()
    return store.read(tables.HOURLY_TOTALS)


def stream_buyer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain record counts and revenue per buyer during streaming upserts."""
    dataset = Dataset(spark, data_dir)
    store = dataset.scratch_store()
    enable_buyer_totals(store)
    build_upsert_stream(dataset.stream("new_impressions"), store).catch_up()
    return store.read(tables.BUYER_TOTALS)


def stream_new_advertiser_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit previously unseen advertiser and device category pairs."""
    dataset = Dataset(spark, data_dir)
    store = Store.in_scratch(spark)
    stream_df = dataset.stream("new_impressions")
    monitors.build_new_pair_stream(stream_df, dataset.read("ad_data"), store).catch_up()
    return store.read(monitors.ANNOUNCED_PAIRS)


def stream_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and duplicate records in the stream per line item."""
    dataset = Dataset(spark, data_dir)
    store = Store.in_scratch(spark)
    stream_df = dataset.stream("new_impressions")
    history_df = dataset.stream("ad_data", whole_backlog=True)
    monitors.build_duplicate_count_stream(stream_df, history_df, store).catch_up()
    return monitors.read_duplicate_counts(store)


def stream_validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route streamed raw records to clean and quarantine tables and count outcomes per file."""
    store = Store.in_scratch(spark)
    build_validation_stream(
        Dataset(spark, data_dir).stream("raw_impressions"), store
    ).catch_up()
    accepted_df = store.read(tables.CLEAN_RECORDS).select("source_file", lit(ACCEPTED))
    rejected_df = store.read(tables.QUARANTINE).select("source_file", "reasons")
    outcomes_df = accepted_df.union(rejected_df).toDF("source_file", "outcome")
    return outcomes_df.groupBy("source_file", "outcome").agg(
        count("*").alias("record_count")
    )
