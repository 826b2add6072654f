"""Merge the typed batch into the stored impression table."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweir.jobs import revisions
from adweir.jobs.summaries import enable_hourly_totals
from adweir.jobs.upsert import replay_backlog, upsert, upsert_changes_only
from adweir.operators import merge
from adweir.sources.dataset import Dataset
from adweir.sources.store import Store
from adweir.sources.tables import HOURLY_TOTALS, read_impressions

DEFAULT_BAD_DAY = datetime(2024, 3, 27)


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the batch, keeping the latest record for each impression."""
    return merge.keep_latest(Dataset(spark, data_dir).read("new_impressions"))


def upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch and return the published impression table."""
    dataset = Dataset(spark, data_dir)
    store = dataset.scratch_store()
    upsert(store, dataset.read("new_impressions"))
    return read_impressions(store)


def upsert_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch, writing only the day partitions that change, and return per-day metrics."""
    dataset = Dataset(spark, data_dir)
    return upsert_changes_only(dataset.scratch_store(), dataset.read("new_impressions"))


def replay_daily_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a backlog and return the metrics for each day's merge."""
    dataset = Dataset(spark, data_dir)
    return replay_backlog(dataset.scratch_store(), dataset.read("new_impressions"))


def retract_deliveries(
    spark: SparkSession, data_dir: str, bad_day: datetime = DEFAULT_BAD_DAY
) -> DataFrame:
    """Upsert the batch, roll back one day's deliveries and return the rows the rollback changes."""
    dataset = Dataset(spark, data_dir)
    store = dataset.scratch_store()
    batch = dataset.read("new_impressions")
    upsert(store, batch)
    archive = batch.unionByName(dataset.read("ad_data"), allowMissingColumns=True)
    return revisions.roll_back_deliveries(
        store, archive, bad_day, bad_day + timedelta(days=1)
    )


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each key in the batch as an insert, an update, unchanged or stale."""
    dataset = Dataset(spark, data_dir)
    return merge.build_change_feed(
        dataset.read("ad_data"), dataset.read("new_impressions")
    )


def refresh_hourly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch and compare the stored hourly report before and after the upsert."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark, dataset.scratch_store().root, keep_versions=2)
    enable_hourly_totals(store)
    before = store.read(HOURLY_TOTALS).selectExpr(
        "day", "hour", "record_count AS count_before"
    )
    upsert(store, dataset.read("new_impressions"))
    return (
        before.unionByName(store.read(HOURLY_TOTALS), allowMissingColumns=True)
        .fillna(0, ["count_before", "record_count"])
        .groupBy("day", "hour")
        .agg(
            F.sum("count_before").alias("count_before"),
            F.sum("record_count").alias("record_count"),
            F.sum("total_backfill_revenue").alias("total_backfill_revenue"),
        )
    )
