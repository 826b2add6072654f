"""Reports on the stored impression table."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from adweir.operators import reports
from adweir.operators.sql_reports import run_report
from adweir.sources.dataset import Dataset

DAILY_ACTIVITY_FILE = resources.files(__package__) / "daily_activity.sql"
DAILY_ACTIVITY_LABELS = ["day", "record_count", "total_revenue", "files_recorded"]


def records_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored impressions per day and hour."""
    return reports.records_by_hour(Dataset(spark, data_dir).read("ad_data"))


def revenue_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum estimated backfill revenue per day and hour."""
    return reports.revenue_by_hour(Dataset(spark, data_dir).read("ad_data"))


def buyer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate impression counts and revenue by buyer."""
    return reports.buyer_summary(Dataset(spark, data_dir).read("ad_data"))


def advertiser_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct advertiser and device category pairs."""
    return reports.advertiser_devices(Dataset(spark, data_dir).read("ad_data"))


def day_hour_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up impression counts and revenue into hourly, daily and grand totals."""
    return reports.day_hour_rollup(Dataset(spark, data_dir).read("ad_data"))


def hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of hours with no impressions, which may indicate missing log files."""
    return reports.hourly_gaps(Dataset(spark, data_dir).read("ad_data"))


def top_buyers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten buyers by impression count for each day."""
    return reports.top_buyers_per_day(Dataset(spark, data_dir).read("ad_data"))


def advertiser_device_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate device categories into one row per advertiser."""
    return reports.advertiser_device_lists(Dataset(spark, data_dir).read("ad_data"))


def stored_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bundled SQL report of impressions, revenue and processed files per day."""
    dataset = Dataset(spark, data_dir)
    tables = {name: dataset.read(name) for name in ("ad_data", "processed_files")}
    return run_report(
        spark, DAILY_ACTIVITY_FILE.read_text("utf-8"), tables, DAILY_ACTIVITY_LABELS
    )
