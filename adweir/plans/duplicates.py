"""Audits of duplicate impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adweir.operators import duplicates
from adweir.operators.clusters import find_retry_clusters
from adweir.operators.conform import conform_records
from adweir.operators.merge import union_history
from adweir.sources.dataset import Dataset


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows by key across the table and the batch."""
    return duplicates.count_duplicates(
        union_history(*_read_table_and_batch(spark, data_dir))
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys, distinguishing exact duplicates from revised records."""
    return duplicates.repeated_keys(*_read_table_and_batch(spark, data_dir))


def duplicate_conflict_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conflicts per column among records with the same key to show what a merge discards."""
    return duplicates.count_conflicts_by_column(
        union_history(*_read_table_and_batch(spark, data_dir))
    )


def duplicate_revenue_by_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much each buyer's totals would be overstated without deduplication."""
    return duplicates.compute_overstatement_by_buyer(
        *_read_table_and_batch(spark, data_dir)
    )


def duplicate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived duplicates by source file and the file where the key first appeared."""
    return duplicates.count_duplicates_by_source(
        conform_records(Dataset(spark, data_dir).read("raw_impressions"))
    )


def candidate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the impression primary key with other candidate keys."""
    return duplicates.compare_candidate_keys(
        union_history(*_read_table_and_batch(spark, data_dir))
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how many days late records arrive, to show when a day's data is complete."""
    return duplicates.summarize_late_arrivals(*_read_table_and_batch(spark, data_dir))


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster keys that are transitively linked by retries sharing an impression ID."""
    return find_retry_clusters(union_history(*_read_table_and_batch(spark, data_dir)))


def _read_table_and_batch(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    return dataset.read("ad_data"), dataset.read("new_impressions")
