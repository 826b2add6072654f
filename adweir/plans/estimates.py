"""Sketches, samples and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from adweir.functions.keys import has_non_null_key
from adweir.models.device import predict_device
from adweir.models.revenue import estimate_buyer_revenue, predict_revenue
from adweir.models.traffic import forecast_last_week, flag_hourly_anomalies
from adweir.operators import sketches
from adweir.operators.merge import union_history
from adweir.schema import COLUMNS, KEY
from adweir.sources.dataset import Dataset
from adweir.sources.scratch import materialize


def approx_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the batch's duplicates per arrival day without shuffling its keys."""
    return sketches.estimate_duplicates(
        Dataset(spark, data_dir).read("new_impressions")
    )


def approx_stored_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a Bloom filter of the stored keys to flag batch keys that are definitely new."""
    dataset = Dataset(spark, data_dir)
    bloom_filter = materialize(
        sketches.build_bloom_filter(dataset.read("ad_data")), "key-filter"
    )
    batch_keys = (
        dataset.read("new_impressions")
        .filter(has_non_null_key())
        .select(KEY)
        .distinct()
    )
    return sketches.probe_bloom_filter(batch_keys, bloom_filter)


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 revenue per impression for each buyer."""
    return sketches.estimate_revenue_quantiles(Dataset(spark, data_dir).read("ad_data"))


def approx_heavy_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the line items that make up at least 1% of the batch, using fixed memory."""
    return sketches.find_frequent_line_items(
        Dataset(spark, data_dir).read("new_impressions")
    )


def sample_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of the keys with all their records, so that a trial merge is representative."""
    dataset = Dataset(spark, data_dir)
    sample = sketches.sample_keys(
        union_history(dataset.read("ad_data"), dataset.read("new_impressions"))
    )
    origin = when(col("is_new"), "new").otherwise("stored")
    return sample.select(origin.alias("origin"), *COLUMNS)


def predict_missing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict revenue where it is missing, and for the last week as validation."""
    return predict_revenue(Dataset(spark, data_dir).read("ad_data"))


def unpriced_revenue_by_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each buyer's missing revenue using the model's typical price per impression."""
    return estimate_buyer_revenue(Dataset(spark, data_dir).read("ad_data"))


def predict_device_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the device category where it is missing, and for the last week as validation."""
    return predict_device(Dataset(spark, data_dir).read("ad_data"))


def forecast_hourly_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last week's hourly traffic with a forecast based on earlier weeks."""
    return forecast_last_week(Dataset(spark, data_dir).read("ad_data"))


def hourly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in the last week whose traffic suggests a missing or duplicate delivery."""
    return flag_hourly_anomalies(forecast_hourly_records(spark, data_dir))
