"""Hourly impression forecasting and anomaly detection.

Means per weekday and hour are noisy with only a few weeks of history. A multiplicative baseline
(weekday factor times hour-of-day profile) is stable, but misses interactions such as a Friday
evening peak. The forecast shrinks the means towards this baseline, weighting them by the share of
their squared deviation that sampling noise does not explain.

A single pass counts rows per hour. The model then operates on the 168 hours of a week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
)

from adweir.functions.clock import event_hour
from adweir.models.features import DAYS_PER_WEEK, epoch_day
from adweir.sources.scratch import materialize


def forecast_last_week(impressions: DataFrame) -> DataFrame:
    """Return actual and expected hourly counts for the last week, fitted on earlier data."""
    timestamped = impressions.filter(col("time").isNotNull())
    counts = timestamped.groupBy(
        epoch_day().alias("day"), event_hour().alias("hour")
    ).count()
    counts = materialize(counts, "hourly-counts")
    first_day, last_day = counts.agg(F.min("day"), F.max("day")).first()
    week_hours = 0 if last_day is None else DAYS_PER_WEEK * 24
    week_start = (last_day or 0) - DAYS_PER_WEEK + 1

    is_training = col("day") < week_start
    count = col("count")
    observed = counts.select(
        pmod(col("day") - week_start, lit(DAYS_PER_WEEK)).alias("weekday"),
        "hour",
        when(is_training, 0).otherwise(count).alias("record_count"),
        when(is_training, count).otherwise(0.0).alias("past"),
    )
    hour_spine = impressions.sparkSession.range(week_hours, numPartitions=1).selectExpr(
        "int(id div 24)", "int(id % 24)", "0L", "0D"
    )
    hourly_stats = (
        observed.union(hour_spine)
        .groupBy("weekday", "hour")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.sum("past").alias("total"),
            F.sum(col("past") ** 2).alias("squares"),
        )
        .withColumn("day", col("weekday") + week_start)
        .withColumn(
            "weeks", greatest(floor((col("day") - first_day) / DAYS_PER_WEEK), lit(0))
        )
    )
    return _with_expected_count(hourly_stats).select(
        date_from_unix_date("day").alias("day"),
        "hour",
        "record_count",
        "expected_count",
    )


def flag_hourly_anomalies(
    forecast: DataFrame, z_threshold: float = 4.0, tolerance: float = 0.3
) -> DataFrame:
    """Classify each forecast hour as ``short``, ``excess`` or ``normal``.

    An hour is anomalous if its absolute z-score exceeds ``z_threshold`` and its relative error
    exceeds ``tolerance``. These limit false positives in low- and high-traffic hours respectively.
    """
    actual = col("record_count")
    expected = col("expected_count")
    # The Anscombe transform gives Poisson counts a standard deviation of about 1.
    z_score = 2 * (sqrt(actual + 3 / 8) - sqrt(expected + 3 / 8))
    status = (
        when((z_score < -z_threshold) & (actual < expected * (1 - tolerance)), "short")
        .when((z_score > z_threshold) & (actual > expected * (1 + tolerance)), "excess")
        .otherwise("normal")
    )
    return forecast.withColumns({"deviation": z_score, "verdict": status})


def _mean_over(*partition_columns: str) -> Column:
    window = Window.partitionBy(*partition_columns)
    return try_divide(F.sum("total").over(window), F.sum("weeks").over(window))


def _with_expected_count(hourly_stats: DataFrame) -> DataFrame:
    """Add ``expected_count`` from each hour's historical week count, sum and sum of squares."""
    weekday_factor = coalesce(try_divide(_mean_over("weekday"), _mean_over()), lit(1.0))
    hourly_stats = hourly_stats.coalesce(1).withColumns(
        {
            "mean": try_divide("total", "weeks"),
            "product": coalesce(_mean_over("hour") * weekday_factor, lit(0.0)),
        }
    )
    mean = col("mean")
    baseline = col("product")
    weeks = col("weeks")
    # Sample variance is undefined for a single week, so fall back to Poisson variance (the mean).
    variance = coalesce(
        try_divide(col("squares") - col("total") * mean, weeks - 1), mean
    )
    global_window = Window.partitionBy()
    sampling_variance = F.sum(try_divide(variance, weeks)).over(global_window)
    squared_deviation = F.sum((mean - baseline) ** 2).over(global_window)
    weight = least(
        greatest(1 - try_divide(sampling_variance, squared_deviation), lit(0.0)),
        lit(1.0),
    )
    expected = coalesce(weight * mean + (1 - weight) * baseline, baseline)
    return hourly_stats.withColumn("expected_count", expected)
