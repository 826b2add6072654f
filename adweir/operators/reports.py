"""Reports over the impression table.

Each report reads only the columns it needs and aggregates before shuffling. The only
unpartitioned window runs over one row per hour, so its size is bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from adweir.functions.clock import (
    day_and_hour,
    event_day,
    event_hour,
    to_epoch_hour,
    from_epoch_hour,
)
from adweir.operators.columns import align_to_schema
from adweir.schema import BIGINT, DATE, DOUBLE, INT, REVENUE, TEXT, struct_of

COMBINED_REPORT_SCHEMA = struct_of(
    report=TEXT,
    day=DATE,
    hour=INT,
    buyer=TEXT,
    advertiser=TEXT,
    device_category=TEXT,
    record_count=BIGINT,
    revenue=DOUBLE,
)


def _count_and_revenue_aggs(revenue_alias: str) -> list[Column]:
    return [count("*").alias("record_count"), F.sum(REVENUE).alias(revenue_alias)]


def sort_by_day_and_hour(report: DataFrame) -> DataFrame:
    """Sort an hourly report by day and hour, with nulls last."""
    return report.orderBy(asc_nulls_last("day"), asc_nulls_last("hour"))


def hourly_totals(impressions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate record count and revenue by day, hour and any extra columns in ``by``."""
    return impressions.groupBy(*day_and_hour(), *by).agg(
        *_count_and_revenue_aggs("total_backfill_revenue")
    )


def records_by_hour(impressions: DataFrame) -> DataFrame:
    """Count records per day and hour, in chronological order."""
    return sort_by_day_and_hour(
        hourly_totals(impressions).drop("total_backfill_revenue")
    )


def revenue_by_hour(impressions: DataFrame) -> DataFrame:
    """Sum revenue per date and hour, in chronological order. All-null revenue sums to null."""
    report = sort_by_day_and_hour(hourly_totals(impressions).drop("record_count"))
    return report.withColumnRenamed("day", "date")


def buyer_summary(impressions: DataFrame) -> DataFrame:
    """Aggregate record count and revenue by buyer."""
    return impressions.groupBy("buyer").agg(*_count_and_revenue_aggs("total_revenue"))


def advertiser_devices(impressions: DataFrame) -> DataFrame:
    """Return the distinct advertiser and device category pairs, including nulls."""
    category = col("devicecategory").alias("device_category")
    return impressions.select("advertiser", category).distinct()


def build_standard_reports(
    impressions: DataFrame, duplicates_dropped: int
) -> dict[str, DataFrame]:
    """Build the five standard reports, keyed by name."""
    one_row = impressions.sparkSession.range(1, numPartitions=1)
    duplicate_count = lit(duplicates_dropped).cast("bigint").alias("duplicates_dropped")
    return {
        "records_by_hour": records_by_hour(impressions),
        "revenue_by_hour": revenue_by_hour(impressions),
        "buyer_summary": buyer_summary(impressions),
        "advertiser_devices": advertiser_devices(impressions),
        "duplicate_count": one_row.select(duplicate_count),
    }


def union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union the standard reports into ``COMBINED_REPORT_SCHEMA``, naming each in ``report``."""
    column_mapping = {
        "date": "day",
        "total_backfill_revenue": "revenue",
        "total_revenue": "revenue",
        "duplicates_dropped": "record_count",
    }
    labelled = [
        df.withColumnsRenamed(column_mapping).withColumn("report", lit(name))
        for name, df in reports.items()
    ]
    return reduce(
        DataFrame.union,
        [align_to_schema(df, COMBINED_REPORT_SCHEMA) for df in labelled],
    )


def day_hour_rollup(impressions: DataFrame) -> DataFrame:
    """Return hourly totals, daily subtotals and a grand total (present even for empty input)."""
    sum_aggs = [
        coalesce(F.sum("record_count"), lit(0)).alias("record_count"),
        F.sum("total_backfill_revenue").alias("total_backfill_revenue"),
    ]
    hourly = hourly_totals(impressions)
    daily = hourly.groupBy("day").agg(*sum_aggs).withColumn("level", lit("day"))
    grand_total = hourly.agg(*sum_aggs).withColumn("level", lit("all"))
    return (
        hourly.select(lit("hour").alias("level"), "*")
        .unionByName(daily, allowMissingColumns=True)
        .unionByName(grand_total, allowMissingColumns=True)
    )


def hourly_gaps(impressions: DataFrame) -> DataFrame:
    """Find gaps of hours with no records, with the record counts before and after each gap."""
    hourly_counts = (
        impressions.filter(col("time").isNotNull())
        .groupBy(to_epoch_hour(event_day(), event_hour()).alias("hour"))
        .agg(count("*").alias("records"))
    )
    next_row = lead(struct("hour", "records")).over(Window.orderBy("hour"))
    return (
        hourly_counts.withColumn("next", next_row)
        .filter(col("next.hour") > col("hour") + 1)
        .select(
            from_epoch_hour(col("hour") + 1).alias("gap_start"),
            from_epoch_hour(col("next.hour")).alias("gap_end"),
            (col("next.hour") - col("hour") - 1).alias("missing_hours"),
            col("records").alias("records_before"),
            col("next.records").alias("records_after"),
        )
    )


def top_buyers_per_day(impressions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top buyers by record count, with their share of the daily total."""
    dated = impressions.filter(col("time").isNotNull()).withColumn("day", event_day())
    rank_window = Window.partitionBy("day").orderBy(desc("record_count"), "buyer")
    top_buyers = (
        dated.filter(col("buyer").isNotNull())
        .groupBy("day", "buyer")
        .agg(*_count_and_revenue_aggs("total_revenue"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
    )
    # Summing over the same window would stop Spark from pushing the top-N limit down to each task.
    daily_counts = dated.groupBy("day").agg(count("*").alias("day_records"))
    share = (col("record_count") / col("day_records")).alias("record_share")
    return top_buyers.join(daily_counts, "day").select(
        "day", "position", "buyer", "record_count", "total_revenue", share
    )


def advertiser_device_lists(impressions: DataFrame) -> DataFrame:
    """Return one row per advertiser with its device categories and the most frequent one."""
    pair_counts = impressions.groupBy("advertiser", "devicecategory").agg(
        count("*").alias("rows")
    )
    has_category = col("devicecategory").isNotNull()
    sort_key = when(
        has_category, struct((-col("rows")).alias("rank"), "devicecategory")
    )
    return pair_counts.groupBy("advertiser").agg(
        sort_array(collect_list("devicecategory")).alias("device_categories"),
        F.sum("rows").alias("record_count"),
        F.sum(when(has_category, 0).otherwise(col("rows"))).alias(
            "uncategorised_count"
        ),
        F.min(sort_key)["devicecategory"].alias("main_category"),
    )
