"""DuckDB reference SQL for the queries in ``reports``."""

from adweir.plans.shared_sql import DAY, HOUR

RECORDS_BY_HOUR = f"""
SELECT {DAY} AS day, {HOUR} AS hour, count(*) AS record_count
FROM ad_data GROUP BY ALL ORDER BY 1 NULLS LAST, 2"""

REVENUE_BY_HOUR = f"""
SELECT {DAY} AS date, {HOUR} AS hour, sum(estimatedbackfillrevenue) AS total_backfill_revenue
FROM ad_data GROUP BY ALL ORDER BY 1 NULLS LAST, 2"""

BUYER_SUMMARY = """
SELECT buyer, count(*) AS record_count, sum(estimatedbackfillrevenue) AS total_revenue
FROM ad_data GROUP BY buyer"""

ADVERTISER_DEVICES = (
    "SELECT DISTINCT advertiser, devicecategory AS device_category FROM ad_data"
)

DAY_HOUR_ROLLUP = f"""
SELECT CASE grouping(day, hour) WHEN 0 THEN 'hour' WHEN 1 THEN 'day' ELSE 'all' END AS level,
       day, hour, count(*) AS record_count, sum(revenue) AS total_backfill_revenue
FROM (SELECT {DAY} AS day, {HOUR} AS hour, estimatedbackfillrevenue AS revenue FROM ad_data)
GROUP BY ROLLUP (day, hour)"""

HOURLY_GAPS = """
WITH filled AS (
    SELECT date_trunc('hour', time) AS start, count(*) AS records
    FROM ad_data WHERE time IS NOT NULL GROUP BY ALL)
SELECT start + INTERVAL 1 HOUR AS gap_start,
       lead(start) OVER hours AS gap_end,
       date_diff('hour', start, lead(start) OVER hours) - 1 AS missing_hours,
       records AS records_before,
       lead(records) OVER hours AS records_after
FROM filled WINDOW hours AS (ORDER BY start) QUALIFY missing_hours > 0"""

TOP_BUYERS_PER_DAY = f"""
WITH dated AS (
    SELECT {DAY} AS day, buyer, estimatedbackfillrevenue AS revenue,
           count(*) OVER (PARTITION BY {DAY}) AS day_records
    FROM ad_data WHERE time IS NOT NULL)
SELECT day,
       CAST(row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, buyer) AS INT) AS position,
       buyer, count(*) AS record_count, sum(revenue) AS total_revenue,
       count(*) / any_value(day_records) AS record_share
FROM dated WHERE buyer IS NOT NULL GROUP BY day, buyer QUALIFY position <= 10"""

ADVERTISER_DEVICE_LISTS = """
SELECT advertiser,
       list_sort(list_distinct(list(devicecategory))) AS device_categories,
       CAST(sum(records) AS BIGINT) AS record_count,
       CAST(sum(if(devicecategory IS NULL, records, 0)) AS BIGINT) AS uncategorised_count,
       any_value(devicecategory ORDER BY records DESC, devicecategory) AS main_category
FROM (SELECT advertiser, devicecategory, count(*) AS records FROM ad_data GROUP BY ALL)
GROUP BY advertiser"""

DAILY_ACTIVITY = f"""
WITH served AS (
    SELECT {DAY} AS day, count(*) AS records, sum(estimatedbackfillrevenue) AS revenue
    FROM ad_data GROUP BY ALL),
taken AS (
    SELECT CAST(processed_at AS DATE) AS day, count(DISTINCT filename) AS files
    FROM processed_files GROUP BY ALL)
SELECT coalesce(served.day, taken.day) AS day, coalesce(records, 0) AS record_count,
       revenue AS total_revenue, coalesce(files, 0) AS files_recorded
FROM served FULL JOIN taken ON served.day IS NOT DISTINCT FROM taken.day"""
