"""DuckDB reference SQL for the queries in ``tables`` that do not read log files."""

from adweir.plans import reports_sql
from adweir.plans.shared_sql import COLUMNS, HAS_KEY, KEY

STORED_ROWS = f"SELECT {COLUMNS} FROM ad_data"

BATCH_ROWS = f"SELECT {COLUMNS} FROM new_impressions"

APPENDED_ROWS = f"{STORED_ROWS} UNION ALL {BATCH_ROWS}"

REPLACEMENT_ATTEMPTS = f"""
WITH keys AS (
    SELECT {HAS_KEY} AS has_key, count(*) AS records, max(time) AS time
    FROM new_impressions GROUP BY {KEY})
SELECT 1 AS attempt, CAST(coalesce(sum(records), 0) AS BIGINT) AS offered_rows,
       CAST(coalesce(sum(records) FILTER (NOT has_key), 0) AS BIGINT) AS null_key_rows,
       count(*) FILTER (has_key AND records > 1) AS repeated_keys,
       null_key_rows + repeated_keys = 0 AS published,
       if(published, offered_rows, (SELECT count(*) FROM ad_data)) AS table_rows,
       if(published, max(time), (SELECT max(time) FROM ad_data)) AS latest_time
FROM keys
UNION ALL
SELECT 2, count(*), 0, 0, true, count(*), max(time) FROM keys WHERE has_key"""

NEWEST_FIRST = f"""
SELECT row_number() OVER (ORDER BY time DESC NULLS LAST, {KEY}) AS position, {COLUMNS}
FROM ad_data"""

NUMBERED_REPORTS = f"""
SELECT report, row_no, day, hour, buyer, advertiser, device_category, record_count, revenue,
       files_recorded
FROM (
    SELECT 'records_by_hour' AS report, row_number() OVER (ORDER BY day, hour) AS row_no, *
    FROM ({reports_sql.RECORDS_BY_HOUR})
    UNION ALL BY NAME
    SELECT 'revenue_by_hour' AS report, row_number() OVER (ORDER BY day, hour) AS row_no, *
    FROM ({reports_sql.REVENUE_BY_HOUR}) AS hours(day, hour, revenue)
    UNION ALL BY NAME
    SELECT 'buyer_summary' AS report, *
    FROM ({reports_sql.BUYER_SUMMARY}) AS buyers(buyer, record_count, revenue)
    UNION ALL BY NAME
    SELECT 'advertiser_devices' AS report, * FROM ({reports_sql.ADVERTISER_DEVICES})
    UNION ALL BY NAME
    SELECT 'stored_sql_report' AS report, row_number() OVER (ORDER BY day) AS row_no, *
    FROM ({reports_sql.DAILY_ACTIVITY}) AS days(day, record_count, revenue, files_recorded))"""
