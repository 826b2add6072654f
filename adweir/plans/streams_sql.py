"""DuckDB reference SQL for the final results of the jobs in ``streams``."""

from adweir.plans.merges_sql import MERGED_TABLE
from adweir.plans.shared_sql import VALIDATED_RECORDS, DAY, HOUR, KEY

MERGED_HOURLY_TOTALS = f"""
SELECT {DAY} AS day, {HOUR} AS hour, count(*) AS record_count,
       sum(estimatedbackfillrevenue) AS total_backfill_revenue
FROM ({MERGED_TABLE}) GROUP BY ALL"""

MERGED_BUYER_TOTALS = f"""
SELECT buyer, count(*) AS record_count, sum(estimatedbackfillrevenue) AS total_revenue
FROM ({MERGED_TABLE}) GROUP BY buyer"""

NEW_ADVERTISER_DEVICES = """
SELECT advertiser, devicecategory AS device_category FROM new_impressions
EXCEPT SELECT advertiser, devicecategory FROM ad_data"""

DUPLICATES_BY_LINE_ITEM = f"""
SELECT orderid, lineitemid, count(*) AS record_count,
       count(DISTINCT ({KEY})) FILTER (is_stored IS NULL) AS new_keys,
       record_count - new_keys AS duplicates_dropped
FROM new_impressions LEFT JOIN (SELECT {KEY}, true AS is_stored FROM ad_data) USING ({KEY})
GROUP BY orderid, lineitemid"""

OUTCOMES_BY_FILE = f"""
SELECT source_file, if(reasons = '', 'accepted', reasons) AS outcome, count(*) AS record_count
FROM ({VALIDATED_RECORDS}) GROUP BY ALL"""
