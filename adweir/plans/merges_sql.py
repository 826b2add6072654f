"""DuckDB reference SQL for the queries in ``merges``."""

from adweir.plans.shared_sql import (
    COLUMNS,
    DAY,
    HAS_KEY,
    HOUR,
    KEY,
    KEYED_ROWS,
    latest_per_key_sql,
)

LATEST_BATCH_ROWS = latest_per_key_sql("SELECT * FROM new_impressions", "received_at")

MERGED_TABLE = (
    f"SELECT {COLUMNS} FROM ({latest_per_key_sql(KEYED_ROWS, 'received_at')})"
)

CHANGES_BY_DAY = f"""
WITH merged AS ({MERGED_TABLE}),
marked AS (
    SELECT time, 'before' AS mark FROM ad_data
    UNION ALL SELECT time, 'removed' FROM (FROM ad_data EXCEPT FROM merged)
    UNION ALL SELECT time, 'added' FROM (FROM merged EXCEPT FROM ad_data)
    UNION ALL SELECT time, 'after' FROM merged)
SELECT {DAY} AS day,
       count(*) FILTER (mark = 'before') AS rows_before,
       count(*) FILTER (mark = 'removed') AS rows_removed,
       count(*) FILTER (mark = 'added') AS rows_added,
       count(*) FILTER (mark = 'after') AS rows_after
FROM marked GROUP BY ALL"""

DAILY_MERGE_METRICS = f"""
WITH daily AS (
    SELECT {KEY}, CAST(received_at AS DATE) AS run_day, count(*) AS records,
           coalesce(max(time), '-infinity') AS time
    FROM new_impressions GROUP BY {KEY}, run_day),
earlier AS (
    SELECT {KEY}, DATE '-infinity' AS run_day, coalesce(time, '-infinity') AS time FROM ad_data
    UNION ALL SELECT {KEY}, run_day, time FROM daily),
judged AS (
    SELECT *, {HAS_KEY} AS has_key,
           (SELECT max(e.time) FROM earlier e
            WHERE e.orderid = d.orderid AND e.lineitemid = d.lineitemid
              AND e.keypart = d.keypart AND e.run_day < d.run_day) AS table_time
    FROM daily d),
runs AS (
    SELECT run_day, CAST(sum(records) AS BIGINT) AS batch_rows,
           CAST(sum(if(has_key, 0, records)) AS BIGINT) AS null_key_rows,
           count(*) FILTER (has_key AND table_time IS NULL) AS inserted_keys,
           count(*) FILTER (time >= table_time) AS replaced_keys,
           count(*) FILTER (time < table_time) AS stale_keys
    FROM judged GROUP BY run_day)
SELECT *, batch_rows - null_key_rows - inserted_keys AS duplicates_dropped,
       (SELECT count(*) FROM ad_data)
           + CAST(sum(inserted_keys) OVER (ORDER BY run_day) AS BIGINT) AS table_rows
FROM runs"""

CHANGE_FEED = f"""
WITH candidate AS (SELECT {COLUMNS} FROM ({LATEST_BATCH_ROWS})),
sizes AS (SELECT {KEY}, count(*) AS batch_rows FROM new_impressions GROUP BY ALL)
SELECT {KEY},
       CASE WHEN kept.keypart IS NULL THEN 'insert'
            WHEN kept.time > coalesce(candidate.time, '-infinity') THEN 'stale'
            WHEN kept IS NOT DISTINCT FROM candidate THEN 'unchanged'
            ELSE 'update' END AS action,
       batch_rows, kept.time AS stored_time, kept.estimatedbackfillrevenue AS stored_revenue,
       candidate.time AS batch_time, candidate.estimatedbackfillrevenue AS batch_revenue
FROM candidate JOIN sizes USING ({KEY}) LEFT JOIN ad_data AS kept USING ({KEY})"""

HOURLY_TOTALS_BEFORE_AND_AFTER = f"""
SELECT {DAY} AS day, {HOUR} AS hour, count(*) FILTER (NOT is_merged) AS count_before,
       count(*) FILTER (is_merged) AS record_count,
       sum(estimatedbackfillrevenue) FILTER (is_merged) AS total_backfill_revenue
FROM (SELECT *, false AS is_merged FROM ad_data UNION ALL SELECT *, true FROM ({MERGED_TABLE}))
GROUP BY ALL"""

_NON_RETRACTED_ROWS = f"""FROM ({KEYED_ROWS})
    WHERE CAST(received_at AS DATE) IS DISTINCT FROM DATE '2024-03-27'"""

RETRACTED_CHANGES = f"""
WITH earlier AS ({MERGED_TABLE}),
later AS (SELECT {COLUMNS} FROM ({latest_per_key_sql(_NON_RETRACTED_ROWS, "received_at")}))
SELECT {KEY}, if(later.keypart IS NULL, 'removed', 'restored') AS action,
       earlier.time AS time_before, earlier.estimatedbackfillrevenue AS revenue_before,
       later.time AS time_after, later.estimatedbackfillrevenue AS revenue_after
FROM earlier LEFT JOIN later USING ({KEY})
WHERE earlier IS DISTINCT FROM later"""
