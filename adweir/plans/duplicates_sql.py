"""DuckDB reference SQL for the queries in ``duplicates``."""

from adweir.operators.duplicates import CANDIDATE_KEYS
from adweir.plans.shared_sql import (
    VALIDATED_RECORDS,
    COLUMNS,
    DAY,
    HAS_KEY,
    KEY,
    KEYED_ROWS,
    TIEBREAK_ORDER,
    STORED_AND_NEW_ROWS,
)
from adweir.schema import VALUE_COLUMNS

DUPLICATE_COUNT = f"""
SELECT count(*) - count(DISTINCT ({KEY})) AS duplicates_dropped FROM ({STORED_AND_NEW_ROWS})"""

DUPLICATE_KEYS = f"""
SELECT {KEY}, count(*) AS row_count, count(DISTINCT ({COLUMNS})) AS version_count,
       bool_or(received_at IS NULL) AS is_stored, min(time) AS first_time, max(time) AS last_time
FROM ({STORED_AND_NEW_ROWS}) GROUP BY {KEY} HAVING row_count > 1"""

CONFLICTS_BY_COLUMN = f"""
WITH cells AS (
    SELECT key_number, unnest({VALUE_COLUMNS}) AS column_name,
           unnest([{", ".join(f"CAST({name} AS VARCHAR)" for name in VALUE_COLUMNS)}]) AS text
    FROM (SELECT *, dense_rank() OVER (ORDER BY {KEY}) AS key_number
          FROM ({KEYED_ROWS}) QUALIFY count(*) OVER (PARTITION BY {KEY}) > 1)),
verdicts AS (
    SELECT column_name, count(DISTINCT text) AS variants, bool_or(text IS NULL) AS has_null
    FROM cells GROUP BY column_name, key_number)
SELECT column_name, count(*) FILTER (variants > 1) AS conflicting_keys,
       count(*) FILTER (variants > 0 AND has_null) AS partly_null_keys
FROM (SELECT unnest({VALUE_COLUMNS}) AS column_name) LEFT JOIN verdicts USING (column_name)
GROUP BY column_name"""

OVERSTATEMENT_BY_BUYER = f"""
SELECT buyer,
       count(*) FILTER (is_kept) AS kept_count, sum(revenue) FILTER (is_kept) AS kept_revenue,
       count(*) FILTER (NOT is_kept) AS dropped_count,
       sum(revenue) FILTER (NOT is_kept) AS dropped_revenue
FROM (
    SELECT buyer, estimatedbackfillrevenue AS revenue,
           row_number() OVER (PARTITION BY {KEY} ORDER BY
               time DESC NULLS LAST, received_at DESC NULLS LAST, {TIEBREAK_ORDER}) = 1 AS is_kept
    FROM ({KEYED_ROWS}))
GROUP BY buyer"""

DUPLICATES_BY_SOURCE = f"""
SELECT source_file, first_file, count(*) AS repeated_records,
       count(DISTINCT ({KEY})) AS repeated_keys
FROM (
    SELECT {KEY}, source_file, first(source_file) OVER appearances AS first_file
    FROM ({VALIDATED_RECORDS}) WHERE {HAS_KEY}
    WINDOW appearances AS (PARTITION BY {KEY} ORDER BY source_file, row_no)
    QUALIFY row_number() OVER appearances > 1)
GROUP BY ALL"""

KEY_COMPARISON = f"WITH everything AS ({STORED_AND_NEW_ROWS})" + " UNION ALL ".join(f"""
    SELECT '{",".join(candidate)}' AS candidate,
           (SELECT count(*) FROM everything) - CAST(coalesce(sum(size), 0) AS BIGINT) AS null_rows,
           count(*) AS distinct_values,
           CAST(coalesce(sum(size - 1), 0) AS BIGINT) AS surplus_rows,
           coalesce(max(size), 0) AS largest_group
    FROM (SELECT count(*) AS size FROM everything
          WHERE {" AND ".join(f"{name} IS NOT NULL" for name in candidate)}
          GROUP BY {", ".join(candidate)})""" for candidate in CANDIDATE_KEYS)

LATE_ARRIVALS = f"""
SELECT CAST(received_at AS DATE) AS received_day,
       CAST(CAST(received_at AS DATE) - {DAY} AS INTEGER) AS days_late,
       count(*) AS record_count, count(is_stored) AS stored_key_count,
       sum(estimatedbackfillrevenue) AS total_revenue
FROM new_impressions LEFT JOIN (SELECT {KEY}, true AS is_stored FROM ad_data) USING ({KEY})
GROUP BY ALL"""

RETRY_CLUSTERS = f"""
WITH RECURSIVE mentions AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY {KEY}) AS node, {KEY}, impressionid
    FROM ({KEYED_ROWS}) WHERE impressionid <> ''),
nodes AS (SELECT DISTINCT node, {KEY} FROM mentions),
spokes AS (SELECT node, min(node) OVER (PARTITION BY impressionid) AS hub FROM mentions),
links(one, other) AS (
    SELECT node, hub FROM spokes WHERE node <> hub
    UNION SELECT hub, node FROM spokes WHERE node <> hub),
reached(node, origin) AS (
    SELECT one, one FROM links GROUP BY one HAVING one < min(other)
    UNION SELECT other, origin FROM reached JOIN links ON one = node WHERE origin < other),
labelled AS (SELECT node, min(origin) AS origin FROM reached GROUP BY node)
SELECT own.orderid, own.lineitemid, own.keypart, smallest.orderid AS cluster_orderid,
       smallest.lineitemid AS cluster_lineitemid, smallest.keypart AS cluster_keypart,
       count(*) OVER (PARTITION BY origin) AS cluster_size
FROM labelled JOIN nodes AS own USING (node) JOIN nodes AS smallest ON smallest.node = origin"""
