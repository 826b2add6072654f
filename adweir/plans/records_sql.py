"""DuckDB reference SQL for the queries in ``records``."""

from adweir.plans.shared_sql import (
    VALIDATED_RECORDS,
    COLUMNS,
    KEY,
    NUMBER_PATTERN,
    base_name,
    strict_flag_sql,
)
from adweir.schema import FLAGS, RAW_FIELDS

PARSED_TIMES = f"""
SELECT source_file, row_no, time, contains(reasons, 'bad_time') AS bad_time
FROM ({VALIDATED_RECORDS})"""

TRUTHY_FLAGS = (
    f"SELECT source_file, row_no, {', '.join(FLAGS)} FROM ({VALIDATED_RECORDS})"
)

STRICT_FLAGS = f"""
SELECT source_file, row_no, {", ".join(f"{strict_flag_sql(name)} AS {name}" for name in FLAGS)}
FROM raw_impressions"""

CONFORMED_RECORDS = f"SELECT source_file, row_no, {COLUMNS} FROM ({VALIDATED_RECORDS})"

REJECTED_RECORDS = f"""
SELECT source_file, row_no, reasons, bad_columns FROM ({VALIDATED_RECORDS}) WHERE reasons <> ''"""

FIELD_PROFILE = f"""
WITH fields AS (SELECT unnest({RAW_FIELDS}) AS column_name),
classified AS (
    SELECT column_name, nullif(text, '') AS present,
           CASE WHEN coalesce(text, '') = '' THEN 'missing'
                WHEN lower(text) IN ('true', 'false') THEN 'boolean'
                WHEN NOT regexp_full_match(text, {NUMBER_PATTERN}) THEN 'text'
                WHEN NOT regexp_full_match(text, '[+-]?[0-9]+') THEN 'decimal'
                WHEN TRY_CAST(text AS INTEGER) IS NOT NULL THEN 'int'
                WHEN TRY_CAST(text AS BIGINT) IS NOT NULL THEN 'bigint'
                ELSE 'decimal' END AS class
    FROM (SELECT unnest({RAW_FIELDS}) AS column_name, unnest([{", ".join(RAW_FIELDS)}]) AS text
          FROM raw_impressions))
SELECT column_name,
       count(*) FILTER (class = 'missing') AS missing_count,
       count(DISTINCT present) AS distinct_count,
       CAST(max(length(present)) AS INTEGER) AS max_length,
       count(*) FILTER (class = 'boolean') AS boolean_count,
       count(*) FILTER (class = 'int') AS int_count,
       count(*) FILTER (class = 'bigint') AS bigint_count,
       count(*) FILTER (class = 'decimal') AS decimal_count,
       count(*) FILTER (class = 'text') AS text_count
FROM fields LEFT JOIN classified USING (column_name) GROUP BY column_name"""

FILE_QUALITY = f"""
SELECT source_file, count(*) AS record_count, count(*) FILTER (NOT valid) AS rejected_count,
       count(*) FILTER (valid) - count(DISTINCT ({KEY})) FILTER (valid) AS duplicate_count,
       min(time) FILTER (valid) AS first_time, max(time) FILTER (valid) AS last_time,
       sum(estimatedbackfillrevenue) FILTER (valid) AS total_revenue
FROM (SELECT *, reasons = '' AS valid FROM ({VALIDATED_RECORDS})) GROUP BY source_file"""

LOAD_COMPLETENESS = f"""
SELECT source_file, count(*) AS record_count, count(*) FILTER (reasons = '') AS valid_count,
       count(*) FILTER (reasons = '' AND is_stored IS NULL) AS missing_count,
       CASE missing_count WHEN 0 THEN 'complete' WHEN valid_count THEN 'not_loaded'
            ELSE 'partial' END AS status
FROM ({VALIDATED_RECORDS}) LEFT JOIN (SELECT {KEY}, true AS is_stored FROM ad_data) USING ({KEY})
WHERE {base_name("source_file")} IN (SELECT filename FROM processed_files)
GROUP BY source_file"""

ERRORS_BY_COLUMN = f"""
WITH fields AS (
    SELECT source_file, row_no, unnest({RAW_FIELDS}) AS column_name,
           unnest([{", ".join(RAW_FIELDS)}]) AS text
    FROM raw_impressions),
texts AS (
    SELECT column_name, coalesce(text, '') AS written, count(*) AS records
    FROM fields JOIN ({REJECTED_RECORDS}) USING (source_file, row_no)
    WHERE list_contains(string_split(bad_columns, ','), column_name) GROUP BY ALL)
SELECT column_name, CAST(sum(records) AS BIGINT) AS record_count, count(*) AS distinct_texts,
       first(written ORDER BY records DESC, written) AS commonest_text,
       max(records) AS commonest_count
FROM texts GROUP BY column_name"""

FLAG_DISAGREEMENTS = f"""
SELECT flag, text, truthy, {strict_flag_sql("text")} AS strict, count(*) AS record_count
FROM (
    SELECT unnest({FLAGS}) AS flag,
           unnest([{", ".join(f"written.{name}" for name in FLAGS)}]) AS text,
           unnest([{", ".join(f"typed.{name}" for name in FLAGS)}]) AS truthy
    FROM raw_impressions AS written JOIN ({TRUTHY_FLAGS}) AS typed USING (source_file, row_no))
WHERE truthy IS DISTINCT FROM strict GROUP BY ALL"""
