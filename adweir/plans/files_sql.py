"""DuckDB reference SQL for the queries in ``files`` that do not parse log files."""

from adweir.plans.shared_sql import base_name

FILE_LISTING = f"""
SELECT object_name, {base_name("object_name")} AS filename,
       CASE WHEN ends_with(object_name, '.csv.gz') THEN 'csv.gz'
            WHEN ends_with(object_name, '.csv') THEN 'csv'
            WHEN ends_with(object_name, '.json') THEN 'json'
            ELSE 'unsupported' END AS format,
       octet_length(file_bytes) AS size_bytes, uploaded_at
FROM landing_files"""

NEW_FILES = f"""
SELECT object_name, filename FROM ({FILE_LISTING})
WHERE filename NOT IN (SELECT filename FROM processed_files)"""

SEEN_FILES = f"""
SELECT object_name, filename FROM ({FILE_LISTING})
WHERE filename IN (SELECT filename FROM processed_files)"""

LEDGER_AFTER_RECORDING = f"""
SELECT id, filename, processed_at FROM processed_files
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM processed_files) + row_number() OVER (ORDER BY filename),
       filename, TIMESTAMP '2024-04-01 06:00:00'
FROM (SELECT DISTINCT filename FROM ({NEW_FILES}))"""

LEDGER_RECONCILIATION = f"""
WITH objects AS (
    SELECT filename, count(*) AS objects, max(uploaded_at) AS last_uploaded_at
    FROM ({FILE_LISTING}) GROUP BY filename),
entries AS (
    SELECT filename, count(*) AS entries, max(processed_at) AS last_processed_at
    FROM processed_files GROUP BY filename)
SELECT filename,
       CASE WHEN entries IS NULL THEN 'pending' WHEN objects IS NULL THEN 'gone'
            WHEN last_uploaded_at > last_processed_at THEN 'changed' ELSE 'recorded' END AS status,
       coalesce(objects, 0) AS object_count, coalesce(entries, 0) AS ledger_count,
       last_uploaded_at, last_processed_at
FROM objects FULL JOIN entries USING (filename)"""

REDELIVERED_FILES = f"""
SELECT *, {base_name("object_name")} = {base_name("original_name")} AS same_base_name
FROM (
    SELECT object_name,
           first(object_name) OVER (PARTITION BY file_bytes ORDER BY uploaded_at, object_name)
               AS original_name,
           octet_length(file_bytes) AS size_bytes
    FROM landing_files)
WHERE size_bytes > 0 AND object_name <> original_name"""
