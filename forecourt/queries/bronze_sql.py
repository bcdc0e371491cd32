"""DuckDB reference SQL for queries in :mod:`forecourt.queries.bronze` that need no JSON parsing."""

from forecourt.queries.shared_sql import LANDED_CTE, UPLOADABLE, to_utc

LAND_BRONZE = f"""
WITH {LANDED_CTE}
SELECT *, CASE WHEN upload_run IS NULL THEN 'kept'
               WHEN file_name IN (SELECT file_name FROM bronze_files) THEN 'replaced'
               ELSE 'added' END AS outcome
FROM landed"""

UPLOAD_RUN_AUDIT = f"""
WITH versions AS (
    SELECT upload_run, s.payload, {UPLOADABLE} AS taken,
           coalesce(lag(s.payload) OVER (PARTITION BY file_name ORDER BY upload_run), b.payload)
               AS previous
    FROM staged_files s LEFT JOIN bronze_files b USING (file_name))
SELECT upload_run,
       count(*) FILTER (NOT taken) AS ignored_files,
       count(*) FILTER (taken AND previous IS NULL) AS new_files,
       count(*) FILTER (taken AND previous = payload) AS unchanged_files,
       count(*) FILTER (taken AND previous <> payload) AS changed_files,
       coalesce(sum(strlen(payload)) FILTER (taken), 0)::BIGINT AS uploaded_bytes
FROM versions GROUP BY 1"""

BRONZE_MANIFEST = f"""
SELECT file_name, strlen(payload) AS size_bytes, {to_utc("landed_at")} AS landed_at,
       ends_with(lower(file_name), '.json') AS signals_input,
       {UPLOADABLE} AND file_name[1] NOT IN ('_', '.') AS is_scanned
FROM bronze_files"""

BRONZE_COMPACTION = f"""
SELECT {to_utc("landed_at")}::DATE AS landed_date, count(*) AS file_count,
       sum(strlen(payload))::BIGINT AS total_bytes, max(strlen(payload)) AS largest_bytes,
       count(*) FILTER (payload = '') AS empty_files
FROM bronze_files GROUP BY 1"""
