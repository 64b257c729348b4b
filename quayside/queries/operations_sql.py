"""DuckDB reference SQL for the ``operations`` queries."""

from quayside.queries.shared_sql import (
    FINAL_COPIES,
    PREFIX,
    RUN_NAME,
    VERSIONS,
    is_data_file,
    landing_name,
    to_utc,
)

LIST_REMOTE_DIRECTORIES = f"""
WITH entries AS (
    SELECT source_id, file_path AS entry_name, octet_length(file_bytes) AS size_bytes, modified_at
    FROM remote_files WHERE NOT contains(file_path, '/')
    UNION ALL
    SELECT DISTINCT source_id, split_part(file_path, '/', 1) || '/', NULL, NULL
    FROM remote_files WHERE contains(file_path, '/')
)
SELECT source_id, entry_name, remote_name || ':' || remote_dir || '/' || entry_name AS remote_uri,
       size_bytes, modified_at, {is_data_file("entry_name")} AS is_selected
FROM entries JOIN ingest_sources USING (source_id)
"""

INGEST_CHANGED_FILES = f"""
SELECT bucket_name, object_name, file_id,
       CASE WHEN generation IS NULL THEN 'new'
            WHEN c.size_bytes <> v.size_bytes THEN 'size'
            WHEN modified_at IS NULL OR modified_at > created_at THEN 'time' END AS reason,
       c.size_bytes, md5
FROM {FINAL_COPIES} c LEFT JOIN (FROM {VERSIONS} WHERE is_live) v USING (bucket_name, object_name)
WHERE reason IS NOT NULL
"""

_MOMENT = "TIMESTAMPTZ '2026-03-10 00:00:00+00'"
_HIGHEST = (
    "QUALIFY generation = max(generation) OVER (PARTITION BY bucket_name, object_name)"
)

RESTORE_BUCKETS_AS_OF = f"""
SELECT bucket_name, object_name, past.generation, octet_length(past.file_bytes) AS size_bytes,
       md5(past.file_bytes) AS md5,
       CASE WHEN latest.deleted_at IS NOT NULL THEN 'deleted'
            WHEN latest.file_bytes = past.file_bytes THEN 'same'
            ELSE 'changed' END AS since_then
FROM (FROM bucket_objects WHERE created_at <= {_MOMENT} {_HIGHEST}) past
JOIN (FROM bucket_objects {_HIGHEST}) latest USING (bucket_name, object_name)
WHERE past.deleted_at IS NULL OR past.deleted_at > {_MOMENT}
"""

FOLDER_STORAGE_ROLLUP = f"""
SELECT bucket_name, left(object_name, cut) AS folder,
       count(*) FILTER (is_live) AS live_objects,
       sum(if(is_live, size_bytes, 0))::BIGINT AS live_bytes,
       count(*) FILTER (NOT is_live) AS old_versions,
       sum(if(is_live, 0, size_bytes))::BIGINT AS old_bytes
FROM (SELECT *, unnest(range(length(object_name) + 1)) AS cut FROM {VERSIONS})
WHERE cut = 0 OR object_name[cut] = '/'
GROUP BY ALL
"""

REDUNDANT_COPY_REPORT = f"""
WITH compared AS (
    SELECT *, lag(file_bytes) OVER history = file_bytes
                  AND lag(deleted_at) OVER history IS NULL AS is_redundant
    FROM {VERSIONS} WINDOW history AS (PARTITION BY bucket_name, object_name ORDER BY generation)
)
SELECT bucket_name, {to_utc("created_at")}::DATE AS created_on, count(*) AS versions,
       sum(size_bytes)::BIGINT AS total_bytes, count(*) FILTER (is_redundant) AS redundant_versions,
       sum(if(is_redundant, size_bytes, 0))::BIGINT AS redundant_bytes
FROM compared GROUP BY ALL
"""

RESOLVE_JOB_LAUNCHES = f"""
WITH launches AS (
    SELECT *, {RUN_NAME} AS run_name,
           job_kind = 'encode' AND schema_location || target_location || result_location IS NOT NULL
               AS encodes,
           job_kind = 'ingest' AND bucket_name IS NOT NULL AS ingests
    FROM job_launches LEFT JOIN ingest_sources USING (source_id)
)
SELECT launch_id, run_name, count(*) OVER (PARTITION BY run_name) > 1 AS name_clash,
       encodes OR ingests AS is_valid,
       CASE WHEN encodes THEN target_location
            WHEN ingests THEN remote_name || ':' || remote_dir END AS input_uri,
       CASE WHEN encodes THEN rtrim(result_location, '/') || '/encoded.parquet'
            WHEN ingests THEN 'gs://' || bucket_name || '/' || {PREFIX} END AS output_uri,
       CASE WHEN encodes THEN coalesce(codec, 'snappy') END AS codec,
       CASE WHEN ingests THEN coalesce(port_no, 22) END AS port_no
FROM launches
"""

MISSED_DAILY_RUNS = f"""
WITH covered AS (
    SELECT DISTINCT source_id, {to_utc("launched_at")}::DATE AS run_day
    FROM job_launches WHERE job_kind = 'ingest' AND source_id IS NOT NULL
), due AS (
    SELECT source_id, began + unnest(range(ended - began + 1))::INT AS run_day, ended
    FROM (SELECT source_id, min(run_day) AS began, max(max(run_day)) OVER () AS ended
          FROM covered GROUP BY source_id)
), missed AS (
    SELECT *, run_day - (row_number() OVER (PARTITION BY source_id ORDER BY run_day))::INT
                  AS stretch
    FROM due ANTI JOIN covered USING (source_id, run_day)
)
SELECT source_id, min(run_day) AS first_day, max(run_day) AS last_day,
       count(*)::INT AS missed_days, max(run_day) < max(ended) AS resumed
FROM missed GROUP BY source_id, stretch
"""

_FETCHES = """(
    FROM (SELECT *, unnest(split(log_text, chr(10))) AS file_name
          FROM (SELECT DISTINCT * FROM transfer_logs))
    WHERE file_name <> ''
)"""

TRANSFER_AUDIT_TABLE = f"""
SELECT launch_id, worker_name, file_name, count(*) AS fetch_count, uploaded_at,
       {RUN_NAME} AS run_name
FROM {_FETCHES} LEFT JOIN job_launches USING (launch_id) GROUP BY ALL
"""

WORKER_LOAD_BALANCE = f"""
WITH fetched AS {_FETCHES}, loads AS (
    SELECT launch_id, count(file_name) AS files
    FROM (SELECT DISTINCT launch_id, worker_name FROM transfer_logs)
    LEFT JOIN fetched USING (launch_id, worker_name)
    GROUP BY launch_id, worker_name
)
SELECT launch_id, count(*) AS workers, count(*) FILTER (files = 0) AS idle_workers,
       sum(files)::BIGINT AS fetches, min(files) AS min_load, max(files) AS max_load,
       (SELECT count(DISTINCT file_name) FROM fetched
        WHERE launch_id = l.launch_id) AS distinct_files,
       max(files) / nullif(avg(files), 0) AS imbalance
FROM loads l GROUP BY launch_id
"""

UNLANDED_TRANSFERS = f"""
WITH expected AS (
    SELECT DISTINCT launch_id, file_name, source_id, bucket_name,
           {landing_name("file_name")} AS object_name, launched_at,
           (SELECT max(uploaded_at) FROM transfer_logs WHERE launch_id = f.launch_id) AS ended_at
    FROM {_FETCHES} f JOIN job_launches USING (launch_id) JOIN ingest_sources USING (source_id)
)
SELECT launch_id, file_name, source_id, bucket_name, object_name,
       min(created_at) FILTER (created_at > ended_at) AS next_landed_at
FROM expected LEFT JOIN bucket_objects USING (bucket_name, object_name)
GROUP BY ALL
HAVING count(*) FILTER (created_at BETWEEN launched_at AND ended_at) = 0
"""

WATCHER_UPLOAD_ATTEMPTS = """
WITH lines AS (SELECT DISTINCT * FROM watcher_log), starts AS (
    SELECT host_name, line_no, line_text[11:] AS rest, strpos(reverse(rest), ' ot ') AS from_end
    FROM lines WHERE starts_with(line_text, 'Uploading ') AND contains(line_text[11:], ' to ')
), attempts AS (
    SELECT host_name, line_no, left(rest, length(rest) - from_end - 3) AS file_path,
           right(rest, from_end - 1) AS target_uri,
           lead(line_no) OVER (PARTITION BY host_name ORDER BY line_no) AS next_attempt
    FROM starts
)
SELECT a.host_name, a.line_no, file_path, target_uri,
       coalesce(arg_min(if(line_text LIKE 'Uploaded%', 'uploaded', 'failed'), l.line_no), 'unknown')
           AS outcome,
       min(l.line_no) AS closing_line_no
FROM attempts a
LEFT JOIN lines l
  ON l.host_name = a.host_name AND l.line_no > a.line_no
 AND (next_attempt IS NULL OR l.line_no < next_attempt)
 AND line_text IN ('Uploaded. Deleting ' || file_path, 'Upload failed for ' || file_path)
GROUP BY ALL
"""

WATCHER_STUCK_FILES = """
WITH lines AS (SELECT DISTINCT * FROM watcher_log), failures AS (
    SELECT host_name, line_no, line_text[19:] AS file_path
    FROM lines WHERE starts_with(line_text, 'Upload failed for ')
)
SELECT host_name, file_path, count(*) AS open_failures, min(line_no) AS first_line_no,
       max(line_no) AS last_line_no,
       (SELECT count(*) FROM lines
        WHERE host_name = f.host_name AND line_text = 'Uploaded. Deleting ' || file_path
       ) AS earlier_uploads
FROM failures f
WHERE NOT EXISTS (
    FROM lines WHERE host_name = f.host_name AND line_no > f.line_no
                 AND line_text = 'Uploaded. Deleting ' || file_path)
GROUP BY host_name, file_path
"""
