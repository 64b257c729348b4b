"""DuckDB reference SQL for the ``feed`` queries."""

from quayside.operators.routing import ENCODED_OBJECT, RESULT_OBJECT
from quayside.queries.shared_sql import (
    ARRIVALS,
    DATASET,
    MESSAGES,
    PAYLOAD_SIZE,
    TABLE,
    URI,
    VERSIONS,
    ascii_lower,
    parse_bigint,
    parse_timestamp,
    millis_between,
    route,
)

PARSE_NOTIFICATIONS = f"""
SELECT delivery_id, is_valid, bucket_name, object_name, event_type, generation, event_time,
       message_id, publish_time, subscription
FROM {MESSAGES}
"""

PARSE_OBJECT_METADATA = f"""
SELECT delivery_id, payload ->> 'kind' AS kind, payload ->> 'id' AS object_id,
       payload ->> 'selfLink' AS self_link, payload ->> 'name' AS object_name,
       payload ->> 'bucket' AS bucket_name, {parse_bigint("(payload ->> 'generation')")} AS generation,
       {parse_bigint("(payload ->> 'metageneration')")} AS metageneration,
       payload ->> 'contentType' AS content_type,
       {parse_timestamp("(payload ->> 'timeCreated')")} AS time_created,
       {parse_timestamp("(payload ->> 'updated')")} AS updated_at,
       payload ->> 'storageClass' AS storage_class,
       {parse_timestamp("(payload ->> 'timeStorageClassUpdated')")} AS time_storage_class_updated,
       {PAYLOAD_SIZE} AS size_bytes, payload ->> 'md5Hash' AS md5_hash,
       payload ->> 'mediaLink' AS media_link, payload ->> 'crc32c' AS crc32c,
       payload ->> 'etag' AS etag
FROM {MESSAGES} WHERE payload IS NOT NULL
"""

ROUTE_OBJECTS = f"""
SELECT delivery_id, {URI} AS uri, {route("object_name")} AS route,
       CASE WHEN route LIKE 'load%' THEN {DATASET} END AS dataset,
       CASE WHEN route LIKE 'load%' THEN {TABLE} END AS table_name,
       'warehouse.' || dataset || '.' || table_name AS table_id
FROM {ARRIVALS}
"""

PUBLISH_CSV_URIS = f"""
SELECT delivery_id, {URI} AS uri, strlen(uri) AS size_bytes
FROM {ARRIVALS} WHERE ends_with(object_name, '.csv')
"""

IGNORED_ARRIVALS = rf"""
SELECT regexp_extract(object_name, '^([^/]*)/', 1) AS top_folder,
       regexp_extract(object_name, '\.([^./]*)$', 1) AS extension,
       count(*) AS deliveries, count(DISTINCT (bucket_name, object_name)) AS object_count,
       count(DISTINCT (bucket_name, object_name))
           FILTER ({route(ascii_lower("object_name"))} <> 'ignore') AS near_misses,
       max(received_at) AS last_received_at
FROM {ARRIVALS} WHERE {route("object_name")} = 'ignore' GROUP BY ALL
"""

STALE_LOAD_EVENTS = f"""
SELECT delivery_id, a.bucket_name, a.object_name, a.generation AS announced_generation,
       CASE WHEN deleted_at IS NULL OR deleted_at > received_at THEN v.generation END
           AS read_generation,
       CASE WHEN read_generation IS NULL THEN 'gone'
            WHEN read_generation = a.generation THEN 'current'
            WHEN read_generation > a.generation THEN 'newer'
            ELSE 'older' END AS verdict
FROM {ARRIVALS} a
LEFT JOIN bucket_objects v
  ON v.bucket_name = a.bucket_name AND v.object_name = a.object_name AND created_at <= received_at
WHERE ends_with(a.object_name, '.csv') AND a.generation IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY v.generation DESC) = 1
"""

MISSED_NOTIFICATIONS = f"""
SELECT bucket_name, object_name, generation, created_at, is_live,
       is_live AND {route("object_name")} <> 'ignore' AS needs_replay
FROM {VERSIONS} ANTI JOIN {ARRIVALS} USING (bucket_name, object_name, generation)
"""

OVERWRITE_CHAINS = f"""
WITH RECURSIVE versions AS (
    SELECT bucket_name, object_name, generation,
           max(overwrote) FILTER (overwrote < generation) AS link
    FROM {ARRIVALS} WHERE generation IS NOT NULL GROUP BY bucket_name, object_name, generation
), chains AS (
    SELECT bucket_name, object_name, generation, generation AS root_generation,
           0::BIGINT AS depth, link IS NOT NULL AS is_broken
    FROM versions v
    WHERE NOT EXISTS (
        FROM versions
        WHERE bucket_name = v.bucket_name AND object_name = v.object_name AND generation = v.link)
    UNION ALL
    SELECT v.bucket_name, v.object_name, v.generation, root_generation, depth + 1, is_broken
    FROM chains c
    JOIN versions v
      ON v.bucket_name = c.bucket_name AND v.object_name = c.object_name AND link = c.generation
)
SELECT * FROM chains
"""

STREAM_FIRST_DELIVERIES = f"""
SELECT delivery_id, received_at, message_id, bucket_name, object_name, event_type
FROM {MESSAGES} WHERE is_valid
QUALIFY message_id IS NULL
     OR row_number() OVER (PARTITION BY message_id ORDER BY received_at, delivery_id) = 1
"""

STREAM_OBJECT_INVENTORY = f"""
WITH changes AS (
    SELECT *, generation = max(generation) OVER (PARTITION BY bucket_name, object_name) AS is_latest
    FROM {MESSAGES}
    WHERE is_valid AND generation IS NOT NULL AND event_type IN (
        'OBJECT_FINALIZE', 'OBJECT_METADATA_UPDATE', 'OBJECT_ARCHIVE', 'OBJECT_DELETE')
)
SELECT bucket_name, object_name, max(generation) AS generation,
       NOT bool_or(is_latest AND event_type IN ('OBJECT_ARCHIVE', 'OBJECT_DELETE')) AS is_live,
       max({PAYLOAD_SIZE}) FILTER (is_latest) AS size_bytes, min(received_at) AS first_seen_at
FROM changes GROUP BY bucket_name, object_name
"""

STREAM_HOURLY_ARRIVALS = f"""
SELECT to_timestamp(floor(epoch_us(event_time) / 3600e6) * 3600) AS hour_start, bucket_name,
       {route("object_name")} AS route, count(*) AS deliveries,
       coalesce(sum({PAYLOAD_SIZE}), 0)::BIGINT AS total_bytes
FROM {ARRIVALS} WHERE event_time IS NOT NULL GROUP BY ALL
"""

_TIMED_ARRIVALS = f"""(
    SELECT DISTINCT bucket_name, object_name, event_time
    FROM {ARRIVALS} WHERE event_time IS NOT NULL
)"""

STREAM_ARRIVAL_BURSTS = f"""
WITH marked AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time))
                  OVER (PARTITION BY bucket_name ORDER BY event_time) > 600e6 AS after_pause
    FROM {_TIMED_ARRIVALS}
), numbered AS (
    SELECT *, count(*) FILTER (after_pause)
                  OVER (PARTITION BY bucket_name ORDER BY event_time) AS burst
    FROM marked
)
SELECT bucket_name, min(event_time) AS first_at, max(event_time) AS last_at, count(*) AS arrivals,
       count(DISTINCT object_name) AS object_count
FROM numbered GROUP BY bucket_name, burst
"""

STREAM_ENCODE_TURNAROUND = f"""
WITH arrivals AS {_TIMED_ARRIVALS}, answered AS (
    SELECT bucket_name, event_time AS landed_at,
           (SELECT min(event_time) FROM arrivals
            WHERE bucket_name = t.bucket_name AND object_name = '{ENCODED_OBJECT}'
              AND epoch_us(event_time) - epoch_us(t.event_time) BETWEEN 1 AND 3600e6) AS encoded_at
    FROM arrivals t WHERE object_name = '{RESULT_OBJECT}'
)
SELECT *, {millis_between("landed_at", "encoded_at")} AS wait_ms FROM answered
"""
