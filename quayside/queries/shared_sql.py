"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The SQL prioritizes readability over performance and shares no logic with the Spark code.
"""

from quayside.lab import CATEGORY_COLUMNS
from quayside.operators.routing import ENCODED_OBJECT, RESULT_OBJECT

_FREE_STRINGS = ("unit", "test_code", "result_value", "legacy_code", "note")
STRING_COLUMNS = {
    "lab_results": (*CATEGORY_COLUMNS, *_FREE_STRINGS),
    "lab_results_next": (*CATEGORY_COLUMNS, "specimen_type", *_FREE_STRINGS),
    "orders": ("o_orderstatus", "o_orderpriority"),
    "lineitem": ("l_returnflag", "l_linestatus"),
    "part": ("p_name", "p_brand", "p_type"),
    "customer": ("c_name", "c_mktsegment"),
    "supplier": ("s_name",),
    "events": ("event_type", "props"),
    "documents": ("text", "lang", "source"),
}


def unpivot_cells(table: str, id_columns: str = "") -> str:
    """Return SQL that unpivots a table's string columns into one row per cell.

    ``id_columns`` lists additional columns to select, each followed by a comma.
    """
    selects = (
        f"SELECT {id_columns} '{name}' AS column_name, {name} AS cell_value FROM {table}"
        for name in STRING_COLUMNS[table]
    )
    return f"({' UNION ALL '.join(selects)})"


def cardinality(table: str) -> str:
    """Return SQL for each string column's distinct and null counts, even if the table is empty."""
    selects = (
        f"""SELECT '{name}' AS column_name, count(DISTINCT {name}) AS distinct_count,
                   count(*) - count({name}) AS null_count FROM {table}"""
        for name in STRING_COLUMNS[table]
    )
    return f"({' UNION ALL '.join(selects)})"


def mapping(source: str) -> str:
    """Return SQL for the label mapping of unpivoted columns with 1 to 15 distinct values."""
    return f"""(
        SELECT column_name, category,
               row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS code,
               count(*) OVER (PARTITION BY column_name) AS category_count
        FROM (SELECT DISTINCT column_name, cell_value AS category FROM {source})
        WHERE category IS NOT NULL
        QUALIFY category_count <= 15
    )"""


def code(name: str) -> str:
    """Return SQL that label-encodes column ``name`` of row ``r`` using the ``mapping`` relation."""
    lookup_sql = (
        f"SELECT code FROM mapping WHERE column_name = '{name}' AND category = r.{name}"
    )
    return f"CASE WHEN r.{name} IS NOT NULL THEN coalesce(({lookup_sql}), -1) END"


def parse_bigint(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def parse_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS TIMESTAMPTZ) END"


def millis_between(start: str, end: str) -> str:
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1000)::BIGINT"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def route(object_name: str) -> str:
    return f"""CASE WHEN ends_with({object_name}, '.csv') THEN 'load_csv'
                    WHEN {object_name} = '{RESULT_OBJECT}' THEN 'encode'
                    WHEN {object_name} = '{ENCODED_OBJECT}' THEN 'load_parquet'
                    ELSE 'ignore' END"""


def is_data_file(file_name: str) -> str:
    return f"(ends_with({file_name}, '.csv') OR ends_with({file_name}, '.parquet'))"


def landing_name(file_name: str) -> str:
    return f"CASE WHEN {PREFIX} = '' THEN {file_name} ELSE {PREFIX} || '/' || {file_name} END"


CODES = ", ".join(f"{code(name)} AS {name}" for name in CATEGORY_COLUMNS)
CATEGORY_NAMES = ", ".join(CATEGORY_COLUMNS)
NESTED_NAMES = "flags, ref_range, signature"
FIRST_MAPPING = mapping(unpivot_cells("lab_results"))
NEXT_MAPPING = mapping(unpivot_cells("lab_results_next"))

PREFIX = "trim(coalesce(landing_prefix, 'raw'), '/')"
RUN_NAME = f"name_prefix || '-' || strftime({to_utc('launched_at')}, '%Y%m%d-%H%M%S')"

_EXTENSION = "CASE WHEN ends_with(object_name, '.csv') THEN '.csv' ELSE '.parquet' END"
DATASET = f"split_part(left(object_name, -length({_EXTENSION})), '/', 1)"
TABLE = f"replace(split_part(object_name, '/', -1), {_EXTENSION}, '')"

VERSIONS = """(
    SELECT *, octet_length(file_bytes) AS size_bytes,
           deleted_at IS NULL
               AND generation = max(generation) OVER (PARTITION BY bucket_name, object_name)
               AS is_live
    FROM bucket_objects
)"""

TOP_LEVEL_FILES = f"""(
    SELECT *, {landing_name('file_path')} AS object_name,
           octet_length(file_bytes) AS size_bytes, md5(file_bytes) AS md5,
           CASE WHEN file_bytes IS NULL THEN 'failed' ELSE 'copied' END AS status
    FROM remote_files JOIN ingest_sources USING (source_id)
    WHERE NOT contains(file_path, '/')
)"""

COPIES = f"(SELECT * FROM {TOP_LEVEL_FILES} WHERE {is_data_file('file_path')})"

FINAL_COPIES = f"""(
    SELECT * FROM {COPIES} WHERE file_bytes IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY bucket_name, object_name ORDER BY source_id DESC, file_id DESC) = 1
)"""

MESSAGES = f"""(
    WITH bodies AS (
        SELECT delivery_id, received_at, CASE WHEN json_valid(body) THEN body::JSON END AS body
        FROM notifications
    ), texts AS (
        SELECT delivery_id, received_at,
               body ->> '$.message.attributes.bucketId' AS bucket_name,
               body ->> '$.message.attributes.objectId' AS object_name,
               body ->> '$.message.attributes.eventType' AS event_type,
               body ->> '$.message.attributes.objectGeneration' AS generation,
               body ->> '$.message.attributes.overwroteGeneration' AS overwrote,
               body ->> '$.message.attributes.eventTime' AS event_time,
               body ->> '$.message.messageId' AS message_id,
               body ->> '$.message.publishTime' AS publish_time,
               body ->> '$.subscription' AS subscription,
               body ->> '$.message.data' AS data
        FROM bodies
    ), decoded AS (
        SELECT *, CASE WHEN regexp_full_match(data, '[A-Za-z0-9+/]*={{0,2}}')
                       THEN try(decode(from_base64(data))) END AS payload
        FROM texts
    )
    SELECT * REPLACE (
               {parse_bigint('generation')} AS generation, {parse_bigint('overwrote')} AS overwrote,
               {parse_timestamp('event_time')} AS event_time, {parse_timestamp('publish_time')} AS publish_time,
               CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload::JSON END AS payload),
           bucket_name || object_name || event_type IS NOT NULL AS is_valid
    FROM decoded
)"""

ARRIVALS = (
    f"(SELECT * FROM {MESSAGES} WHERE is_valid AND event_type = 'OBJECT_FINALIZE')"
)
PAYLOAD_SIZE = parse_bigint("(payload ->> 'size')")
URI = "'gs://' || bucket_name || '/' || object_name"
