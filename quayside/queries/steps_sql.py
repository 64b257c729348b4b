"""DuckDB reference SQL for the queries in ``steps`` that do not require file parsing."""

from quayside.queries import exports_sql
from quayside.queries.shared_sql import (
    ARRIVALS,
    CATEGORY_NAMES,
    CODES,
    COPIES,
    DATASET,
    FINAL_COPIES,
    FIRST_MAPPING,
    MESSAGES,
    NESTED_NAMES,
    NEXT_MAPPING,
    RUN_NAME,
    TABLE,
    TOP_LEVEL_FILES,
    URI,
    VERSIONS,
    cardinality,
    unpivot_cells,
    code,
    is_data_file,
    mapping,
)

SCAN_PARQUET = f"SELECT * EXCLUDE ({NESTED_NAMES}) FROM lab_results"

WRITE_PARQUET = f"SELECT * EXCLUDE ({NESTED_NAMES}) FROM lab_results_next"

WRITE_JSON_LINES = WRITE_PARQUET

TEMPLATE_SCHEMA = exports_sql.CONFORM_TO_TEMPLATE

CONFORM_SCHEMA = f"""
WITH mapping AS {FIRST_MAPPING}
SELECT {CODES}, r.* EXCLUDE ({CATEGORY_NAMES}) FROM ({TEMPLATE_SCHEMA}) r
"""

UNPIVOT_STRINGS = f"""
SELECT * FROM {unpivot_cells("lab_results_next", "result_key,")} WHERE cell_value IS NOT NULL
"""

DISTINCT_VALUES = f"SELECT DISTINCT column_name, cell_value FROM ({UNPIVOT_STRINGS})"

COLUMN_CARDINALITY = f"SELECT * FROM {cardinality('lab_results_next')}"

FILTER_LOW_CARDINALITY = (
    f"SELECT DISTINCT column_name, category_count FROM {NEXT_MAPPING}"
)

SORT_CATEGORIES = f"""
SELECT column_name, string_agg(category, '|' ORDER BY code) AS categories
FROM {NEXT_MAPPING} GROUP BY ALL
"""

ASSIGN_CODES = f"SELECT column_name, category, code FROM {NEXT_MAPPING}"

APPLY_LABELS = (
    f"WITH mapping AS {NEXT_MAPPING} SELECT result_key, {CODES} FROM lab_results r"
)

LABEL_ENCODE = f"""
WITH mapping AS {mapping(unpivot_cells("orders"))}
SELECT {code("o_orderstatus")} AS o_orderstatus, {code("o_orderpriority")} AS o_orderpriority,
       r.* EXCLUDE (o_orderstatus, o_orderpriority)
FROM orders r
"""

FILTER_EXTENSIONS = (
    f"SELECT file_id, file_path FROM remote_files WHERE {is_data_file('file_path')}"
)

LAND_FILES = f"SELECT bucket_name, object_name, size_bytes, md5 FROM {FINAL_COPIES}"

TRANSFER_AUDIT = f"""
SELECT source_id, file_path AS file_name, bucket_name, object_name, status, size_bytes, md5
FROM {COPIES}
"""

FILTER_FINALIZED = f"SELECT delivery_id, bucket_name, object_name FROM {ARRIVALS}"

NOTIFICATION_STREAM = (
    f"SELECT delivery_id, bucket_name, object_name, event_type FROM {MESSAGES}"
)

PUBLISH_PATHS = f"""
SELECT {URI} AS uri, generation, created_at AS event_time FROM {VERSIONS} WHERE is_live
"""

OBJECT_URI = f"SELECT generation, {URI} AS uri FROM bucket_objects"

LANDING_PATH = f"SELECT file_id, object_name FROM {TOP_LEVEL_FILES}"

DATASET_NAME = f"""
SELECT bucket_name, object_name, generation, {DATASET} AS dataset
FROM bucket_objects WHERE {is_data_file("object_name")}
"""

TABLE_NAME = f"""
SELECT bucket_name, object_name, generation, {TABLE} AS table_name
FROM bucket_objects WHERE {is_data_file("object_name")}
"""

OUTPUT_PATH = """
SELECT launch_id, rtrim(result_location, '/') || '/encoded.parquet' AS output_uri
FROM job_launches WHERE job_kind = 'encode'
"""

RUN_ID = f"SELECT launch_id, {RUN_NAME} AS run_name FROM job_launches"
