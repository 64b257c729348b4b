"""DuckDB reference SQL for the ``exports`` queries."""

from quayside.lab import CATEGORY_COLUMNS
from quayside.queries.shared_sql import (
    CATEGORY_NAMES,
    CODES,
    FIRST_MAPPING,
    NESTED_NAMES,
    NEXT_MAPPING,
    STRING_COLUMNS,
    cardinality,
    unpivot_cells,
    code,
    mapping,
)

_WITHIN_LIMIT = " AND ".join(
    f"count(DISTINCT {name}) <= 15" for name in CATEGORY_COLUMNS
)
_UNSEEN_COUNT = " + ".join(
    f"({name} IS NOT DISTINCT FROM -1)::INT" for name in CATEGORY_COLUMNS
)

ENCODE_RESULT_FILE = f"""
WITH mapping AS {FIRST_MAPPING}
SELECT {CODES}, r.* EXCLUDE ({CATEGORY_NAMES}, {NESTED_NAMES})
FROM lab_results r
WHERE (SELECT {_WITHIN_LIMIT} FROM lab_results)
"""

EXPORT_ENCODED_JSON_LINES = f"""
SELECT {CATEGORY_NAMES}, result_key, resulted_at, charge, note, 33 AS field_count
FROM ({ENCODE_RESULT_FILE})
"""

_CODE_OR_TEXT = ", ".join(
    f"coalesce(nullif({code(name)}, -1)::VARCHAR, r.{name}) AS {name}"
    for name in STRING_COLUMNS["lab_results_next"]
)

ENCODE_DETECTED_COLUMNS = f"""
WITH mapping AS {NEXT_MAPPING}
SELECT result_key, {_CODE_OR_TEXT} FROM lab_results_next r
"""

APPLY_SAVED_LABELS = f"""
WITH mapping AS {FIRST_MAPPING}
SELECT result_key, {CODES} FROM lab_results_next r
"""

STREAM_ENCODE_ROWS = f"""
WITH mapping AS {FIRST_MAPPING}
SELECT *, {_UNSEEN_COUNT} AS unseen_count
FROM (SELECT {CODES}, result_key, resulted_at FROM lab_results_next r)
"""

_CATEGORIES = ", ".join(
    f"(SELECT category FROM mapping WHERE column_name = '{name}' AND code = e.{name}) AS {name}"
    for name in CATEGORY_COLUMNS
)

DECODE_ENCODED_TABLE = f"""
WITH mapping AS {FIRST_MAPPING}
SELECT result_key, {_CATEGORIES}, unseen_count AS lost_count FROM ({STREAM_ENCODE_ROWS}) e
"""

ENCODE_COMBINED_EXPORTS = f"""
WITH combined AS (
    {unpivot_cells("lab_results", "true AS is_earlier,")}
    UNION ALL {unpivot_cells("lab_results_next", "false AS is_earlier,")}
)
SELECT m.column_name, category, code,
       count(*) FILTER (is_earlier) AS earlier_rows, count(*) FILTER (NOT is_earlier) AS later_rows
FROM {mapping("combined")} m
JOIN combined c ON c.column_name = m.column_name AND c.cell_value = m.category
GROUP BY ALL
"""

ENCODE_TABLE_FOLDER = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, distinct_count BETWEEN 1 AND 15 AS is_encoded,
           (SELECT count(*) FROM {table}) AS row_count, null_count,
           if(is_encoded, distinct_count, NULL) AS category_count,
           (SELECT sum(code)::BIGINT
            FROM {unpivot_cells(table)} c JOIN {mapping(unpivot_cells(table))} USING (column_name)
            WHERE c.column_name = counted.column_name AND category = cell_value) AS code_sum
    FROM {cardinality(table)} counted
    """ for table in STRING_COLUMNS if not table.startswith("lab_"))

CONFORM_TO_TEMPLATE = f"""
SELECT * EXCLUDE (specimen_type, {NESTED_NAMES})
FROM (SELECT * FROM lab_results WHERE false UNION ALL BY NAME SELECT * FROM lab_results_next)
"""

REWRITE_PARQUET_CODEC = """
SELECT result_key, ordered_on, resulted_at, numeric_value, is_verified, rerun_count, charge,
       status_flag, note, len(flags)::INT AS flag_count, ref_range.low AS range_low,
       ref_range.high AS range_high, ref_range.basis AS range_basis,
       lower(hex(signature)) AS signature_hex
FROM lab_results
"""
