"""DuckDB reference SQL for the queries in ``categories``."""

from quayside.lab import CATEGORY_COLUMNS
from quayside.queries.shared_sql import (
    FIRST_MAPPING,
    NEXT_MAPPING,
    ascii_lower,
    cardinality,
    unpivot_cells,
)

STRING_VALUE_COUNTS = f"""
SELECT column_name, cell_value, count(*) AS row_count
FROM {unpivot_cells("lab_results")} WHERE cell_value IS NOT NULL GROUP BY ALL
"""

FIT_LABEL_MAPPING = f"SELECT * FROM {FIRST_MAPPING}"

ENCODING_PREFLIGHT = f"""
WITH counted AS (
    SELECT *, column_name IN {CATEGORY_COLUMNS} AS is_listed
    FROM (SELECT 'lab_results' AS export_name, * FROM {cardinality("lab_results")}
          UNION ALL SELECT 'lab_results_next', * FROM {cardinality("lab_results_next")})
), rated AS (
    SELECT *, CASE WHEN distinct_count = 0 THEN 'all_null'
                   WHEN distinct_count <= 15 THEN if(is_listed, 'encode', 'unlisted')
                   ELSE if(is_listed, 'over_limit', 'keep') END AS verdict
    FROM counted
)
SELECT *, bool_and(verdict NOT IN ('unlisted', 'over_limit'))
              OVER (PARTITION BY export_name) AS export_agrees
FROM rated
"""

LABEL_CODE_DRIFT = f"""
WITH earlier AS {FIRST_MAPPING}, later AS {NEXT_MAPPING}, paired AS (
    SELECT column_name, category, earlier.code AS old_code, later.code AS new_code
    FROM earlier FULL JOIN later USING (column_name, category)
)
SELECT *,
       CASE WHEN column_name NOT IN (SELECT column_name FROM earlier) THEN 'column_added'
            WHEN column_name NOT IN (SELECT column_name FROM later) THEN 'column_removed'
            WHEN old_code IS NULL THEN 'added'
            WHEN new_code IS NULL THEN 'removed'
            WHEN old_code <> new_code THEN 'shifted'
            ELSE 'same' END AS change_kind,
       (SELECT category FROM later
        WHERE column_name = p.column_name AND code = old_code) AS now_means
FROM paired p
"""

_UNSEEN_CELLS = f"""(
    SELECT * FROM {unpivot_cells("lab_results_next", "patient_key, resulted_at,")} c
    WHERE cell_value IS NOT NULL
      AND column_name IN (SELECT column_name FROM mapping)
      AND cell_value NOT IN (SELECT category FROM mapping WHERE column_name = c.column_name)
)"""

UNSEEN_LABEL_REPORT = f"""
WITH mapping AS {FIRST_MAPPING}, unseen AS (
    SELECT column_name, cell_value, count(*) AS row_count,
           count(DISTINCT patient_key) AS patient_count,
           min(resulted_at) AS first_at, max(resulted_at) AS last_at
    FROM {_UNSEEN_CELLS} GROUP BY ALL
)
SELECT *, (SELECT min(category) FROM mapping
           WHERE column_name = u.column_name
             AND {ascii_lower("trim(category, ' ')")} = {ascii_lower("trim(cell_value, ' ')")}
          ) AS lookalike
FROM unseen u
"""

EXTEND_LABEL_MAPPING = f"""
WITH mapping AS {FIRST_MAPPING}, offered AS (
    SELECT column_name, cell_value,
           (SELECT count(*) FROM mapping WHERE column_name = u.column_name) AS saved,
           row_number() OVER (PARTITION BY column_name ORDER BY cell_value) AS place,
           count(*) OVER (PARTITION BY column_name) AS new_values
    FROM (SELECT DISTINCT column_name, cell_value FROM {_UNSEEN_CELLS}) u
)
SELECT column_name, category, code, 'kept' AS status FROM mapping
UNION ALL
SELECT column_name, cell_value, if(saved + new_values <= 15, saved + place - 1, NULL),
       if(saved + new_values <= 15, 'added', 'refused')
FROM offered
"""

STREAM_CATEGORY_LIMIT_WATCH = f"""
WITH known AS (
    SELECT DISTINCT * FROM {unpivot_cells("lab_results")} WHERE cell_value IS NOT NULL
), fresh AS (
    SELECT column_name, min(resulted_at) AS first_at
    FROM {unpivot_cells("lab_results_next", "resulted_at,")} ANTI JOIN known USING (column_name, cell_value)
    WHERE cell_value IS NOT NULL AND resulted_at IS NOT NULL
    GROUP BY column_name, cell_value
), growth AS (
    SELECT *, count(*) OVER (PARTITION BY column_name ORDER BY first_at) AS so_far FROM fresh
), counted AS (
    SELECT column_name,
           (SELECT count(*) FROM known WHERE column_name = c.column_name) AS known_values,
           (SELECT count(*) FROM fresh WHERE column_name = c.column_name) AS new_values
    FROM unnest({list(CATEGORY_COLUMNS)}) c(column_name)
)
SELECT *, known_values + new_values > 15 AS over_limit,
       (SELECT min(first_at) FROM growth
        WHERE column_name = c.column_name AND known_values <= 15 AND known_values + so_far >= 16
       ) AS crossed_at
FROM counted c
"""
