"""DuckDB reference SQL for the queries in ``csv_files`` that require no file parsing."""

from quayside.queries.shared_sql import DATASET, TABLE, VERSIONS

TABLE_NAME_COLLISIONS = f"""
WITH named AS (
    SELECT bucket_name, object_name, {DATASET} AS dataset, {TABLE} AS table_name,
           lower(regexp_replace(dataset, '[^A-Za-z0-9_]', '_', 'g') || '.'
                 || regexp_replace(table_name, '[^A-Za-z0-9_]', '_', 'g')) AS catalog_name
    FROM {VERSIONS} WHERE is_live AND ends_with(object_name, '.csv')
)
SELECT *, count(*) OVER (PARTITION BY dataset, table_name) AS same_table,
       count(*) OVER (PARTITION BY catalog_name) AS same_catalog_name
FROM named WHERE dataset <> '' AND table_name <> ''
QUALIFY same_catalog_name >= 2
"""
