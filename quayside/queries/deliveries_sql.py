"""DuckDB reference SQL for the ``deliveries`` queries that can be checked without parsing files."""

from quayside.queries import exports_sql

RESULT_FILE_TO_WAREHOUSE = exports_sql.ENCODE_RESULT_FILE
