"""Test that each query expressible in SQL matches its reference SQL in columns, types and rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quayside.queries import (
    categories,
    categories_sql,
    csv_files,
    csv_files_sql,
    deliveries,
    deliveries_sql,
    exports,
    exports_sql,
    feed,
    feed_sql,
    operations,
    operations_sql,
    steps,
    steps_sql,
)
from tests.support.compare import assert_matches_sql, find_queries_with_sql

QUERIES_WITH_SQL = find_queries_with_sql(
    (exports, exports_sql),
    (categories, categories_sql),
    (csv_files, csv_files_sql),
    (feed, feed_sql),
    (deliveries, deliveries_sql),
    (operations, operations_sql),
    (steps, steps_sql),
)


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (exports.encode_table_folder, exports_sql.ENCODE_TABLE_FOLDER),
        (categories.encoding_preflight, categories_sql.ENCODING_PREFLIGHT),
        (
            categories.stream_category_limit_watch,
            categories_sql.STREAM_CATEGORY_LIMIT_WATCH,
        ),
        (steps.column_cardinality, steps_sql.COLUMN_CARDINALITY),
    ],
    ids=["folder", "preflight", "limit watch", "cardinality"],
)
def test_query_reports_columns_of_empty_tables(spark, given_dir, tmp_path, query, sql):
    for path in Path(given_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), tmp_path / path.name)
    report_df = query(spark, str(tmp_path))
    assert not report_df.isEmpty()
    assert_matches_sql(report_df, tmp_path, sql)
