"""Helpers for comparing Spark results with DuckDB results or Python rows, ignoring row order."""

import io
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def collect_rows(df):
    """Collect rows as tuples, with timestamps in UTC regardless of the system time zone."""
    return _to_tuples(df.toArrow())


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_jobs(spark, action):
    """Run ``action`` and return the number of Spark jobs it starts across all threads."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - jobs_before


def assert_rows(df, expected):
    _assert_rows_equal(collect_rows(df), expected)


def assert_matches_sql(df, data_dir, sql):
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _columns(actual) == _columns(expected)
    _assert_rows_equal(_to_tuples(actual), _to_tuples(expected))


def find_queries_with_sql(*module_pairs):
    """Return a pytest parameter for each query with a matching constant in its paired SQL module."""
    return [
        pytest.param(query, getattr(sql_module, name.upper()), id=name)
        for module, sql_module in module_pairs
        for name, query in vars(module).items()
        if getattr(query, "__module__", None) == module.__name__
        and not name.startswith("_")
        and hasattr(sql_module, name.upper())
    ]


def _columns(table):
    def normalize_type(data_type):
        return (
            "instant"
            if pa.types.is_timestamp(data_type) and data_type.tz
            else str(data_type)
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _comparable(value):
    if isinstance(value, float):
        return f"{value + 0.0:.11g}"
    if isinstance(value, dict):
        return _comparable(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_comparable, value))
    return value


def _assert_rows_equal(actual, expected):
    actual = Counter(map(_comparable, actual))
    expected = Counter(map(_comparable, expected))
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus rows: {unexpected[:3]}\n{len(missing)} missing rows: {missing[:3]}"
