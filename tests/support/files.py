"""Helpers for creating and reading small test files on disk."""

import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quayside.functions.precedence import PRECEDENCE_TYPE
from quayside.operators.routing import with_routes
from quayside.plans.ingest import SOURCES_SCHEMA
from quayside.sources.tables import create_local_dataframe


def write_files(directory, contents):
    """Write ``{relative path: bytes}`` entries under ``directory`` and return its path as a string."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    for relative_path, content in contents.items():
        path = Path(directory) / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(directory)


def read_files(directory):
    """Recursively read all files under ``directory`` into ``{relative path: bytes}``."""
    directory = Path(str(directory).removeprefix("file:"))
    files = (path for path in directory.rglob("*") if path.is_file())
    return {str(path.relative_to(directory)): path.read_bytes() for path in files}


def create_sources(spark, tmp_path, *directories):
    """Create one source per ``{name: bytes}`` directory, with IDs from 0 and a shared bucket."""
    rows = [
        (
            source_id,
            write_files(tmp_path / f"remote-{source_id}", files),
            "central",
            None,
        )
        for source_id, files in enumerate(directories)
    ]
    return create_local_dataframe(spark, rows, SOURCES_SCHEMA)


def create_requests_df(spark, *object_keys):
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = [
        (*key, None, (start + timedelta(hours=i), ""))
        for i, key in enumerate(object_keys)
    ]
    key_schema = "bucket_name string, object_name string, version_id string"
    schema = f"{key_schema}, precedence {PRECEDENCE_TYPE}"
    return with_routes(create_local_dataframe(spark, rows, schema))


def write_export(path, columns):
    pq.write_table(pa.table(columns), path)
    return str(path)


def append_stream_input(input_dir, table):
    """Write ``table`` as a new Parquet part file in a stream's input directory."""
    Path(input_dir).mkdir(exist_ok=True)
    pq.write_table(table, Path(input_dir) / f"{uuid.uuid4().hex}.parquet")
