"""Load CSV and Parquet objects into the warehouse tables named after them.

A load overwrites its table, so only the latest valid load of each table needs to be written.
All objects are split and validated together, once each, however many times they were requested.
Validation is final: the load for each table is selected once, and a single job writes all tables.
"""

import json
import logging
from functools import partial
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from quayside.errors import InputValidationError
from quayside.functions import names
from quayside.functions.precedence import PRECEDENCE_TYPE, precedence
from quayside.operators import csv_pieces, parquet_files
from quayside.operators.csv_lines import make_unique_column_names
from quayside.operators.csv_pieces import CsvFormat
from quayside.operators.keyed import join_lookup, resolve_by_precedence
from quayside.operators.routing import LOAD_CSV, LOAD_PARQUET, LOADS, has_target_table
from quayside.operators.schemas import union_all
from quayside.session import run_jobs
from quayside.sources import folders
from quayside.sources.buckets import BucketStore
from quayside.sources.files import execute_side_effects
from quayside.sources.pieces import SPLIT_BYTES, StoredFiles
from quayside.sources.tables import create_local_dataframe
from quayside.sources.versions import (
    CONTENT_KEY_COLUMNS,
    VersionTableStore,
    build_content_key,
    get_distinct_contents,
)
from quayside.sources.warehouse import TABLE_KEY_COLUMNS, Warehouse
from quayside.workspace import materialize, materialize_partitioned

logger = logging.getLogger(__name__)

# Metadata for a table's current load. ``columns`` is populated for CSV files.
CURRENT_LOAD_SCHEMA = (
    "dataset string, table_name string, bucket_name string, object_name string,"
    f" version_id string, generation bigint, precedence {PRECEDENCE_TYPE},"
    " row_count bigint, column_count int, columns array<struct<column_no: int,"
    " column_name: string, data_type: string, null_count: bigint>>, table_location string"
)

OBJECT_NOT_FOUND_ERROR = "the object does not exist"
_EMPTY_NAME_ERROR = "the object's name gives an empty dataset or table name"
_FILE_KEYS = ["file_key", "generation"]
_PROFILE_COLUMNS = ["row_count", "column_count", "columns"]
_ATTEMPT_SCHEMA = f"{CURRENT_LOAD_SCHEMA}, file_key string, schema string, error string"


class SingleFileSource(StoredFiles):
    """An object source that resolves every request to one file or directory of Parquet parts."""

    def __init__(self, path: str, piece_bytes: int = SPLIT_BYTES):
        super().__init__(piece_bytes=piece_bytes)
        self.path = path

    def locate(self, requests: DataFrame) -> DataFrame:
        entry = self.access.describe(self.path)
        return requests.filter(F.lit(entry is not None)).select(
            "*",
            F.lit(self.path).alias("location"),
            F.lit(entry and entry.size_bytes).cast("long").alias("size_bytes"),
            F.lit(None).cast("long").alias("generation"),
        )


ObjectSource = BucketStore | VersionTableStore | SingleFileSource


class LoadResults(NamedTuple):
    """The results of a batch of load requests.

    ``outcomes`` contains the requests with ``row_count``, ``column_count`` and ``error`` added.
    Valid content also has a ``profile`` with its ``columns``, even if it could not be loaded.
    ``replaced`` has a ``CURRENT_LOAD_SCHEMA`` row for each of the ``n_replaced`` tables, and
    ``routes`` contains the distinct routes in the requests.
    """

    outcomes: DataFrame
    replaced: DataFrame
    n_replaced: int
    routes: set[str]


def load_file(
    path: str,
    object_name: str,
    warehouse: Warehouse,
    csv_format: CsvFormat = CsvFormat(),
    piece_bytes: int = SPLIT_BYTES,
) -> Row:
    """Overwrite the table named after ``object_name`` with the CSV or Parquet content at ``path``.

    Returns ``dataset``, ``table_name`` and, if the content could not be loaded, the ``error``.
    A failed load leaves the table unchanged.
    """
    spark = warehouse.spark
    is_csv = object_name.endswith(names.CSV)
    name = F.lit(object_name)
    extension = F.lit(names.CSV if is_csv else names.PARQUET_EXTENSION)
    request_columns = {
        "bucket_name": F.lit(""),
        "object_name": name,
        "version_id": F.lit(""),
        "precedence": precedence(F.current_timestamp(), name),
        "route": F.lit(LOAD_CSV if is_csv else LOAD_PARQUET),
        "dataset": names.dataset_name(name, extension),
        "table_name": names.table_name(name, extension),
    }
    requests = spark.range(1, numPartitions=1).withColumns(request_columns)
    source = SingleFileSource(folders.qualify_path(spark, path), piece_bytes)
    load_results = load_objects(requests, source, warehouse, csv_format=csv_format)
    outcome = load_results.outcomes.select(*TABLE_KEY_COLUMNS, "error").first()
    if outcome.error:
        logger.warning("%s was not loaded into %s.%s: %s", object_name, *outcome)
    return outcome


def load_objects(
    requests: DataFrame,
    source: ObjectSource,
    warehouse: Warehouse,
    current_loads: DataFrame | None = None,
    csv_format: CsvFormat = CsvFormat(),
) -> LoadResults:
    """Load the requested objects as if the loads ran sequentially in ``precedence`` order.

    ``requests`` contains routed objects with a ``version_id``; non-load rows pass through.
    A failed load changes nothing and does not block other loads. ``current_loads`` lists each
    table's current load, so that a late-arriving request cannot overwrite newer data.
    """
    requests, routes = materialize_partitioned(
        requests.withColumn("file_key", build_content_key()), "route"
    )
    attempts = create_local_dataframe(warehouse.spark, [], _ATTEMPT_SCHEMA)
    validation_results = attempts.select(
        *_FILE_KEYS, *_PROFILE_COLUMNS, "schema", "error"
    )
    n_replaced = 0
    format_splits = [
        _FormatSplits(route, source, requests, csv_format)
        for route in LOADS
        if route in routes
    ]
    if format_splits:
        validation_results = materialize(
            union_all(
                [validation_results, *(splits.check() for splits in format_splits)]
            )
        )
        candidates = requests.filter(has_target_table()).select(
            *TABLE_KEY_COLUMNS, *CONTENT_KEY_COLUMNS, "precedence", "file_key"
        )
        valid_loads = join_lookup(
            candidates,
            validation_results.filter("error IS NULL"),
            ["file_key"],
            "inner",
        )
        attempts, n_replaced = _replace_tables(
            resolve_by_precedence(valid_loads, TABLE_KEY_COLUMNS, current_loads),
            format_splits,
            warehouse,
        )
    outcomes = _build_outcomes(requests, validation_results, attempts)
    return LoadResults(outcomes, attempts.filter("error IS NULL"), n_replaced, routes)


class _FormatSplits:
    """The file splits of the objects loaded by one route (CSV or Parquet)."""

    def __init__(
        self,
        route: str,
        source: ObjectSource,
        requests: DataFrame,
        csv_format: CsvFormat,
    ):
        self.is_csv = route == LOAD_CSV
        self.access = source.access
        self.csv_format = csv_format
        route_requests = requests.filter(F.col("route") == route)
        files = source.locate(get_distinct_contents(route_requests))
        if self.is_csv:
            self.read = source.read_csv
            splits = source.cut_csv(files, csv_format.delimiters)
        else:
            self.read = source.read_parquet
            splits = source.cut_parquet(files)
        self.pieces = materialize(splits)

    def check(self) -> DataFrame:
        if self.is_csv:
            return csv_pieces.validate_chunks(
                self.read(self.pieces), _FILE_KEYS, self.csv_format
            )
        return parquet_files.validate_splits(
            self.read(self.pieces), _FILE_KEYS, self.access
        )

    def write(self, targets: DataFrame) -> DataFrame:
        splits = self.read(self.pieces.join(targets, "file_key"))
        if self.is_csv:
            return csv_pieces.write_table_parts(splits, self.csv_format, self.access)
        return parquet_files.write_table_parts(splits, self.access)


def _replace_tables(
    selected_loads: DataFrame, format_splits: list[_FormatSplits], warehouse: Warehouse
) -> tuple[DataFrame, int]:
    """Write one object per table. Return the attempts and the number the catalog accepted."""
    # Catalog updates are made by table name, so collect names and schemas (never data rows) here.
    tables = selected_loads.toArrow().to_pylist()

    def to_dataframe() -> DataFrame:
        rows = map(itemgetter(*StructType.fromDDL(_ATTEMPT_SCHEMA).names), tables)
        return create_local_dataframe(warehouse.spark, rows, _ATTEMPT_SCHEMA)

    for table in tables:
        table["table_location"] = warehouse.new_location(
            table["dataset"], table["table_name"]
        )
        table["schema"] = table["schema"] or _csv_schema(table["columns"])
    if tables:
        targets = to_dataframe().select("file_key", "table_location", "schema")
        execute_side_effects(
            union_all(splits.write(targets) for splits in format_splits)
        )
    catalog_errors = run_jobs(
        warehouse.spark, partial(_update_table_location, warehouse), tables
    )
    for table, error in zip(tables, catalog_errors, strict=True):
        table["error"] = error
    return to_dataframe(), catalog_errors.count(None)


def _csv_schema(columns: list[dict]) -> str:
    schema = StructType()
    for column, name in zip(
        columns, make_unique_column_names([col["column_name"] for col in columns])
    ):
        schema.add(name, DataType.fromDDL(column["data_type"]))
    return schema.json()


def _update_table_location(warehouse: Warehouse, table: dict) -> str | None:
    """Point a table's catalog entry at its new location. Return the error message if rejected."""
    schema = StructType.fromJson(json.loads(table["schema"]))
    try:
        warehouse.attach(
            table["dataset"], table["table_name"], table["table_location"], schema
        )
    except InputValidationError as error:
        return str(error)
    return None


def _build_outcomes(
    requests: DataFrame, validation_results: DataFrame, attempts: DataFrame
) -> DataFrame:
    profiles = validation_results.select(
        "file_key", F.struct(*_PROFILE_COLUMNS, "error").alias("found")
    )
    catalog_errors = attempts.filter("error IS NOT NULL").select(
        *TABLE_KEY_COLUMNS, F.col("error").alias("refusal")
    )
    error = F.when(
        F.col("route").isin(*LOADS),
        F.when(~has_target_table(), _EMPTY_NAME_ERROR)
        .when(F.col("found").isNull(), OBJECT_NOT_FOUND_ERROR)
        .otherwise(F.coalesce("found.error", "refusal")),
    )
    loaded_profile = F.when(has_target_table() & error.isNull(), F.col("found"))
    return join_lookup(
        join_lookup(requests, profiles, ["file_key"]), catalog_errors, TABLE_KEY_COLUMNS
    ).select(
        *requests.drop("file_key").columns,
        loaded_profile["row_count"].alias("row_count"),
        loaded_profile["column_count"].alias("column_count"),
        F.when(F.col("found.error").isNull(), F.col("found").dropFields("error")).alias(
            "profile"
        ),
        error.alias("error"),
    )
