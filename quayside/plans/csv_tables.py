"""Batch jobs that load CSV files into warehouse tables."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quayside.functions import names
from quayside.functions.precedence import precedence
from quayside.functions.values import cast_field
from quayside.operators import csv_files, csv_lines
from quayside.operators.csv_pieces import CsvFormat, parse_chunks
from quayside.operators.keyed import join_lookup, top_row_per_key
from quayside.operators.routing import DEFAULT_RULES, LOADS, Rules, with_routes
from quayside.plans.loading import LoadResults, ObjectSource, load_objects
from quayside.session import run_jobs, task_count
from quayside.sources.tables import read_parquet
from quayside.sources.versions import (
    CONTENT_KEY_COLUMNS,
    OBJECT_KEYS,
    VersionTableStore,
    build_content_key,
    get_live_versions,
)
from quayside.sources.warehouse import TABLE_KEY_COLUMNS, Warehouse
from quayside.workspace import materialize, make_scratch_folder

QUARANTINE_SUFFIX = "_quarantine"


class LineLoads(NamedTuple):
    """Load results: each file's table, profile and ``error``, and each record's ``fields``."""

    files: DataFrame
    records: DataFrame


def load_line_files(lines: DataFrame, warehouse: Warehouse) -> LineLoads:
    """Load large CSV files from their lines, overwriting each file's table with its typed rows.

    A malformed line fails the entire file and leaves its table unchanged. If several valid files
    target the same table, the one whose name sorts last is loaded.
    """
    spark = warehouse.spark
    object_name = F.col("object_name")
    extension = F.lit(names.CSV)
    headers = csv_lines.read_headers(lines)

    # Parse once and partition by file so that each table's job reads only its own records.
    records_path = f"{make_scratch_folder(spark)}/records"
    partition_key = F.md5(object_name)
    partitioned_lines = lines.repartitionByRange(
        task_count(spark), object_name, "line_no"
    )
    parsed = (
        csv_lines.parse_data_records(partitioned_lines, headers)
        .drop("line_text")
        .withColumn("slot", partition_key)
    )
    parsed.write.partitionBy("slot").parquet(records_path)
    records = read_parquet(spark, records_path, parsed.schema)

    files = materialize(
        csv_lines.profile_files(records, headers).withColumns(
            {
                "dataset": names.dataset_name(object_name, extension),
                "table_name": names.table_name(object_name, extension),
            }
        )
    )

    def write_table(file: Row) -> None:
        file_records = records.filter(F.col("slot") == file.slot)
        typed_rows = file_records.select(csv_lines.typed_columns(file.columns))
        warehouse.replace(file.dataset, file.table_name, typed_rows)

    files_to_load = top_row_per_key(
        files.filter(F.col("error").isNull()), TABLE_KEY_COLUMNS, "object_name"
    )
    run_jobs(
        spark,
        write_table,
        files_to_load.withColumn("slot", partition_key).toLocalIterator(True),
    )
    return LineLoads(files, records.select(object_name, "fields"))


def compute_column_statistics(loads: LineLoads) -> DataFrame:
    """Compute statistics on typed values, returning one row per column of each loaded file."""
    loaded_files = loads.files.filter(F.col("error").isNull())
    columns = loaded_files.select("object_name", "row_count", F.inline("columns"))
    column_types = loaded_files.select(
        "object_name", F.col("columns.data_type").alias("types")
    )
    column_keys = ["object_name", "column_no"]
    text = F.col("text")
    data_type = F.col("data_type")
    cells = (
        join_lookup(loads.records, column_types, ["object_name"], "inner")
        .select("object_name", "types", F.posexplode("fields").alias("index", "text"))
        .withColumns(
            {"column_no": F.col("index") + 1, "data_type": F.get("types", "index")}
        )
    )
    # Only numbers need casting: other types are already canonical once booleans are lowercased.
    typed_cells = cells.filter(text != "").select(
        *column_keys,
        F.when(data_type == "bigint", cast_field(text, "bigint")).alias("whole"),
        F.when(data_type == "double", cast_field(text, "double")).alias("real"),
        F.when(data_type == "boolean", F.lower(text))
        .when(~data_type.isin("bigint", "double"), text)
        .alias("other"),
    )
    exact_sum = F.sum(
        F.col("whole").cast("decimal(18,0)") * F.col("count").cast("decimal(19,0)")
    )
    double_sum = F.sum(F.col("real") * F.col("count"))
    column_stats = (
        typed_cells.groupBy(typed_cells.columns)
        .count()
        .groupBy(column_keys)
        .agg(
            F.count("*").alias("distinct_count"),
            F.coalesce(exact_sum.cast("double"), double_sum).alias("total"),
        )
    )
    return columns.join(column_stats, column_keys, "left").select(
        *column_keys,
        "column_name",
        data_type,
        "row_count",
        "null_count",
        F.zeroifnull("distinct_count").alias("distinct_count"),
        "total",
    )


def load_with_quarantine(
    lines: DataFrame,
    schema: Mapping[str, str],
    warehouse: Warehouse,
    dataset: str,
    table_name: str,
) -> DataFrame:
    """Load one file against a declared schema, quarantining invalid lines instead of failing.

    Overwrites the table with the valid rows, and ``<table>_quarantine`` with the line number, raw
    text and reason for each invalid line. Returns every record with its status and typed values.
    """
    validated = materialize(csv_lines.validate_against_schema(lines, schema))
    is_loaded = F.col("status") == csv_lines.LOADED
    reason = F.col("status").alias("reason")
    quarantined = validated.filter(~is_loaded).select("line_no", "line_text", reason)
    warehouse.replace(dataset, table_name + QUARANTINE_SUFFIX, quarantined)
    warehouse.replace(
        dataset, table_name, validated.filter(is_loaded).select("typed.*")
    )
    return validated.select("line_no", "status", "typed.*")


def union_by_header(
    files: DataFrame, keep: Sequence[str], columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Union CSV records into string columns by header name, ignoring ASCII case.

    A header is recognized only if it contains the first of ``columns``. Returns the records and
    the rejected files, each with its ``reason``.
    """
    header = F.transform("header", names.ascii_lower)
    target_columns = F.transform(F.lit(list(columns)), names.ascii_lower)
    positions = F.transform(
        target_columns, lambda name: csv_files.last_header_index(header, name)
    )
    header_error = F.when(F.col("positions")[0].isNull(), csv_files.ERROR_NO_HEADER)
    parsed = (
        csv_files.validate_files(files)
        .withColumn("positions", positions)
        .withColumn("reason", F.coalesce("fault", header_error))
    )
    records = csv_files.explode_records(
        parsed.filter(F.col("reason").isNull()), *keep, "positions"
    )
    values = [
        F.get("fields", F.col("positions")[i]).alias(name)
        for i, name in enumerate(columns)
    ]
    rejected_files = parsed.filter(F.col("reason").isNotNull()).select(*keep, "reason")
    return records.select(*keep, "record_no", *values), rejected_files


def load_live_objects(
    versions: DataFrame,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    csv_format: CsvFormat = CsvFormat(),
) -> LoadResults:
    """Load every live object that has a load route, oldest first, without using notifications."""
    # Hex encoding preserves code point order, and the space separator makes a bucket name sort
    # before any longer name that starts with it.
    tiebreaker = F.concat_ws(" ", F.hex("bucket_name"), "object_name")
    live_objects = get_live_versions(versions).select(
        *OBJECT_KEYS,
        F.lit(None).cast("string").alias("version_id"),
        precedence(F.col("created_at"), tiebreaker).alias("precedence"),
    )
    requests = with_routes(live_objects, rules).filter(F.col("route").isin(*LOADS))
    return load_objects(
        requests, VersionTableStore(versions), warehouse, csv_format=csv_format
    )


def compute_column_maxima(
    outcomes: DataFrame, object_source: ObjectSource, csv_format: CsvFormat
) -> DataFrame:
    """Return the profile and numeric or string maximum for each column of each valid CSV object."""
    loaded_objects = outcomes.filter("profile IS NOT NULL").withColumn(
        "file_key", build_content_key()
    )
    files = object_source.locate(
        loaded_objects.select("file_key", *CONTENT_KEY_COLUMNS)
    )
    chunks = object_source.read_csv(
        materialize(object_source.cut_csv(files, csv_format.delimiters))
    )

    def compute_chunk_maxima(_: Column, index: Column) -> Column:
        def max_as_type(data_type: str) -> Column:
            return F.array_max(
                F.transform("rows", lambda row: cast_field(row[index], data_type))
            )

        return F.struct(
            (index + 1).alias("column_no"),
            max_as_type("double").alias("number"),
            max_as_type("string").alias("text"),
        )

    column_keys = ["file_key", "column_no"]
    data_type = F.col("data_type")
    maxima = (
        parse_chunks(chunks, csv_format)
        .select("file_key", F.inline(F.transform("header", compute_chunk_maxima)))
        .groupBy(column_keys)
        .agg(F.max("number").alias("number"), F.max("text").alias("text"))
    )
    return (
        loaded_objects.select("*", F.inline("profile.columns"))
        .join(maxima, column_keys)
        .select(
            *OBJECT_KEYS,
            "column_no",
            "column_name",
            data_type,
            "profile.row_count",
            "null_count",
            F.when(data_type.isin("bigint", "double"), F.col("number")).alias(
                "max_number"
            ),
            F.when(data_type == "string", F.col("text")).alias("max_text"),
        )
    )


def rebuild_tables(
    versions: DataFrame, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rebuild each table from its latest loadable live object.

    Returns the source object and the number of candidate objects for each rebuilt table.
    """
    loads = load_live_objects(versions, warehouse, rules)
    candidate_counts = loads.outcomes.groupBy(TABLE_KEY_COLUMNS).agg(
        F.count("*").alias("candidates")
    )
    return loads.replaced.join(candidate_counts, TABLE_KEY_COLUMNS).select(
        *TABLE_KEY_COLUMNS,
        *OBJECT_KEYS,
        "generation",
        "row_count",
        "column_count",
        "candidates",
    )
