"""Queries that parse, validate and load incoming CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.names import CSV
from quayside.lab import SPECIMEN_FIELDS
from quayside.operators import csv_dialect, csv_files
from quayside.operators.csv_pieces import CsvFormat
from quayside.operators.routing import LOAD_CSV, get_default_rules
from quayside.plans import csv_reports, csv_tables
from quayside.sources.outputs import write_parquet
from quayside.sources.tables import read_table
from quayside.sources.versions import (
    OBJECT_KEYS,
    VERSION_KEYS,
    VersionTableStore,
    get_live_versions,
)
from quayside.sources.warehouse import Warehouse
from quayside.workspace import make_unique_path

PATIENT_COLUMNS = (
    "patient_key",
    "birth_date",
    "sex",
    "postal_code",
    "is_active",
    "remark",
    "site_code",
)


def parse_csv_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse every field of each top-level remote CSV file as text, using the file's own header."""
    path = F.col("file_path")
    is_top_level_csv = path.endswith(CSV) & ~path.contains("/")
    files = read_table(spark, sf_dir, "remote_files").filter(is_top_level_csv)
    skipped_files = csv_reports.find_undecodable_files(
        files, ["file_id", "source_id", "file_path"]
    )
    write_parquet(skipped_files, f"{make_unique_path(spark, 'parsed')}/skipped")
    return csv_reports.parse_text_cells(files, ["file_id"])


def union_csv_by_header(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All sites' ``patients.csv`` as one table, matched by header name."""
    output_dir = make_unique_path(spark, "patients")
    files = read_table(spark, sf_dir, "remote_files").filter(
        F.col("file_path") == "patients.csv"
    )
    records, excluded = csv_tables.union_by_header(
        files, ["file_id", "source_id"], PATIENT_COLUMNS
    )
    write_parquet(excluded, f"{output_dir}/left_out")
    return write_parquet(records, f"{output_dir}/patients")


def detect_csv_schemas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the schema of every live, well-formed CSV object."""
    return csv_reports.infer_live_schemas(read_table(spark, sf_dir, "bucket_objects"))


def detect_csv_dialect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect each live CSV object's encoding, delimiter and header, and validate it with them.

    If a file is malformed even in its own dialect, ``row_count`` is null and ``fault`` says why.
    """
    versions = csv_reports.filter_csv_versions(
        read_table(spark, sf_dir, "bucket_objects")
    )
    dialects = csv_dialect.detect_dialects(get_live_versions(versions))
    error = F.when(~F.col("is_well_quoted"), csv_files.ERROR_QUOTING).otherwise(
        F.col("fault")
    )
    validation_results = csv_files.validate_files(
        csv_dialect.standardize_csv(dialects)
    ).withColumn("fault", error)
    return validation_results.select(
        *VERSION_KEYS,
        "encoding",
        "delimiter",
        "has_header",
        "column_count",
        "consistency",
        F.when(F.col("fault").isNull(), F.size("records").cast("long")).alias(
            "row_count"
        ),
        "fault",
    )


def csv_load_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report why stored CSV versions fail to load, so that their senders can fix them."""
    return csv_reports.find_load_errors(read_table(spark, sf_dir, "bucket_objects"))


def csv_header_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find overwrites that changed a CSV file's header."""
    return csv_reports.detect_header_changes(
        read_table(spark, sf_dir, "bucket_objects")
    )


def csv_type_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find overwrites that would silently change a CSV column's inferred type."""
    return csv_reports.detect_type_changes(read_table(spark, sf_dir, "bucket_objects"))


def csv_lost_leading_zeros(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find columns in live CSV objects whose values would lose leading zeros when loaded."""
    return csv_reports.find_lost_leading_zeros(
        read_table(spark, sf_dir, "bucket_objects")
    )


def table_name_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find live CSV objects whose table names collide, as is or after catalog normalization."""
    return csv_reports.find_table_name_collisions(
        read_table(spark, sf_dir, "bucket_objects")
    )


def load_csv_detected_dialect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load every live CSV object with its detected dialect, and profile each file's columns."""
    output_dir = make_unique_path(spark, "dialect-loads")
    versions = read_table(spark, sf_dir, "bucket_objects")
    csv_format = CsvFormat(detect_dialect=True)
    warehouse = Warehouse(spark, f"{output_dir}/warehouse")
    load_results = csv_tables.load_live_objects(
        versions, warehouse, get_default_rules(LOAD_CSV), csv_format
    )
    failed_loads = load_results.outcomes.filter("error IS NOT NULL").select(
        *OBJECT_KEYS, "error"
    )
    write_parquet(failed_loads, f"{output_dir}/failed")
    outcomes_with_table = load_results.outcomes.filter("table_name != ''")
    return csv_tables.compute_column_maxima(
        outcomes_with_table, VersionTableStore(versions), csv_format
    )


def load_large_csv_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the large CSV objects into their tables, and compute statistics for each column."""
    output_dir = make_unique_path(spark, "large-loads")
    lines = read_table(spark, sf_dir, "csv_lines")
    load_results = csv_tables.load_line_files(
        lines, Warehouse(spark, f"{output_dir}/warehouse")
    )
    failed_loads = load_results.files.filter(F.col("error").isNotNull()).select(
        "object_name", "error"
    )
    write_parquet(failed_loads, f"{output_dir}/failed")
    return csv_tables.compute_column_statistics(load_results)


def load_csv_with_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the specimen history with its declared schema, and return each record's status."""
    lines = read_table(spark, sf_dir, "csv_lines")
    return csv_tables.load_with_quarantine(
        lines.filter(F.col("object_name") == "raw/specimen_history.csv"),
        SPECIMEN_FIELDS,
        Warehouse(spark, make_unique_path(spark, "warehouse")),
        "raw",
        "specimen_history",
    )
