"""Profiling and data quality reports for delivered CSV files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import with_column_evaluated_once
from quayside.functions.names import (
    CSV,
    dataset_name,
    normalize_catalog_name,
    table_name,
)
from quayside.operators import csv_files
from quayside.operators.keyed import join_lookup, top_row_per_key
from quayside.operators.ordered import with_preceding_max
from quayside.operators.routing import has_target_table
from quayside.sources.versions import (
    OBJECT_KEYS,
    VERSION_KEYS,
    get_live_version_keys,
    get_live_versions,
)
from quayside.sources.warehouse import TABLE_KEY_COLUMNS


def filter_csv_versions(versions: DataFrame) -> DataFrame:
    """Return all versions, live or not, of objects whose names end in ``.csv``."""
    return versions.filter(F.col("object_name").endswith(CSV))


def parse_text_cells(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Parse each UTF-8 file into one row per data record and distinct column name in its header.

    Parsing is permissive: missing fields become null and extra fields are dropped. If a column
    name is duplicated, the last occurrence is used.
    """

    def locate_column(name: Column) -> Column:
        index = csv_files.last_header_index(F.col("header"), name)
        return F.struct(name.alias("column_name"), index.alias("at"))

    columns = F.transform(F.array_distinct("header"), locate_column)
    parsed = with_column_evaluated_once(
        csv_files.with_records(files), "columns", columns
    )
    records = csv_files.explode_records(parsed, *keep, "columns")
    return records.select(*keep, "record_no", "fields", F.inline("columns")).select(
        *keep, "record_no", "column_name", F.get("fields", "at").alias("cell_value")
    )


def find_undecodable_files(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the files that ``parse_text_cells`` skips, each with a ``reason``."""
    content = F.col("file_bytes")
    reason = F.when(content.isNull(), csv_files.ERROR_UNREADABLE).when(
        ~F.is_valid_utf8(content.cast("string")), csv_files.ERROR_ENCODING
    )
    return files.select(*keep, reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def infer_live_schemas(versions: DataFrame) -> DataFrame:
    """Infer the column names and types that each live, well-formed CSV object would load with."""
    files = csv_files.filter_well_formed(
        get_live_versions(filter_csv_versions(versions))
    )
    return files.select(*OBJECT_KEYS, F.inline(_profiles()))


def find_load_errors(versions: DataFrame) -> DataFrame:
    """Report why each malformed stored CSV version cannot be loaded.

    ``reason`` is the first of ``encoding``, ``no_header``, ``quoting`` and ``width`` that applies.
    For ``width`` errors, the report also counts the records with the wrong number of fields and
    identifies the first one.
    """
    return (
        csv_files.validate_files(filter_csv_versions(versions))
        .filter(F.col("fault").isNotNull())
        .select(
            *VERSION_KEYS,
            F.col("fault").alias("reason"),
            "bad_records",
            "first_bad_record",
        )
    )


def detect_header_changes(versions: DataFrame) -> DataFrame:
    """Detect overwrites that changed a file's header and would therefore change its table's schema.

    Each well-formed version is compared with the previous one. ``change_kind`` is ``names`` if
    column names were added or removed, and ``layout`` if they were only reordered or duplicated.
    """
    headers = csv_files.filter_well_formed(filter_csv_versions(versions)).select(
        *VERSION_KEYS, F.struct("generation", "header").alias("current")
    )
    new_header = F.col("current.header")
    old_header = F.col("previous.header")
    added = F.array_except(new_header, old_header)
    removed = F.array_except(old_header, new_header)
    change_kind = F.when(F.size(added) + F.size(removed) > 0, "names").otherwise(
        "layout"
    )

    def format_names(column_names: Column) -> Column:
        return F.array_join(F.sort_array(column_names), ",")

    return (
        with_preceding_max(headers, OBJECT_KEYS, ["generation"], "current", "previous")
        .filter(new_header != old_header)
        .select(
            *VERSION_KEYS,
            F.col("previous.generation").alias("previous_generation"),
            format_names(added).alias("added"),
            format_names(removed).alias("removed"),
            change_kind.alias("change_kind"),
        )
    )


def detect_type_changes(versions: DataFrame) -> DataFrame:
    """Detect overwrites that changed a column's inferred type.

    A single ``n/a`` can turn a numeric column into a string column and break downstream readers
    without changing the header. Each column is compared with the most recent earlier well-formed
    version of the object that contains it. If a name is duplicated, the last occurrence is used.
    """
    column_keys = [*OBJECT_KEYS, "column_name"]
    files = csv_files.filter_well_formed(filter_csv_versions(versions))
    profiles = files.select(*VERSION_KEYS, F.inline(_profiles()))
    columns = top_row_per_key(profiles, [*column_keys, "generation"], "column_no")
    column_types = columns.select(
        *column_keys, "generation", F.struct("generation", "data_type").alias("current")
    )
    return (
        with_preceding_max(
            column_types, column_keys, ["generation"], "current", "previous"
        )
        .filter(F.col("current.data_type") != F.col("previous.data_type"))
        .select(
            *VERSION_KEYS,
            "column_name",
            "current.data_type",
            F.col("previous.generation").alias("previous_generation"),
            F.col("previous.data_type").alias("previous_type"),
        )
    )


def find_lost_leading_zeros(versions: DataFrame) -> DataFrame:
    """Find columns of live CSV objects that are inferred as numeric but have leading zeros.

    These columns usually hold codes: the postal code ``03448`` would silently become 3448.
    """

    def with_zero_padded_values(profile: Column, index: Column) -> Column:
        values = F.transform("rows", lambda row: row[index])
        zero_padded = F.filter(values, lambda value: value.rlike(r"\A-?0\d"))
        is_numeric = profile["data_type"].isin("bigint", "double")
        return profile.withField("padded", F.when(is_numeric, zero_padded))

    files = csv_files.filter_well_formed(
        get_live_versions(filter_csv_versions(versions))
    )
    parsed = with_column_evaluated_once(
        files, "rows", csv_files.split_escaped_rows(F.col("records"))
    )
    profiles = csv_files.profile_columns(F.col("header"), F.col("rows"))
    return (
        parsed.select(
            *OBJECT_KEYS, F.inline(F.transform(profiles, with_zero_padded_values))
        )
        .filter(F.array_size("padded") > 0)
        .select(
            *OBJECT_KEYS,
            "column_no",
            "column_name",
            "data_type",
            F.size("padded").cast("long").alias("affected_values"),
            F.array_min("padded").alias("example"),
        )
    )


def find_table_name_collisions(versions: DataFrame) -> DataFrame:
    """Find live CSV objects whose table names match exactly or after catalog name normalization.

    Normalization covers case and punctuation. Table names omit the bucket and intermediate folders,
    so colliding objects silently overwrite each other's table. ``same_table`` and
    ``same_catalog_name`` count the colliding objects, including the object itself.
    """
    object_name = F.col("object_name")
    extension = F.lit(CSV)
    objects = (
        get_live_version_keys(filter_csv_versions(versions))
        .withColumn("dataset", dataset_name(object_name, extension))
        .withColumn("table_name", table_name(object_name, extension))
        .filter(has_target_table())
    )
    tables = (
        objects.groupBy(TABLE_KEY_COLUMNS)
        .agg(F.count("*").alias("same_table"))
        .withColumn(
            "catalog_name",
            F.concat_ws(
                ".",
                *(normalize_catalog_name(F.col(part)) for part in TABLE_KEY_COLUMNS),
            ),
        )
    )
    duplicate_names = (
        tables.groupBy("catalog_name")
        .agg(F.sum("same_table").alias("same_catalog_name"))
        .filter(F.col("same_catalog_name") > 1)
    )
    colliding_tables = join_lookup(tables, duplicate_names, ["catalog_name"], "inner")
    return join_lookup(objects, colliding_tables, TABLE_KEY_COLUMNS, "inner").select(
        *OBJECT_KEYS,
        *TABLE_KEY_COLUMNS,
        "catalog_name",
        "same_table",
        "same_catalog_name",
    )


def _profiles() -> Column:
    return csv_files.profile_columns(
        F.col("header"), csv_files.split_escaped_rows(F.col("records"))
    )
