"""Naming helpers for objects, tables and runs. Names are case-sensitive and are not trimmed."""

import string
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.times import format_utc_timestamp

URI_SCHEME = "gs"
DEFAULT_PREFIX = "raw"
ENCODED_FILE = "encoded.parquet"
CSV = ".csv"
PARQUET_EXTENSION = ".parquet"


def has_extension(
    name: Column, extensions: Sequence[str] = (CSV, PARQUET_EXTENSION)
) -> Column:
    """Check whether a name ends with one of ``extensions``, by default the ingestible formats."""
    return reduce(or_, (name.endswith(extension) for extension in extensions))


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def join_path(folder: Column, name: Column) -> Column:
    """Build ``folder/name``, stripping any trailing slashes from the folder first."""
    return F.concat(F.regexp_replace(folder, r"/++\z", ""), F.lit("/"), name)


def object_uri(
    bucket_name: Column, object_name: Column, scheme: str = URI_SCHEME
) -> Column:
    return F.concat(F.lit(f"{scheme}://"), bucket_name, F.lit("/"), object_name)


def remote_uri(remote_name: Column, remote_dir: Column) -> Column:
    """Format a directory as ``remote:directory``, as used in launch settings."""
    return F.concat(remote_name, F.lit(":"), remote_dir)


def normalize_landing_prefix(prefix: Column) -> Column:
    """Strip leading and trailing slashes from a landing prefix, using the default if null."""
    return F.btrim(F.coalesce(prefix, F.lit(DEFAULT_PREFIX)), F.lit("/"))


def landing_object_name(prefix: Column, file_name: Column) -> Column:
    """Return the destination object name: ``prefix/name``, or just the name for an empty prefix."""
    return F.concat_ws(
        "/", F.nullif(normalize_landing_prefix(prefix), F.lit("")), file_name
    )


def dataset_name(object_name: Column, extension: Column) -> Column:
    """Return an object's top-level folder, or its file stem if it is not in a folder."""
    stem = F.left(object_name, F.length(object_name) - F.length(extension))
    return F.substring_index(stem, "/", 1)


def table_name(object_name: Column, extension: Column) -> Column:
    """Return an object's file name with every occurrence of the extension removed."""
    return F.replace(base_name(object_name), extension)


def encoded_output_path(result_folder: Column) -> Column:
    """Return the encoder's output path within ``result_folder``."""
    return join_path(result_folder, F.lit(ENCODED_FILE))


def run_name(prefix: Column, started_at: Column) -> Column:
    """Format a run name as ``prefix-YYYYMMDD-HHMMSS`` in UTC."""
    return F.concat(prefix, F.lit("-"), format_utc_timestamp(started_at))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_catalog_name(name: Column) -> Column:
    """Replace characters outside ``[A-Za-z0-9_]`` with underscores and lowercase the name."""
    return ascii_lower(F.regexp_replace(name, "[^A-Za-z0-9_]", "_"))
