"""Directory listings as DataFrames.

A listing contains the input columns plus ``entry_name``, ``size_bytes``, ``modified_at`` and
either ``source_uri`` (for file system directories) or ``file_bytes`` (for snapshots).
Directory entries end in ``/`` and have a null size and modification time.
"""

import re
from collections.abc import Iterator
from contextlib import suppress
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.functions.names import join_path
from quayside.functions.values import matches
from quayside.operators.keyed import join_lookup, repartition_across_workers
from quayside.sources import folders
from quayside.sources.files import (
    Entry,
    FileAccess,
    for_each_file,
    compute_size_and_md5,
)
from quayside.sources.tables import create_local_dataframe

_ENTRY_SCHEMA = (
    "entry_name string, size_bytes bigint, modified_at bigint, listing_error string"
)
_ENTRIES_PER_BATCH = 10_000


def list_directory(
    spark: SparkSession,
    directory: str,
    access: FileAccess | None = None,
    recursive: bool = False,
) -> DataFrame:
    """List the entries of a single directory."""
    directories = create_local_dataframe(spark, [(directory,)], "directory string")
    return list_directories(directories, access, recursive)


def list_directories(
    directories: DataFrame, access: FileAccess | None = None, recursive: bool = False
) -> DataFrame:
    """List each row's ``directory`` on the executors, including hidden and empty files.

    Tasks stream entry names in batches; use ``describe_files`` to fill in missing metadata.
    A directory that cannot be listed produces a row with a ``listing_error`` and a null name.
    With ``recursive``, return files at any depth by relative path and omit directory entries.
    """
    access = access or FileAccess()
    entry_schema = StructType.fromDDL(_ENTRY_SCHEMA)
    entry_types = to_arrow_schema(entry_schema).types
    output_cols = directories.columns + entry_schema.names

    def walk(directory: str, prefix: str = "") -> Iterator[Entry]:
        for entry in access.entries(f"{directory}/{prefix}"):
            if not entry.name.endswith("/"):
                yield entry._replace(name=prefix + entry.name)
            elif recursive:
                yield from walk(directory, prefix + entry.name)
            else:
                yield Entry(entry.name)

    def iter_entry_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for index, directory in enumerate(batch["directory"].to_pylist()):
            try:
                for entry in walk(directory.rstrip("/")):
                    yield index, *entry, None
            except OSError as exc:
                yield index, None, None, None, str(exc)

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entry_rows = iter_entry_rows(batch)
            while rows := list(islice(entry_rows, _ENTRIES_PER_BATCH)):
                indexes, *entry_values = zip(*rows)
                arrays = [
                    *batch.take(list(indexes)).columns,
                    *map(pa.array, entry_values, entry_types),
                ]
                yield pa.RecordBatch.from_arrays(arrays, output_cols)

    schema = StructType(directories.schema.fields + entry_schema.fields).toNullable()
    return (
        repartition_across_workers(directories, "directory")
        .mapInArrow(list_partition, schema)
        .withColumn("modified_at", F.timestamp_micros("modified_at"))
        .withColumn("source_uri", join_path(F.col("directory"), F.col("entry_name")))
    )


def fail_on_listing_error(listing: DataFrame) -> DataFrame:
    """Fail the job if a directory cannot be listed, instead of silently skipping its files."""
    error_expr = F.raise_error(F.col("listing_error"))
    return listing.withColumn("entry_name", F.coalesce("entry_name", error_expr))


def describe_files(listing: DataFrame, access: FileAccess | None = None) -> DataFrame:
    """Return the listed files, fetching missing sizes and modification times in parallel."""
    access = access or FileAccess()

    def fill_metadata(
        source_uri: str, size_bytes: int | None, modified_micros: int | None
    ) -> tuple:
        if size_bytes is None:
            with suppress(OSError):
                _, size_bytes, modified_micros = access.describe(source_uri) or Entry(
                    ""
                )
        return size_bytes, modified_micros

    metadata_cols = ["size_bytes", "modified_at"]
    files = _repartition_files(listing).withColumn(
        "modified_at", F.unix_micros("modified_at")
    )
    metadata_df = for_each_file(
        files,
        fill_metadata,
        ["source_uri", *metadata_cols],
        "size_bytes bigint, modified_at bigint",
        drop=metadata_cols,
    )
    return metadata_df.withColumn("modified_at", F.timestamp_micros("modified_at"))


def glob_files(
    spark: SparkSession, pattern: str, access: FileAccess | None = None
) -> DataFrame:
    """Return the ``location`` and ``size_bytes`` of files whose full path matches ``pattern``.

    ``*`` matches any number of characters and ``?`` exactly one; neither matches a slash.
    Matching is case-sensitive. Directories at each level are listed in parallel.
    """
    segments = folders.qualify_path(spark, pattern).split("/")
    glob_start = next(
        (index for index, name in enumerate(segments) if re.search(r"[*?]", name)), -1
    )
    matched_df = create_local_dataframe(
        spark, [("/".join(segments[:glob_start]) + "/",)], "source_uri string"
    )
    for segment in [*(f"{name}/" for name in segments[glob_start:-1]), segments[-1]]:
        regex = re.escape(segment).replace(r"\*", "[^/]*").replace(r"\?", "[^/]")
        listing = list_directories(
            matched_df.select(F.col("source_uri").alias("directory")), access
        )
        matched_df = fail_on_listing_error(listing).where(
            matches(F.col("entry_name"), regex)
        )
    return describe_files(matched_df, access).select(
        F.col("source_uri").alias("location"), "size_bytes"
    )


def fetch_files(listing: DataFrame, access: FileAccess | None = None) -> DataFrame:
    """Stream each file on an executor to compute ``size_bytes`` and ``md5``, null if unreadable."""
    access, metadata_cols = access or FileAccess(), ["size_bytes", "md5"]

    def checksum_file(source_uri: str) -> tuple:
        try:
            return compute_size_and_md5(access.chunks(source_uri))
        except OSError:
            return None, None

    files = _repartition_files(listing)
    return for_each_file(
        files,
        checksum_file,
        ["source_uri"],
        "size_bytes bigint, md5 string",
        drop=metadata_cols,
    )


def snapshot_files(sources: DataFrame, files: DataFrame) -> DataFrame:
    """Return the top-level files in a directory snapshot table.

    ``files`` has one row per file: ``source_id``, ``file_path``, ``modified_at`` and
    ``file_bytes`` (null if the file was unreadable). Files from unknown sources are excluded.
    """
    entries = (
        files.where(~F.col("file_path").contains("/"))
        .withColumnRenamed("file_path", "entry_name")
        .withColumn("size_bytes", F.octet_length("file_bytes").cast("long"))
    )
    return join_lookup(entries, sources, ["source_id"], "inner")


def list_snapshot(sources: DataFrame, files: DataFrame) -> DataFrame:
    """List the top-level files and subdirectories in a directory snapshot table."""
    subdir_name = F.concat(F.substring_index("file_path", "/", 1), F.lit("/"))
    subdirs = (
        files.where(F.col("file_path").contains("/"))
        .select("source_id", subdir_name.alias("entry_name"))
        .distinct()
    )
    return snapshot_files(sources, files).unionByName(
        join_lookup(subdirs, sources, ["source_id"], "inner"), allowMissingColumns=True
    )


def _repartition_files(listing: DataFrame) -> DataFrame:
    return repartition_across_workers(
        listing.where(~F.col("entry_name").endswith("/")), "source_uri"
    )
