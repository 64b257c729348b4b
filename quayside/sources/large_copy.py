"""Distributed copy of a single large file or a directory of part files."""

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.operators.keyed import repartition_across_workers
from quayside.sources import folders
from quayside.sources.directories import (
    describe_files,
    list_directory,
    fail_on_listing_error,
)
from quayside.sources.files import FileAccess, execute_side_effects, for_each_file
from quayside.sources.outputs import publish
from quayside.sources.tables import create_local_dataframe

SPLIT_BYTES = 64 * 1024**2


def copy_large(
    spark: SparkSession,
    source: str,
    target: str,
    access: FileAccess | None = None,
    piece_bytes: int = SPLIT_BYTES,
) -> int:
    """Copy ``source`` to ``target`` byte for byte and return the number of bytes copied.

    The copy is staged and published only once complete. Files are split into byte ranges if the
    target storage supports concurrent writes to one file; otherwise each part file is one split.
    """
    access = access or FileAccess()
    source = folders.qualify_path(spark, source)
    target = folders.qualify_path(spark, target)
    is_splittable = access.is_mounted(target)
    last_byte = (
        F.greatest(F.col("size_bytes") - 1, F.lit(0)) if is_splittable else F.lit(0)
    )
    start_offset = F.explode(F.sequence(F.lit(0), last_byte, F.lit(piece_bytes)))
    splits_df = repartition_across_workers(
        _list_parts(spark, source, access).withColumn("start", start_offset),
        "entry_name",
        "start",
    )

    with folders.staging(spark, target.rpartition("/")[0]) as staging_dir:

        def copy_split(
            entry_name: str, source_uri: str, size_bytes: int, start: int
        ) -> tuple:
            staged_uri = f"{staging_dir}/copy/{entry_name}".removesuffix("/")
            if is_splittable:
                bytes_written = min(piece_bytes, size_bytes - start)
                access.copy_range(source_uri, staged_uri, start, bytes_written)
            else:
                # Write to a temporary path, since another task attempt may be copying the same part.
                attempt_uri = f"{staging_dir}/{uuid.uuid4().hex}"
                bytes_written, _ = access.write(attempt_uri, access.chunks(source_uri))
                if access.describe(staged_uri) is None:
                    access.move(attempt_uri, staged_uri)
            return (bytes_written,)

        input_columns = ["entry_name", "source_uri", "size_bytes", "start"]
        copied_df = for_each_file(
            splits_df, copy_split, input_columns, "written bigint"
        )
        observation = Observation()
        execute_side_effects(
            copied_df.observe(observation, F.sum("written").alias("size_bytes"))
        )
        publish(spark, f"{staging_dir}/copy", target)
    return observation.get["size_bytes"]


def _list_parts(spark: SparkSession, source: str, access: FileAccess) -> DataFrame:
    if folders.is_folder(spark, source):
        listing_df = list_directory(spark, source, access, recursive=True)
        return describe_files(fail_on_listing_error(listing_df), access)
    file_row = "", source, folders.size(spark, source)
    return create_local_dataframe(
        spark, [file_row], "entry_name string, source_uri string, size_bytes bigint"
    )
