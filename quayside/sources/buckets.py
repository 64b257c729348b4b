"""Directory-backed buckets with distributed reads and writes.

Writes run in two parallel phases. Each file is staged under a unique name outside the buckets,
then each object's highest-precedence copy is committed by renaming it into place. Partial files
are never visible in a bucket, and the result does not depend on timing or task retries.
"""

import socket

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.keyed import (
    join_lookup,
    repartition_across_workers,
    resolve_by_precedence,
)
from quayside.sources import folders
from quayside.sources.directories import (
    describe_files,
    list_directories,
    list_directory,
    fail_on_listing_error,
)
from quayside.sources.files import (
    FileAccess,
    execute_side_effects,
    for_each_file,
    compute_size_and_md5,
)
from quayside.sources.large_copy import copy_large
from quayside.sources.object_files import ObjectFiles, parse_object_path
from quayside.sources.pieces import SPLIT_BYTES, StoredFiles
from quayside.sources.versions import CONTENT_KEY_COLUMNS, OBJECT_KEYS
from quayside.workspace import materialize

_COPY_RESULT_SCHEMA = (
    "version_id string, size_bytes bigint, md5 string, worker string, error string"
)
RECEIPT_SCHEMA = f"{_COPY_RESULT_SCHEMA}, is_final boolean"


class BucketStore(StoredFiles):
    """Bucket storage under ``root``, which must be accessible from every executor."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        piece_bytes: int = SPLIT_BYTES,
        access: FileAccess | None = None,
    ):
        super().__init__(access, piece_bytes)
        self.spark = spark
        self.root = folders.qualify_path(spark, root)
        self._files = ObjectFiles(self.root, self.access)

    def path(self, bucket: str, name: str) -> str:
        """Return the storage path of an object."""
        return self._files.path(bucket, name)

    def put(
        self,
        manifest: DataFrame,
        *,
        held: DataFrame | None = None,
        keep_versions: bool = False,
        remote: FileAccess | None = None,
    ) -> DataFrame:
        """Copy files byte for byte and return the manifest with ``RECEIPT_SCHEMA`` columns added.

        The manifest has ``bucket_name``, ``object_name``, ``precedence``, and either a
        ``source_uri`` to read through ``remote`` or inline ``file_bytes``. A failed copy records
        an ``error`` without affecting the others. For each object, the successful copy with the
        highest precedence is committed and marked ``is_final``, unless ``held`` shows that the
        existing object has a higher precedence. With ``keep_versions``, every copy remains
        readable by its ``version_id``.
        """
        copies = self._copy_aside(manifest, remote or FileAccess())
        candidates = copies.filter(F.col("error").isNull()).select(
            *OBJECT_KEYS, "precedence", "version_id"
        )
        winners = resolve_by_precedence(candidates, OBJECT_KEYS, held).select(
            *OBJECT_KEYS, F.col("version_id").alias("winner_id")
        )
        return self._settle(join_lookup(copies, winners, OBJECT_KEYS), keep_versions)

    def put_large(self, source: str, bucket: str, name: str) -> int:
        """Copy a large file or directory of part files in parallel and return its size."""
        return copy_large(self.spark, source, self.path(bucket, name), self.access)

    def version_location(self, version_id_col: str) -> Column:
        """Return the staging path that tasks write to for each new ID in ``version_id_col``."""
        return self._files.version_path_of(F.col(version_id_col))

    def promote(self, copies: DataFrame) -> None:
        """Commit each staged copy, identified by ``version_id``, as its object's content."""
        files = self._files
        input_cols = ["version_id", *OBJECT_KEYS]

        def promote_version(version_id: str, bucket: str, name: str) -> tuple:
            files.promote(version_id, bucket, name, keep_version=False)
            return (True,)

        repartitioned_df = repartition_across_workers(
            copies.select(input_cols), *OBJECT_KEYS
        )
        execute_side_effects(
            for_each_file(repartitioned_df, promote_version, input_cols, "done boolean")
        )

    def locate(self, objects: DataFrame) -> DataFrame:
        """Add ``location`` and ``size_bytes`` (null for directories), dropping missing objects.

        A retained ``version_id`` resolves to that version; otherwise the current content is used.
        """
        files = self._files

        def locate_object(bucket: str, name: str, version_id: str | None) -> tuple:
            location, entry = files.find(bucket, name, version_id) or (None, None)
            return location, entry and entry.size_bytes

        return (
            for_each_file(
                objects,
                locate_object,
                CONTENT_KEY_COLUMNS,
                "location string, size_bytes bigint",
            )
            .filter(F.col("location").isNotNull())
            .withColumn("generation", F.lit(None).cast("long"))
        )

    def list_objects(self) -> DataFrame:
        """List all stored files with their ``size_bytes`` and ``modified_at``."""
        metadata_df = describe_files(self._listing(), self.access)
        return metadata_df.select(*OBJECT_KEYS, "size_bytes", "modified_at")

    def inventory(self) -> DataFrame:
        """List all stored files, reading each in full to compute ``size_bytes`` and ``md5``."""
        access = self.access
        return for_each_file(
            repartition_across_workers(
                self._listing().select(*OBJECT_KEYS, "source_uri"), *OBJECT_KEYS
            ),
            lambda source_uri: compute_size_and_md5(access.chunks(source_uri)),
            ["source_uri"],
            "size_bytes bigint, md5 string",
            drop=["source_uri"],
        )

    def _copy_aside(self, manifest: DataFrame, remote: FileAccess) -> DataFrame:
        files = self._files

        def stage_file(source: str | bytes | None) -> tuple:
            worker = f"{socket.gethostname()}/{TaskContext.get().partitionId()}"
            if source is None:
                return None, None, None, worker, "the file cannot be read"
            try:
                chunks = remote.chunks(source) if isinstance(source, str) else [source]
                return *files.write_version(chunks), worker, None
            except OSError as exc:
                return None, None, None, worker, str(exc)

        repartitioned_df = repartition_across_workers(
            manifest, *OBJECT_KEYS, "precedence"
        )
        source_col = "file_bytes"
        if "source_uri" in manifest.columns:
            # Sort by URI so that a task connects to each remote host only once.
            repartitioned_df = repartitioned_df.sortWithinPartitions("source_uri")
            source_col = "source_uri"
        return materialize(
            for_each_file(
                repartitioned_df,
                stage_file,
                [source_col],
                _COPY_RESULT_SCHEMA,
                drop=["file_bytes", "size_bytes"],
            )
        )

    def _settle(self, copies: DataFrame, keep_versions: bool) -> DataFrame:
        files = self._files

        def finalize_copy(
            bucket: str, name: str, version_id: str, winner_id: str, error: str
        ) -> tuple:
            if error is not None:
                return error, False
            try:
                if version_id == winner_id:
                    files.promote(version_id, bucket, name, keep_versions)
                elif not keep_versions:
                    files.discard(version_id)
            except OSError as exc:
                return str(exc), False
            return None, version_id == winner_id

        return materialize(
            for_each_file(
                repartition_across_workers(copies, *OBJECT_KEYS, "precedence"),
                finalize_copy,
                [*OBJECT_KEYS, "version_id", "winner_id", "error"],
                "error string, is_final boolean",
                drop=["winner_id", "error"],
            )
        )

    def _listing(self) -> DataFrame:
        """List the buckets in parallel, then recurse into their subdirectories in parallel."""
        access = self.access
        name = F.col("entry_name")
        directory = F.col("source_uri").alias("directory")
        folders.create(self.spark, self.root)
        buckets = (
            fail_on_listing_error(list_directory(self.spark, self.root, access))
            .filter(name.endswith("/") & ~name.startswith("."))
            .select(name.alias("bucket"), directory)
        )
        top_level_entries = materialize(
            fail_on_listing_error(list_directories(buckets, access))
        )
        subdirs = top_level_entries.filter(name.endswith("/")).select(
            "bucket", name.alias("top"), directory
        )
        nested_files = fail_on_listing_error(
            list_directories(subdirs, access, recursive=True)
        )
        all_files = top_level_entries.filter(~name.endswith("/")).unionByName(
            nested_files.withColumn("entry_name", F.concat("top", name)).drop("top")
        )
        return all_files.withColumns(
            dict(zip(OBJECT_KEYS, parse_object_path(F.col("bucket"), name)))
        )
