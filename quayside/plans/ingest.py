"""Ingest CSV and Parquet files from remote directories into buckets, with an audit trail.

Files are selected by name only and copied unchanged. Nothing is deleted from the remote or from a
bucket. Work is distributed per file, so a large directory is spread across all workers.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import names
from quayside.functions.precedence import PRECEDENCE_TYPE, precedence
from quayside.operators.landing import filter_changed_copies, plan_copies
from quayside.sources import folders
from quayside.sources.buckets import RECEIPT_SCHEMA, BucketStore
from quayside.sources.directories import describe_files, list_directories
from quayside.sources.files import FileAccess
from quayside.sources.logs import AppendLog
from quayside.sources.tables import create_local_dataframe
from quayside.sources.versions import OBJECT_KEYS
from quayside.workspace import materialize

logger = logging.getLogger(__name__)

COPIED = "copied"
FAILED = "failed"
SUCCEEDED = "succeeded"

DAILY_RUN = "daily-ingest"
RETRY_DELAY = timedelta(minutes=10)

SOURCES_SCHEMA = (
    "source_id bigint, directory string, bucket_name string, landing_prefix string"
)
LAUNCH_SCHEMA = (
    "run_id string, source_id bigint, status string, copied bigint, failed bigint"
)

# A file is identified by ``source_uri`` or, in a snapshot, by ``file_id``; the other is null.
AUDIT_SCHEMA = (
    "run_id string, attempt int, source_id bigint, file_name string, file_id bigint,"
    " source_uri string, reason string, bucket_name string, object_name string, status string,"
    f" precedence {PRECEDENCE_TYPE}, {RECEIPT_SCHEMA}"
)


@dataclass(frozen=True)
class Run:
    """Identifies an ingest run. Passing the same run again resumes it instead of starting another."""

    prefix: str = "ingest"
    started_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    @property
    def name(self) -> str:
        return f"{self.prefix}-{self.started_at.astimezone(timezone.utc):%Y%m%d-%H%M%S}"

    @property
    def key(self) -> str:
        """The run name plus microseconds, to distinguish runs that start in the same second."""
        return f"{self.name}.{self.started_at:%f}"


class Ingest:
    """Copies files into ``store``, logging to ``audit`` and ``launches`` tables in ``state_folder``.

    ``sources`` DataFrames follow ``SOURCES_SCHEMA``, and their directories are accessed through
    ``remote``. Every public method returns the audit rows for its run.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: BucketStore,
        state_folder: str,
        remote: FileAccess | None = None,
        keep_versions: bool = False,
    ):
        self.spark = spark
        self.store = store
        self.remote = remote
        self.keep_versions = keep_versions
        self.audit = AppendLog(spark, f"{state_folder}/audit", AUDIT_SCHEMA)
        self.launches = AppendLog(spark, f"{state_folder}/launches", LAUNCH_SCHEMA)

    def copy_directory(
        self,
        directory: str,
        bucket: str,
        prefix: str = names.DEFAULT_PREFIX,
        run: Run | None = None,
    ) -> DataFrame:
        """Ingest one remote directory."""
        source = create_local_dataframe(
            self.spark, [(0, directory, bucket, prefix)], SOURCES_SCHEMA
        )
        return self.copy_sources(source, run)

    def copy_sources(
        self, sources: DataFrame, run: Run | None = None, changed_only: bool = False
    ) -> DataFrame:
        """Ingest multiple directories in one job. Set ``changed_only`` to skip unchanged files."""
        run = run or Run()
        audit = self._list_and_copy(sources, run, attempt=1, changed_only=changed_only)
        self._report_launches(sources, audit, run)
        return audit

    def run_daily(
        self,
        sources: DataFrame,
        run: Run | None = None,
        retry_delay: timedelta = RETRY_DELAY,
    ) -> DataFrame:
        """Run the scheduled daily ingest, copying all files and retrying once on failure.

        If the first attempt raises, the whole run is retried. If it completes with failures, the
        retry skips files that were already copied. For a retried file, only the second attempt's
        audit row is returned.
        """
        run = run or Run(DAILY_RUN)
        try:
            audit = self._list_and_copy(sources, run, attempt=1)
        except Exception:
            logger.exception("Run %s broke off and will be repeated", run.name)
            time.sleep(retry_delay.total_seconds())
            audit = self._list_and_copy(sources, run, attempt=2)
        else:
            if not audit.filter(F.col("status") == FAILED).isEmpty():
                time.sleep(retry_delay.total_seconds())
                audit = self._retry_failures(sources, audit, run)
        self._report_launches(sources, audit, run)
        return audit

    def copy_listing(
        self,
        listing: DataFrame,
        run: Run | None = None,
        stored: DataFrame | None = None,
    ) -> DataFrame:
        """Ingest files from an existing listing.

        If ``stored`` provides the existing objects with their sizes and timestamps, only new and
        changed files are copied.
        """
        run = run or Run()
        copies = plan_copies(listing, run.started_at)
        if stored is not None:
            copies = filter_changed_copies(copies, stored)
        return self._audited(run, 1, lambda: self._put(copies))

    def copy_export(
        self, path: str, bucket: str, object_name: str, run: Run | None = None
    ) -> DataFrame:
        """Copy an export of any size (a file or a folder of part files) to ``object_name``."""
        run = run or Run()
        path = folders.qualify_path(self.spark, path)

        def upload_export() -> DataFrame:
            receipt = {
                "file_name": F.lit(path.rpartition("/")[2]),
                "source_uri": F.lit(path),
                "bucket_name": F.lit(bucket),
                "object_name": F.lit(object_name),
                "precedence": precedence(F.lit(run.started_at), F.lit(object_name)),
                "size_bytes": F.lit(self.store.put_large(path, bucket, object_name)),
                "is_final": F.lit(True),
            }
            return self.spark.range(1, numPartitions=1).withColumns(receipt)

        return self._audited(run, 1, upload_export)

    def _list_and_copy(
        self,
        sources: DataFrame,
        run: Run,
        attempt: int,
        changed_only: bool = False,
        landed: DataFrame | None = None,
    ) -> DataFrame:
        """List and copy the source files, skipping those this run already copied (``landed``)."""

        def copy_files() -> DataFrame:
            listing = materialize(list_directories(sources, self.remote))
            copies = plan_copies(listing, run.started_at)
            existing_copies = None
            if changed_only:
                copies_with_metadata = plan_copies(
                    describe_files(listing, self.remote), run.started_at
                )
                copies = filter_changed_copies(
                    copies_with_metadata, self.store.list_objects()
                )
            if landed is not None:
                copies = copies.join(landed, ["source_id", "file_name"], "left_anti")
                existing_copies = landed.filter("is_final")
            listing_failures = listing.filter(
                F.col("listing_error").isNotNull()
            ).select(
                "source_id",
                "bucket_name",
                F.col("directory").alias("source_uri"),
                F.col("listing_error").alias("error"),
                F.lit(False).alias("is_final"),
            )
            return self._put(copies, existing_copies).unionByName(
                listing_failures, allowMissingColumns=True
            )

        return self._audited(run, attempt, copy_files)

    def _retry_failures(
        self, sources: DataFrame, first_audit: DataFrame, run: Run
    ) -> DataFrame:
        copied_files = first_audit.filter(F.col("status") == COPIED)
        failed_source_ids = (
            first_audit.filter(F.col("status") == FAILED).select("source_id").distinct()
        )
        failed_sources = sources.join(failed_source_ids, "source_id")
        retry_audit = self._list_and_copy(
            failed_sources, run, attempt=2, landed=copied_files
        )
        superseded_versions = (
            copied_files.filter("is_final")
            .join(retry_audit.filter("is_final"), OBJECT_KEYS, "left_semi")
            .select("version_id", F.lit(False).alias("still_final"))
        )
        return (
            copied_files.join(superseded_versions, "version_id", "left")
            .withColumn("is_final", F.coalesce("still_final", "is_final"))
            .select(retry_audit.columns)
            .unionByName(retry_audit)
        )

    def _put(
        self, copies: DataFrame, existing_copies: DataFrame | None = None
    ) -> DataFrame:
        return self.store.put(
            copies,
            held=existing_copies,
            keep_versions=self.keep_versions,
            remote=self.remote,
        )

    def _audited(
        self, run: Run, attempt: int, copy_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Run ``copy_fn`` and log its results, or return this attempt's existing audit rows."""
        entry_id = f"{run.key}.{attempt}"
        if self.audit.has(entry_id):
            return self.audit.read(entry_id)
        status = F.when(F.col("error").isNull(), COPIED).otherwise(FAILED)
        audit_columns = {
            "run_id": F.lit(run.name),
            "attempt": F.lit(attempt),
            "status": status,
        }
        return self.audit.append(
            copy_fn().to(self.audit.schema).withColumns(audit_columns), entry_id
        )

    def _report_launches(self, sources: DataFrame, audit: DataFrame, run: Run) -> None:
        """Log one summary row per source, marked as failed if its listing or any copy failed."""
        launches = (
            sources.select("source_id")
            .unionByName(audit.select("source_id", "status"), allowMissingColumns=True)
            .groupBy("source_id")
            .agg(
                *(
                    F.count_if(F.col("status") == status).alias(status)
                    for status in (COPIED, FAILED)
                )
            )
            .withColumn(
                "status", F.when(F.col(FAILED) > 0, FAILED).otherwise(SUCCEEDED)
            )
            .withColumn("run_id", F.lit(run.name))
        )
        self.launches.append(launches, run.key)
