"""Watches drop folders and uploads each file once it has been closed.

A file event has ``drop_id``, ``host_name``, ``bucket_name``, ``event_at``, ``event_kind`` and
``file_name``, plus either ``source_uri`` or ``file_bytes`` (the contents at close time).
"""

import logging
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import names
from quayside.functions.precedence import PRECEDENCE_TYPE, precedence, sortable
from quayside.operators.keyed import join_lookup, resolve_by_precedence
from quayside.sources.buckets import RECEIPT_SCHEMA, BucketStore
from quayside.sources.directories import describe_files, list_directories
from quayside.sources.files import FileAccess
from quayside.sources.logs import AppendLog, PrecedenceTable
from quayside.sources.tables import create_local_dataframe
from quayside.sources.versions import OBJECT_KEYS
from quayside.streaming.job import StreamJob
from quayside.workspace import materialize, scratch_scope

logger = logging.getLogger(__name__)

CLOSE_WRITE_EVENT = "CLOSE_WRITE"
DROP_PREFIX = "sftp"
MOVED = "moved"
FAILED = "failed"

_FILE_KEY_COLUMNS = ["host_name", "file_name"]
_WRITE_KEY_COLUMNS = [*_FILE_KEY_COLUMNS, "drop_id"]
_WRITE_KEY_SCHEMA = "host_name string, file_name string, drop_id bigint"

DROP_FOLDERS_SCHEMA = "host_name string, bucket_name string, directory string"
FILE_EVENT_SCHEMA = (
    "drop_id bigint, host_name string, bucket_name string, event_at timestamp, event_kind string,"
    " file_name string, source_uri string"
)
UPLOAD_SCHEMA = (
    "drop_id bigint, host_name string, file_name string, bucket_name string, object_name string,"
    f" precedence {PRECEDENCE_TYPE}, status string, {RECEIPT_SCHEMA}"
)


class DropFolderWatcher(StreamJob):
    """Uploads every closed file under ``prefix``, and logs each outcome in ``uploads``.

    Events are ordered by event time: a late event is uploaded and logged, but does not overwrite
    an object written by a newer one.

    Drop folders are owned by their hosts, so the watcher never deletes from them. Instead it calls
    ``release`` with the uploads whose source files are safe to delete: those that are stored and
    logged, with no known later write to the same file. Each row includes the size and MD5 so the
    host can verify that the file is unchanged. A call may be repeated after a restart.
    """

    def __init__(
        self,
        events: DataFrame,
        store: BucketStore,
        folder: str,
        prefix: str = DROP_PREFIX,
        remote: FileAccess | None = None,
        on_uploaded: Callable[[DataFrame, int], None] | None = None,
        release: Callable[[DataFrame], None] | None = None,
    ):
        super().__init__(
            events.filter(F.col("event_kind") == CLOSE_WRITE_EVENT), folder
        )
        self.store = store
        self.prefix = prefix
        self.remote = remote
        self.uploads = AppendLog(self.spark, f"{folder}/uploads", UPLOAD_SCHEMA)
        self._on_uploaded = on_uploaded
        self._release = release
        self._objects = PrecedenceTable(self.spark, f"{folder}/objects", OBJECT_KEYS)
        self._files = PrecedenceTable(self.spark, f"{folder}/files", _FILE_KEY_COLUMNS)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if not self.uploads.has(batch_id):
            self.uploads.append(self._upload(batch), batch_id)
        uploads = self.uploads.read(batch_id)
        self._objects.upsert(uploads.filter("is_final"), batch_id)
        if self._on_uploaded:
            self._on_uploaded(uploads.filter(F.col("status") == MOVED), batch_id)
        if self._release:
            previous_writes = self._files.read(uploads.select(_FILE_KEY_COLUMNS))
            latest_writes = materialize(
                resolve_by_precedence(uploads, _FILE_KEY_COLUMNS, previous_writes)
            )
            self._files.upsert(latest_writes, batch_id)
            self._release(latest_writes.filter(F.col("status") == MOVED))

    def outcomes(self) -> DataFrame:
        """Return all uploads so far with their current state.

        ``is_final`` marks uploads that are the current version of their object. A file's latest
        upload is marked ``is_released`` if it succeeded, or ``source_left`` if it failed and the
        source file must be retained.
        """
        uploads = self.uploads.read()
        precedence_col = F.col("precedence")
        is_moved = F.col("status") == MOVED
        current_versions = self._objects.read().withColumnRenamed(
            "precedence", "holder"
        )
        latest_writes = uploads.groupBy(_FILE_KEY_COLUMNS).agg(
            F.max(precedence_col).alias("last_write")
        )
        return (
            join_lookup(
                join_lookup(uploads, current_versions, OBJECT_KEYS),
                latest_writes,
                _FILE_KEY_COLUMNS,
            )
            .withColumn(
                "is_final", is_moved & precedence_col.eqNullSafe(F.col("holder"))
            )
            .withColumn(
                "is_released", is_moved & (precedence_col == F.col("last_write"))
            )
            .withColumn(
                "source_left", ~is_moved & (precedence_col == F.col("last_write"))
            )
            .drop("holder", "last_write")
        )

    def _upload(self, close_events: DataFrame) -> DataFrame:
        manifest = close_events.withColumns(
            {
                "object_name": names.landing_object_name(
                    F.lit(self.prefix), F.col("file_name")
                ),
                "precedence": precedence(F.col("event_at"), sortable(F.col("drop_id"))),
            }
        )
        # Keep versions if there is a listener, as it may read an upload after it is overwritten.
        receipts = self.store.put(
            manifest,
            held=self._objects.read(manifest.select(OBJECT_KEYS)),
            keep_versions=self._on_uploaded is not None,
            remote=self.remote,
        )
        status = F.when(F.col("error").isNull(), MOVED).otherwise(FAILED)
        return receipts.withColumn("status", status)


class FolderPoller:
    """Generates file ``events`` by polling folders whose hosts do not emit them.

    A listing cannot detect a file being closed, so a file is treated as closed once it has been
    unmodified for ``settle_time``. Rewriting a file produces a new event.

    After every ``snapshot_every`` polls that emit events, writes no longer in their folders are
    pruned from the state, so polling cost scales with current folder contents rather than history.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settle_time: timedelta = timedelta(minutes=1),
        access: FileAccess | None = None,
        snapshot_every: int = 16,
    ):
        self.settle = settle_time
        self.access = access
        self.events = AppendLog(spark, f"{folder}/events", FILE_EVENT_SCHEMA)
        self._snapshot_every = snapshot_every
        self._snapshots = AppendLog(spark, f"{folder}/snapshots", _WRITE_KEY_SCHEMA)

    def poll(self, drop_folders: DataFrame) -> bool:
        """Poll each folder (``DROP_FOLDERS_SCHEMA``) once; return whether all could be listed."""
        now = datetime.now(timezone.utc)
        known_writes, recent_entries = self._known_writes()
        with scratch_scope(drop_folders.sparkSession):
            listing = materialize(list_directories(drop_folders, self.access))
            stable_files = materialize(
                describe_files(listing, self.access)
                .filter(F.col("modified_at") <= F.lit(now - self.settle))
                .withColumnsRenamed(
                    {"entry_name": "file_name", "modified_at": "event_at"}
                )
                .withColumn(
                    "drop_id", F.xxhash64(*_FILE_KEY_COLUMNS, "event_at", "size_bytes")
                )
                .withColumn("event_kind", F.lit(CLOSE_WRITE_EVENT))
            )
            if len(recent_entries) >= self._snapshot_every:
                retained_writes = _get_retained_writes(
                    known_writes, drop_folders, listing, stable_files
                )
                self._snapshots.append(retained_writes, recent_entries[-1])
            new_events = stable_files.join(
                known_writes, _WRITE_KEY_COLUMNS, "left_anti"
            )
            if not new_events.isEmpty():
                self.events.append(new_events, f"{now:%Y%m%d-%H%M%S.%f}")
            failure_count, sample_error = listing.agg(
                F.count("listing_error"), F.min("listing_error")
            ).first()
        if failure_count:
            logger.warning(
                "%d drop folders could not be listed, for example: %s",
                failure_count,
                sample_error,
            )
        return not failure_count

    def _known_writes(self) -> tuple[DataFrame, list[str]]:
        """Return the writes already emitted and the ``events`` entries since the last snapshot."""
        latest_snapshot = max(self._snapshots.entries(), default="")
        recent_entries = [
            entry for entry in self.events.entries() if entry > latest_snapshot
        ]
        known_writes = create_local_dataframe(self.events.spark, [], _WRITE_KEY_SCHEMA)
        if latest_snapshot:
            known_writes = self._snapshots.read(latest_snapshot)
        if recent_entries:
            known_writes = known_writes.unionByName(
                self.events.read(*recent_entries).select(_WRITE_KEY_COLUMNS)
            )
        return known_writes, recent_entries


def _get_retained_writes(
    known_writes: DataFrame,
    drop_folders: DataFrame,
    listing: DataFrame,
    stable_files: DataFrame,
) -> DataFrame:
    """Return known writes that still exist, or whose host was not fully listed in this poll."""
    failed_hosts = listing.filter(F.col("listing_error").isNotNull()).select(
        "host_name"
    )
    listed_hosts = drop_folders.select("host_name").subtract(failed_hosts)
    unchecked_writes = known_writes.join(listed_hosts, "host_name", "left_anti")
    return (
        known_writes.join(stable_files, _WRITE_KEY_COLUMNS, "left_semi")
        .unionByName(unchecked_writes)
        .distinct()
    )
