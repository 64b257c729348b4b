"""End-to-end delivery pipeline, with each stage triggered only by notifications.

::

    remote directories --ingest--+               +--> replace the table named after the object
                                 +--> buckets --> router
    drop folders -------watch----+       ^       +--> encoder --+
                                         +----------------------+

All state is stored under one folder and every step is idempotent. After an interruption at any
point, a new pipeline on the same folder resumes and produces the same tables.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.lab import CATEGORY_COLUMNS
from quayside.operators.csv_pieces import CsvFormat
from quayside.operators.notifications import FEED_SCHEMA, build_finalize_notifications
from quayside.operators.routing import (
    DEFAULT_RULES,
    ENCODED_OBJECT,
    RESULT_OBJECT,
    Rules,
    validate_no_encoder_loop,
)
from quayside.plans.ingest import COPIED, DAILY_RUN, RETRY_DELAY, Ingest, Run
from quayside.sources import folders
from quayside.sources.buckets import BucketStore
from quayside.sources.files import FileAccess
from quayside.sources.logs import AppendLog
from quayside.sources.pieces import SPLIT_BYTES
from quayside.sources.warehouse import Warehouse
from quayside.streaming.encoder import EncoderService
from quayside.streaming.job import StreamJob
from quayside.streaming.router import Router
from quayside.streaming.watcher import DropFolderWatcher


class DeliveryChain:
    """Connects ingestion, drop-folder uploads, the router and the encoder over shared buckets.

    ``remote`` provides access to the remote directories and drop folders. ``piece_bytes`` is the
    file split size per task; it does not affect results.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        rules: Rules = DEFAULT_RULES,
        encoded_object: str = ENCODED_OBJECT,
        category_columns: Sequence[str] | None = CATEGORY_COLUMNS,
        csv_format: CsvFormat = CsvFormat(),
        piece_bytes: int = SPLIT_BYTES,
        remote: FileAccess | None = None,
    ):
        validate_no_encoder_loop(rules, encoded_object)
        self.folder = folder = folders.qualify_path(spark, folder)
        self.store = BucketStore(spark, f"{folder}/buckets", piece_bytes)
        self.warehouse = Warehouse(spark, f"{folder}/warehouse")
        self.feed = AppendLog(spark, f"{folder}/feed", FEED_SCHEMA)
        self.ingest = Ingest(
            spark, self.store, f"{folder}/ingest", remote, keep_versions=True
        )
        self.router = Router(
            self.feed.stream(),
            self.store,
            self.warehouse,
            f"{folder}/router",
            rules,
            csv_format,
        )
        self.encoder = EncoderService(
            self.router.launches.stream(),
            self.store,
            f"{folder}/encoder",
            lambda outputs, batch_id: self.publish(outputs, f"encoder-{batch_id}"),
            encoded_object,
            category_columns,
        )

    def publish(self, objects: DataFrame, entry_name: str) -> None:
        """Publish finalize notifications for ``objects``. Idempotent per ``entry_name``."""
        self.feed.append(build_finalize_notifications(objects), entry_name)

    def land_sources(
        self, sources: DataFrame, run: Run | None = None, changed_only: bool = False
    ) -> DataFrame:
        """Ingest remote directories, notify the router of copied files and return audit rows."""
        run = run or Run()
        return self._announce_run(
            self.ingest.copy_sources(sources, run, changed_only), run
        )

    def land_daily(
        self,
        sources: DataFrame,
        run: Run | None = None,
        retry_delay: timedelta = RETRY_DELAY,
    ) -> DataFrame:
        """Like ``land_sources``, but retry failures once."""
        run = run or Run(DAILY_RUN)
        return self._announce_run(self.ingest.run_daily(sources, run, retry_delay), run)

    def land_listing(self, listing: DataFrame, run: Run | None = None) -> DataFrame:
        """Like ``land_sources``, but use an existing directory listing."""
        run = run or Run()
        return self._announce_run(self.ingest.copy_listing(listing, run), run)

    def land_export(
        self,
        path: str,
        bucket: str,
        object_name: str = RESULT_OBJECT,
        run: Run | None = None,
    ) -> DataFrame:
        """Ingest one Parquet export (a file or a folder of part files) and notify the router."""
        run = run or Run()
        return self._announce_run(
            self.ingest.copy_export(path, bucket, object_name, run), run
        )

    def watcher(
        self,
        events: DataFrame,
        name: str = "watcher",
        release: Callable[[DataFrame], None] | None = None,
    ) -> DropFolderWatcher:
        """Create a job that uploads drop-folder files and publishes a notification for each.

        ``name`` must be unique per stream.
        """
        return DropFolderWatcher(
            events,
            self.store,
            f"{self.folder}/{name}",
            remote=self.ingest.remote,
            on_uploaded=lambda uploads, batch_id: self.publish(
                uploads, f"{name}-{batch_id}"
            ),
            release=release,
        )

    def relay(self, notifications: DataFrame, name: str = "relay") -> StreamJob:
        """Create a job that forwards notifications from other writers to the same buckets."""
        return _FeedAppendJob(notifications, f"{self.folder}/{name}", self.feed, name)

    def drain(self, *upstream_jobs: StreamJob) -> None:
        """Run the given watchers and relays, then route and encode until the backlog is empty."""
        for job in (*upstream_jobs, self.router):
            job.catch_up()
        while True:
            self.encoder.catch_up()
            if not self.router.catch_up():
                return

    @contextmanager
    def running(
        self, *upstream_jobs: StreamJob, interval: str = "10 seconds"
    ) -> Iterator[list[StreamingQuery]]:
        """Run the router, the encoder and the given watchers and relays within a ``with`` block.

        On normal exit, all available input is processed before the queries stop.
        """
        with ExitStack() as cleanup:
            queries = []
            for job in (*upstream_jobs, self.router, self.encoder):
                queries.append(job.start(interval))
                cleanup.callback(queries[-1].stop)
            yield queries
            *upstream_queries, router_query, encoder_query = queries
            # Encoder output can only trigger a load, so one final router pass is enough.
            for query in (*upstream_queries, router_query, encoder_query, router_query):
                query.processAllAvailable()

    def _announce_run(self, audit: DataFrame, run: Run) -> DataFrame:
        self.publish(audit.filter(F.col("status") == COPIED), run.key)
        return audit


class _FeedAppendJob(StreamJob):
    def __init__(
        self, notifications: DataFrame, folder: str, feed: AppendLog, name: str
    ):
        super().__init__(notifications, folder)
        self._feed = feed
        self._name = name

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self._feed.append(batch, f"{self._name}-{batch_id}")
