"""Streaming and batch queries over the notification feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.notifications import FEED_SCHEMA
from quayside.plans import feed_reports
from quayside.sources.logs import AppendLog
from quayside.sources.tables import read_table, stream_table
from quayside.sources.versions import OBJECT_KEYS
from quayside.streaming import feed, timing
from quayside.workspace import make_unique_path


def parse_notifications(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the feed into typed columns and flag messages that the router cannot process."""
    parser = feed.MessageParser(
        _stream(spark, sf_dir), make_unique_path(spark, "messages")
    )
    parser.catch_up()
    return parser.deliveries()


def publish_csv_uris(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the URI of each finalized CSV object and return the decoded messages."""
    publisher = feed.csv_uri_publisher(
        _stream(spark, sf_dir), make_unique_path(spark, "csv-uris")
    )
    publisher.catch_up()
    return publisher.log.read().select(
        "delivery_id",
        F.col("message").cast("string").alias("uri"),
        F.octet_length("message").cast("long").alias("size_bytes"),
    )


def stream_first_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping the first delivery of each message."""
    job = feed.first_deliveries(
        _stream(spark, sf_dir), make_unique_path(spark, "first-deliveries")
    )
    job.catch_up()
    deduped_df = job.table.read()
    return deduped_df.select(
        "delivery_id", "received_at", "message_id", *OBJECT_KEYS, "event_type"
    )


def stream_object_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive the current state of every object using only its notifications."""
    job = feed.object_inventory(
        _stream(spark, sf_dir), make_unique_path(spark, "inventory")
    )
    job.catch_up()
    return job.table.read()


def stream_hourly_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate object arrival counts and bytes by hour, bucket and route."""
    job = feed.hourly_arrivals(
        _stream(spark, sf_dir), make_unique_path(spark, "hourly-arrivals")
    )
    job.catch_up()
    return job.table.read()


def stream_arrival_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each bucket's arrivals into bursts and return their start and end times."""
    job = timing.ArrivalBurstJob(
        _stream(spark, sf_dir), make_unique_path(spark, "bursts")
    )
    job.catch_up()
    return job.bursts.read()


def stream_encode_turnaround(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each landed result file to the next encoded output within an hour, if any."""
    job = timing.EncodingTurnaroundJob(
        _stream(spark, sf_dir), make_unique_path(spark, "turnaround")
    )
    job.catch_up()
    return job.turnarounds.read()


def parse_object_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the object size, generation, timestamps and checksums from each notification."""
    return feed_reports.extract_object_metadata(_read_notifications(spark, sf_dir))


def route_objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the route, URI and target table of each finalized object without loading it."""
    return feed_reports.dry_run_routes(_read_notifications(spark, sf_dir))


def ignored_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize landed files that match no routing rule."""
    return feed_reports.summarize_unrouted_arrivals(_read_notifications(spark, sf_dir))


def overwrite_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace each version to its root generation and flag chains broken by lost messages."""
    return feed_reports.trace_overwrite_chains(_read_notifications(spark, sf_dir))


def approx_delivery_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily percentiles of notification delivery lag."""
    return feed_reports.estimate_delivery_lag(_read_notifications(spark, sf_dir))


def approx_frequent_overwrites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find frequently overwritten objects that account for much of the router's workload."""
    return feed_reports.find_frequent_objects(_read_notifications(spark, sf_dir))


def stale_load_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the version read by each CSV load with the version in its notification."""
    versions = read_table(spark, sf_dir, "bucket_objects")
    return feed_reports.detect_stale_loads(_read_notifications(spark, sf_dir), versions)


def missed_notifications(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stored versions with no notification and replay those that are live and routable."""
    versions = read_table(spark, sf_dir, "bucket_objects")
    replay_log = AppendLog(spark, make_unique_path(spark, "replays"), FEED_SCHEMA)
    return feed_reports.replay_missed_notifications(
        _read_notifications(spark, sf_dir), versions, replay_log, "missed"
    )


def verify_object_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verify the size, MD5 and CRC-32C in each notification against the stored bytes."""
    versions = read_table(spark, sf_dir, "bucket_objects")
    return feed_reports.verify_checksums(_read_notifications(spark, sf_dir), versions)


def _read_notifications(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "notifications")


def _stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stream_table(spark, sf_dir, "notifications")
