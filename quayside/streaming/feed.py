"""Tables maintained incrementally from the notification feed.

The aggregations use only min, max and sum, so results are independent of arrival order and
batching, and hot keys (objects and buckets) are partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions import names
from quayside.operators.notifications import (
    ARCHIVE,
    DELETE,
    FEED_SCHEMA,
    FINALIZE,
    METADATA_UPDATE,
    parse_finalize_events,
    parse_envelopes,
    with_metadata,
)
from quayside.operators.routing import DEFAULT_RULES, Rules, match_route
from quayside.sources.logs import AppendLog
from quayside.sources.versions import OBJECT_KEYS
from quayside.streaming.job import AppendJob, StreamJob, UpsertJob

MESSAGE_SCHEMA = (
    "delivery_id bigint, is_valid boolean, bucket_name string, object_name string,"
    " event_type string, generation bigint, event_time timestamp, message_id string,"
    " publish_time timestamp, subscription string"
)


class MessageParser(StreamJob):
    """Appends parsed valid deliveries to ``messages`` and raw invalid ones to ``quarantine``."""

    def __init__(self, feed: DataFrame, folder: str):
        super().__init__(feed, folder)
        self.messages = AppendLog(self.spark, f"{folder}/messages", MESSAGE_SCHEMA)
        self.quarantine = AppendLog(self.spark, f"{folder}/quarantine", FEED_SCHEMA)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        is_valid = F.col("is_valid")
        body_if_invalid = F.when(~is_valid, F.col("body"))
        parsed = parse_envelopes(batch).withColumn("body", body_if_invalid).persist()
        try:
            self.messages.append(parsed.filter(is_valid), batch_id)
            self.quarantine.append(parsed.filter(~is_valid), batch_id)
        finally:
            parsed.unpersist()

    def deliveries(self) -> DataFrame:
        """Return all deliveries so far, including any parseable fields of quarantined ones."""
        messages = self.messages.read()
        return messages.unionByName(
            parse_envelopes(self.quarantine.read()).select(messages.columns)
        )


def csv_uri_publisher(feed: DataFrame, folder: str) -> AppendJob:
    """Create a job that publishes each finalized CSV object's URI as a UTF-8 ``message``.

    Consume the messages from the job's ``log.stream()``.
    """
    uri = names.object_uri(*map(F.col, OBJECT_KEYS))
    csv_events = parse_finalize_events(feed).filter(
        F.col("object_name").endswith(names.CSV)
    )
    return AppendJob(
        csv_events.select("delivery_id", uri.cast("binary").alias("message")), folder
    )


def first_deliveries(feed: DataFrame, folder: str) -> UpsertJob:
    """Create a job that deduplicates deliveries by message ID, keeping the earliest.

    Each delivery without a message ID is treated as a distinct message.
    """
    message_id = F.col("message_id")
    delivery = F.struct("received_at", "delivery_id", *OBJECT_KEYS, "event_type")
    deduplicated = (
        parse_envelopes(feed)
        .filter("is_valid")
        .groupBy(
            message_id,
            F.when(message_id.isNull(), F.col("delivery_id")).alias("own_id"),
        )
        .agg(F.min(delivery).alias("first"))
        .select(message_id, "own_id", "first.*")
    )
    return UpsertJob(deduplicated, folder, ["message_id", "own_id"])


def object_inventory(feed: DataFrame, folder: str) -> UpsertJob:
    """Create a job that maintains one row per object, describing its highest known generation.

    ``is_live`` is true unless that generation was archived or deleted. Late messages about older
    generations do not affect it.
    """
    event_type = F.col("event_type")
    changes = parse_envelopes(feed, with_data=True).filter(
        F.col("is_valid")
        & F.col("generation").isNotNull()
        & event_type.isin(FINALIZE, METADATA_UPDATE, ARCHIVE, DELETE)
    )
    is_removed = event_type.isin(ARCHIVE, DELETE).alias("gone")
    inventory = (
        with_metadata(changes, "size_bytes")
        .groupBy(OBJECT_KEYS)
        .agg(
            F.max(F.struct("generation", is_removed)).alias("state"),
            F.max(F.struct("generation", "metadata.size_bytes")).alias("sized"),
            F.min("received_at").alias("first_seen_at"),
        )
        .select(
            *OBJECT_KEYS,
            "state.generation",
            (~F.col("state.gone")).alias("is_live"),
            "sized.size_bytes",
            "first_seen_at",
        )
    )
    return UpsertJob(inventory, folder, OBJECT_KEYS)


def hourly_arrivals(
    feed: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
) -> UpsertJob:
    """Create a job that totals finalize deliveries and bytes per UTC hour, bucket and route."""
    finalize_events = parse_finalize_events(feed, with_data=True).filter(
        F.col("event_time").isNotNull()
    )
    # Sum as decimal so that an extreme size cannot overflow and permanently block the stream.
    size = F.zeroifnull("metadata.size_bytes").cast("decimal(19,0)")
    counts = (
        with_metadata(finalize_events, "size_bytes")
        .groupBy(
            F.window("event_time", "1 hour")["start"].alias("hour_start"),
            "bucket_name",
            match_route(F.col("object_name"), rules).alias("route"),
        )
        .agg(
            F.count("*").alias("deliveries"),
            F.sum(size).try_cast("long").alias("total_bytes"),
        )
    )
    return UpsertJob(counts, folder, ["hour_start", "bucket_name", "route"])
