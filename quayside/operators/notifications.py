"""Parse and build the JSON envelopes of bucket change notifications.

A feed has one row per delivery: ``delivery_id``, ``received_at`` and ``body``. All transformations
here are row-wise and support both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import with_column_evaluated_once
from quayside.functions.json_text import read_base64_text, parse_json_object, to_base64
from quayside.functions.precedence import precedence, sortable
from quayside.functions.values import read_digits, read_instant

FEED_SCHEMA = "delivery_id bigint, received_at timestamp, body string"

# Notification event types: object written, superseded, deleted, or its metadata updated.
FINALIZE = "OBJECT_FINALIZE"
ARCHIVE = "OBJECT_ARCHIVE"
DELETE = "OBJECT_DELETE"
METADATA_UPDATE = "OBJECT_METADATA_UPDATE"

# The last two attributes are specific to this library: the stored version a message refers to,
# and a tiebreaker for writes with the same timestamp.
_ATTRIBUTES = (
    "bucketId",
    "objectId",
    "eventType",
    "eventTime",
    "objectGeneration",
    "overwroteGeneration",
    "landedVersion",
    "landedOrder",
)

# Maps each payload field (always a JSON string) to its column name and parser (None for strings).
_PAYLOAD_FIELDS = {
    "kind": ("kind", None),
    "id": ("object_id", None),
    "selfLink": ("self_link", None),
    "name": ("object_name", None),
    "bucket": ("bucket_name", None),
    "generation": ("generation", read_digits),
    "metageneration": ("metageneration", read_digits),
    "contentType": ("content_type", None),
    "timeCreated": ("time_created", read_instant),
    "updated": ("updated_at", read_instant),
    "storageClass": ("storage_class", None),
    "timeStorageClassUpdated": ("time_storage_class_updated", read_instant),
    "size": ("size_bytes", read_digits),
    "md5Hash": ("md5_hash", None),
    "mediaLink": ("media_link", None),
    "crc32c": ("crc32c", None),
    "etag": ("etag", None),
}

_UTC_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


def parse_envelopes(feed: DataFrame, with_data: bool = False) -> DataFrame:
    """Parse envelopes into typed columns; ``is_valid`` requires a bucket, object and event type.

    Missing or malformed fields are null, and a body that is not complete JSON yields all nulls, so
    bad messages cannot block a stream. The large payload is skipped unless ``with_data`` is set.
    """
    attributes = ", ".join(f"{name}: string" for name in _ATTRIBUTES)
    fields = f"attributes: struct<{attributes}>, messageId: string, publishTime: string"
    fields += ", data: string" if with_data else ""
    envelope = parse_json_object(
        F.col("body"), f"struct<message: struct<{fields}>, subscription: string>"
    )

    def get_attribute(name: str) -> Column:
        return F.col(f"envelope.message.attributes.{name}")

    bucket, name, event_type = map(get_attribute, ("bucketId", "objectId", "eventType"))
    tiebreaker = F.coalesce(
        get_attribute("landedOrder"), sortable(F.col("delivery_id"))
    )
    return with_column_evaluated_once(feed, "envelope", envelope).select(
        *feed.columns,
        (bucket.isNotNull() & name.isNotNull() & event_type.isNotNull()).alias(
            "is_valid"
        ),
        bucket.alias("bucket_name"),
        name.alias("object_name"),
        event_type.alias("event_type"),
        read_digits(get_attribute("objectGeneration")).alias("generation"),
        read_digits(get_attribute("overwroteGeneration")).alias("overwrote_generation"),
        read_instant(get_attribute("eventTime")).alias("event_time"),
        F.col("envelope.message.messageId").alias("message_id"),
        read_instant(F.col("envelope.message.publishTime")).alias("publish_time"),
        "envelope.subscription",
        get_attribute("landedVersion").alias("version_id"),
        precedence(F.col("received_at"), tiebreaker).alias("precedence"),
        *(["envelope.message.data"] if with_data else []),
    )


def is_finalize_event() -> Column:
    """Return whether a parsed envelope is a valid finalize event (object created or overwritten)."""
    return F.col("is_valid") & (F.col("event_type") == FINALIZE)


def parse_finalize_events(feed: DataFrame, with_data: bool = False) -> DataFrame:
    """Parse the feed and return its finalize events, without deduplicating redeliveries."""
    return parse_envelopes(feed, with_data).filter(is_finalize_event())


def with_metadata(envelopes: DataFrame, *columns: str) -> DataFrame:
    """Parse the payload into a typed ``metadata`` struct, which is null if decoding fails.

    ``columns`` selects the struct's fields; all are included by default.
    """
    selected_fields = {
        field: (name, parser)
        for field, (name, parser) in _PAYLOAD_FIELDS.items()
        if name in columns or not columns
    }
    struct_type = (
        "struct<" + ", ".join(f"{field}: string" for field in selected_fields) + ">"
    )
    payload = F.col("payload")
    typed_cols = [
        (parser(payload[field]) if parser else payload[field]).alias(name)
        for field, (name, parser) in selected_fields.items()
    ]
    decoded = parse_json_object(read_base64_text(F.col("data")), struct_type)
    return (
        with_column_evaluated_once(envelopes, "payload", decoded)
        .withColumn("metadata", F.when(payload.isNotNull(), F.struct(*typed_cols)))
        .drop("payload", "data")
    )


def build_finalize_notifications(objects: DataFrame) -> DataFrame:
    """Build feed rows with finalize events, for stores that do not emit their own notifications.

    ``objects`` must have ``bucket_name``, ``object_name`` and ``precedence``. The optional columns
    ``generation``, ``version_id``, ``size_bytes`` and ``md5`` are included when present.
    """

    def string_or_null(name: str) -> Column:
        return (F.col(name) if name in objects.columns else F.lit(None)).cast("string")

    written_at = F.col("precedence.at")
    delivery_id = F.xxhash64("bucket_name", "object_name", "precedence")
    attributes = F.struct(
        F.col("bucket_name").alias("bucketId"),
        F.col("object_name").alias("objectId"),
        F.lit(FINALIZE).alias("eventType"),
        written_at.alias("eventTime"),
        string_or_null("generation").alias("objectGeneration"),
        string_or_null("version_id").alias("landedVersion"),
        F.col("precedence.tie").alias("landedOrder"),
    )
    payload = F.struct(
        F.col("bucket_name").alias("bucket"),
        F.col("object_name").alias("name"),
        string_or_null("generation").alias("generation"),
        written_at.alias("timeCreated"),
        string_or_null("size_bytes").alias("size"),
        to_base64(F.unhex(string_or_null("md5"))).alias("md5Hash"),
    )
    message = F.struct(
        attributes.alias("attributes"),
        to_base64(F.to_json(payload, _UTC_TIMESTAMP_OPTIONS).cast("binary")).alias(
            "data"
        ),
        F.hex(delivery_id).alias("messageId"),
        written_at.alias("publishTime"),
    )
    return objects.select(
        delivery_id.alias("delivery_id"),
        written_at.alias("received_at"),
        F.to_json(F.struct(message.alias("message")), _UTC_TIMESTAMP_OPTIONS).alias(
            "body"
        ),
    )
