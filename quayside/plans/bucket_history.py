"""Inventory, point-in-time restore, storage usage and redundancy from bucket version history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.precedence import precedence, sortable
from quayside.functions.times import utc_date
from quayside.operators.ordered import with_preceding_max
from quayside.sources.buckets import BucketStore
from quayside.sources.versions import OBJECT_KEYS, VERSION_KEYS, get_live_versions
from quayside.workspace import materialize


def live_inventory(versions: DataFrame) -> DataFrame:
    """Return the ``size_bytes``, ``md5`` and ``modified_at`` of each live object."""
    metadata = versions.select(
        *VERSION_KEYS,
        "deleted_at",
        _content_size().alias("size_bytes"),
        F.md5("file_bytes").alias("md5"),
        F.col("created_at").alias("modified_at"),
    )
    return get_live_versions(metadata).drop("deleted_at")


def restore_as_of(
    versions: DataFrame, timestamp: datetime, target_store: BucketStore
) -> DataFrame:
    """Restore a snapshot of all objects as of ``timestamp`` to a separate store.

    Returns the write results, with ``since_then`` indicating whether each object is now the
    ``same``, ``changed`` or ``deleted``.
    """
    as_of = F.lit(timestamp)
    was_created = F.col("created_at") <= as_of
    state = F.struct("generation", "deleted_at", "digest")
    change_status = (
        F.when(F.col("now.deleted_at").isNotNull(), "deleted")
        .when(F.col("now.digest") == F.col("past.digest"), "same")
        .otherwise("changed")
    )
    snapshot = materialize(
        versions.withColumn("digest", _content_hash())
        .groupBy(OBJECT_KEYS)
        .agg(F.max(F.when(was_created, state)).alias("past"), F.max(state).alias("now"))
        .filter(
            F.col("past").isNotNull()
            & F.coalesce(F.col("past.deleted_at") > as_of, F.lit(True))
        )
        .select(*OBJECT_KEYS, "past.generation", change_status.alias("since_then"))
    )
    manifest = versions.select(*VERSION_KEYS, "file_bytes").join(snapshot, VERSION_KEYS)
    write_precedence = precedence(as_of, sortable(F.col("generation")))
    return target_store.put(manifest.withColumn("precedence", write_precedence))


def folder_rollup(versions: DataFrame) -> DataFrame:
    """Aggregate storage usage of live objects and old versions per folder, including subfolders."""
    size = _content_size()
    live_size = F.max_by(F.when(F.col("deleted_at").isNull(), size), "generation")
    live_objects = live_size.isNotNull().cast("long")
    live_bytes = F.zeroifnull(live_size)
    object_usage = versions.groupBy(OBJECT_KEYS).agg(
        live_objects.alias("live_objects"),
        live_bytes.alias("live_bytes"),
        (F.count("*") - live_objects).alias("old_versions"),
        (F.sum(size) - live_bytes).alias("old_bytes"),
    )

    def get_folder_prefix(_: Column, depth: Column) -> Column:
        prefix = F.call_function(
            "substring_index", F.col("object_name"), F.lit("/"), depth
        )
        return F.when(depth == 0, "").otherwise(F.concat(prefix, F.lit("/")))

    ancestor_folders = F.transform(F.split("object_name", "/"), get_folder_prefix)
    return (
        object_usage.withColumn("folder", F.explode(ancestor_folders))
        .groupBy("bucket_name", "folder")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in object_usage.columns[len(OBJECT_KEYS) :]
            )
        )
    )


def redundant_copies(versions: DataFrame) -> DataFrame:
    """Count versions and bytes that duplicate an object's previous content, per bucket and day."""
    metadata = versions.select(
        *VERSION_KEYS,
        utc_date(F.col("created_at")).alias("created_on"),
        _content_size().alias("size_bytes"),
        F.struct("generation", "deleted_at", _content_hash().alias("digest")).alias(
            "current"
        ),
    )
    is_redundant = F.col("previous.deleted_at").isNull() & (
        F.col("previous.digest") == F.col("current.digest")
    )
    return (
        with_preceding_max(metadata, OBJECT_KEYS, ["generation"], "current", "previous")
        .groupBy("bucket_name", "created_on")
        .agg(
            F.count("*").alias("versions"),
            F.sum("size_bytes").alias("total_bytes"),
            F.count_if(is_redundant).alias("redundant_versions"),
            F.sum(F.when(is_redundant, F.col("size_bytes")).otherwise(0)).alias(
                "redundant_bytes"
            ),
        )
    )


def _content_size() -> Column:
    return F.octet_length("file_bytes").cast("long")


def _content_hash() -> Column:
    """Return a SHA-256 digest for comparing versions without shuffling their contents."""
    return F.unhex(F.sha2("file_bytes", 256))
