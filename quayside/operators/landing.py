"""Plan file copies into the landing zone and report the resulting changes."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions import names
from quayside.functions.precedence import precedence, sortable
from quayside.operators.keyed import top_row_per_key
from quayside.sources.versions import OBJECT_KEYS


def plan_copies(listing_df: DataFrame, started_at: datetime) -> DataFrame:
    """Select the CSV and Parquet files in a listing and assign each a target landing object.

    If several sources target the same object, the result is the same as ingesting them in
    ascending ``source_id`` order.
    """
    file_name = F.col("file_name")
    sort_key = F.concat(sortable(F.col("source_id")), F.lit("/"), file_name)
    return (
        listing_df.withColumnRenamed("entry_name", "file_name")
        .filter(names.has_extension(file_name))
        .withColumn(
            "object_name", names.landing_object_name(F.col("landing_prefix"), file_name)
        )
        .withColumn("precedence", precedence(F.lit(started_at), sort_key))
    )


def filter_changed_copies(copies_df: DataFrame, inventory_df: DataFrame) -> DataFrame:
    """Return the planned copies whose target is missing or appears stale, with the ``reason``.

    ``inventory_df`` has the ``size_bytes`` and ``modified_at`` of each object. Only metadata is
    compared, so unchanged files are never fetched.
    """
    readable_df = copies_df.filter(F.col("size_bytes").isNotNull())
    existing_df = inventory_df.select(
        *OBJECT_KEYS, F.struct("size_bytes", "modified_at").alias("held")
    )
    reason = (
        F.when(F.col("held").isNull(), "new")
        .when(F.col("size_bytes") != F.col("held.size_bytes"), "size")
        .when(F.col("modified_at").isNull(), "time")
        .when(F.col("modified_at") > F.col("held.modified_at"), "time")
    )
    return (
        top_row_per_key(readable_df, OBJECT_KEYS, "precedence")
        .join(existing_df, OBJECT_KEYS, "left")
        .select(*copies_df.columns, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def diff_landing_inventories(
    before_df: DataFrame, after_df: DataFrame, audit_df: DataFrame
) -> DataFrame:
    """Classify each object's ``outcome`` from a run's audit and its before and after inventories."""
    previous_df = before_df.select(
        *OBJECT_KEYS, F.struct("size_bytes", "md5").alias("earlier")
    )
    written_df = audit_df.filter("is_final").select(*OBJECT_KEYS, "is_final")
    outcome = (
        F.when(F.col("is_final").isNull(), "kept")
        .when(F.col("earlier").isNull(), "added")
        .when(F.col("earlier") == F.struct("size_bytes", "md5"), "rewritten")
        .otherwise("replaced")
    )
    return (
        after_df.join(previous_df, OBJECT_KEYS, "left")
        .join(written_df, OBJECT_KEYS, "left")
        .select(*OBJECT_KEYS, "size_bytes", "md5", outcome.alias("outcome"))
    )
