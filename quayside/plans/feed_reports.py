"""Reports that analyze a notification feed's history and reconcile it with stored versions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions import names
from quayside.functions.checksums import crc32c_base64, md5_base64
from quayside.functions.precedence import precedence, sortable
from quayside.functions.times import millis_between, utc_date
from quayside.operators.chains import find_roots
from quayside.operators.keyed import join_lookup
from quayside.operators.notifications import (
    FINALIZE,
    build_finalize_notifications,
    parse_finalize_events,
    parse_envelopes,
    with_metadata,
)
from quayside.operators.ordered import as_of_join
from quayside.operators.routing import (
    DEFAULT_CATALOG,
    DEFAULT_RULES,
    IGNORE,
    Rules,
    match_route,
    with_routes,
)
from quayside.sources.logs import AppendLog
from quayside.sources.versions import OBJECT_KEYS, VERSION_KEYS, get_live_version_keys
from quayside.workspace import materialize

LAG_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# With this many counters, a frequent-items sketch's error is at most 3.5 / 8192 of the total count.
_FREQUENCY_COUNTERS = 8192


def dry_run_routes(
    feed: DataFrame, rules: Rules = DEFAULT_RULES, catalog: str = DEFAULT_CATALOG
) -> DataFrame:
    """Return the route and target table for each finalize event without processing it."""
    table_id = F.concat(F.lit(f"{catalog}."), "dataset", F.lit("."), "table_name")
    return with_routes(parse_finalize_events(feed), rules).select(
        "delivery_id",
        names.object_uri(*map(F.col, OBJECT_KEYS)).alias("uri"),
        "route",
        "dataset",
        "table_name",
        table_id.alias("table_id"),
    )


def extract_object_metadata(feed: DataFrame) -> DataFrame:
    """Extract typed object metadata from each delivery with a parseable payload."""
    parsed = with_metadata(parse_envelopes(feed, with_data=True))
    return parsed.filter(F.col("metadata").isNotNull()).select(
        "delivery_id", "metadata.*"
    )


def summarize_unrouted_arrivals(
    feed: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize delivered files that are not routed, by top-level folder and extension.

    ``near_misses`` counts the objects that would have been routed if their names were lowercase.
    """
    object_name = F.col("object_name")
    file_name = names.base_name(object_name)
    top_folder = F.when(
        object_name.contains("/"), F.substring_index(object_name, "/", 1)
    ).otherwise("")
    extension = F.when(
        file_name.contains("."), F.substring_index(file_name, ".", -1)
    ).otherwise("")
    return (
        parse_finalize_events(feed)
        .filter(match_route(object_name, rules) == IGNORE)
        .groupBy(OBJECT_KEYS)
        .agg(
            F.count("*").alias("deliveries"), F.max("received_at").alias("received_at")
        )
        .groupBy(top_folder.alias("top_folder"), extension.alias("extension"))
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("object_count"),
            F.count_if(
                match_route(names.ascii_lower(object_name), rules) != IGNORE
            ).alias("near_misses"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def detect_stale_loads(feed: DataFrame, versions: DataFrame) -> DataFrame:
    """Compare the version each CSV load read, as of delivery time, with the one in its notification.

    ``verdict`` is ``current`` if they match, ``newer`` if the object had been overwritten, ``older``
    if the notified version is not recorded, or ``gone`` if no version was live at delivery time.
    """
    loads = (
        parse_finalize_events(feed)
        .filter(
            F.col("object_name").endswith(names.CSV) & F.col("generation").isNotNull()
        )
        .select(
            "delivery_id",
            *OBJECT_KEYS,
            F.col("generation").alias("announced_generation"),
            F.unix_micros("received_at").alias("at"),
        )
    )
    csv_versions = versions.filter(F.col("object_name").endswith(names.CSV)).select(
        *OBJECT_KEYS,
        F.unix_micros("created_at").alias("at"),
        F.struct("generation", F.unix_micros("deleted_at").alias("deleted_at")).alias(
            "newest"
        ),
    )
    is_live_at_delivery = F.coalesce(
        F.col("newest.deleted_at") > F.col("at"), F.lit(True)
    )
    read_generation = F.col("read_generation")
    announced_generation = F.col("announced_generation")
    status = (
        F.when(read_generation.isNull(), "gone")
        .when(read_generation == announced_generation, "current")
        .when(read_generation > announced_generation, "newer")
        .otherwise("older")
    )
    return (
        as_of_join(loads, csv_versions, OBJECT_KEYS, "at", "newest")
        .withColumn(
            "read_generation", F.when(is_live_at_delivery, F.col("newest.generation"))
        )
        .select(
            "delivery_id",
            *OBJECT_KEYS,
            announced_generation,
            read_generation,
            status.alias("verdict"),
        )
    )


def replay_missed_notifications(
    feed: DataFrame,
    versions: DataFrame,
    replay_log: AppendLog,
    entry_id: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return versions with no finalize notification, and replay those that are live and routed.

    Each replay is timestamped with its version's creation time, so it cannot undo a later load.
    """
    notified_keys = parse_finalize_events(feed).select(VERSION_KEYS).distinct()
    live_keys = get_live_version_keys(versions).withColumn("is_live", F.lit(True))
    is_routed = match_route(F.col("object_name"), rules) != IGNORE
    missed_versions = materialize(
        versions.select(*VERSION_KEYS, "created_at")
        .join(notified_keys, VERSION_KEYS, "left_anti")
        .join(live_keys, VERSION_KEYS, "left")
        .fillna({"is_live": False})
        .withColumn("needs_replay", F.col("is_live") & is_routed)
    )
    sort_key = precedence(F.col("created_at"), sortable(F.col("generation")))
    replay_log.append(
        build_finalize_notifications(
            missed_versions.filter("needs_replay").withColumn("precedence", sort_key)
        ),
        entry_id,
    )
    return missed_versions


def verify_checksums(feed: DataFrame, versions: DataFrame) -> DataFrame:
    """Verify the size and checksums in each finalize notification against the stored bytes.

    Each version is hashed once during the scan, so its contents never enter the join.

    A check is null if the notification omits the expected value. ``status`` is ``verified``,
    ``mismatch``, ``incomplete``, or ``not_found`` if the version is not stored.
    """
    finalize_events = parse_envelopes(feed, with_data=True).filter(
        F.col("event_type") == FINALIZE
    )
    expected_checksums = (
        with_metadata(
            finalize_events, *VERSION_KEYS, "size_bytes", "md5_hash", "crc32c"
        )
        .filter(F.col("metadata").isNotNull())
        .select("delivery_id", "metadata.*")
    )
    content = F.col("file_bytes")
    actual_checksums = versions.select(
        *VERSION_KEYS,
        F.octet_length(content).alias("stored_size"),
        md5_base64(content).alias("stored_md5"),
        crc32c_base64(content).alias("stored_crc"),
    )
    all_ok = F.col("size_ok") & F.col("md5_ok") & F.col("crc_ok")
    status = (
        F.when(F.col("stored_size").isNull(), "not_found")
        .when(~all_ok, "mismatch")
        .when(all_ok, "verified")
        .otherwise("incomplete")
    )
    checks = {
        "size_ok": F.col("size_bytes") == F.col("stored_size"),
        "md5_ok": F.col("md5_hash") == F.col("stored_md5"),
        "crc_ok": F.col("crc32c") == F.col("stored_crc"),
    }
    check_results = join_lookup(
        expected_checksums, actual_checksums, VERSION_KEYS
    ).withColumns(checks)
    return check_results.select("delivery_id", *checks, status.alias("status"))


def trace_overwrite_chains(feed: DataFrame) -> DataFrame:
    """Trace the overwrite lineage of each version in the feed back to its object's first upload.

    ``depth`` counts the overwrites since ``root_generation``. ``is_broken`` is true if the root
    itself overwrote a version whose notification was never received.
    """
    generation = F.col("generation")
    parent_generation = F.col("overwrote_generation")
    versions = (
        parse_finalize_events(feed)
        .filter(generation.isNotNull())
        .groupBy(*OBJECT_KEYS, generation.alias("node"))
        .agg(
            F.max(F.when(parent_generation < generation, parent_generation)).alias(
                "link"
            )
        )
    )
    column_renames = {"node": "generation", "root": "root_generation"}
    return find_roots(versions, OBJECT_KEYS).withColumnsRenamed(column_renames)


def estimate_delivery_lag(feed: DataFrame) -> DataFrame:
    """Estimate daily percentiles of event-to-delivery lag using mergeable sketches."""
    lag = millis_between(F.col("event_time"), F.col("received_at"))
    quantiles = F.percentile_approx(
        lag, list(LAG_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        parse_envelopes(feed)
        .filter(F.col("is_valid") & F.col("event_time").isNotNull())
        .groupBy(utc_date(F.col("event_time")).alias("event_day"), "event_type")
        .agg(
            F.count("*").alias("deliveries"),
            *(quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
            F.max(lag).alias("max_ms"),
        )
    )


def find_frequent_objects(feed: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Find objects whose estimated share of all finalize events is at least ``min_share``.

    Each task builds a fixed-size sketch in a single pass, which avoids shuffling per-object counts.
    """
    object_key = F.to_json(F.array(*OBJECT_KEYS))
    top_k = F.lit(math.ceil(2 / min_share))
    max_items_tracked = F.lit(max(_FREQUENCY_COUNTERS, math.ceil(20 / min_share)))
    total = F.col("total_deliveries")
    key_parts = F.from_json("item", "array<string>")
    return (
        parse_finalize_events(feed)
        .agg(
            F.call_function("approx_top_k", object_key, top_k, max_items_tracked).alias(
                "top"
            ),
            F.count("*").alias("total_deliveries"),
        )
        .select(F.inline("top"), total)
        .filter(F.col("count") >= total * min_share)
        .select(
            *(key_parts[index].alias(name) for index, name in enumerate(OBJECT_KEYS)),
            F.col("count").alias("approx_deliveries"),
            total,
        )
    )
