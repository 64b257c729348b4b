"""Test that hot keys (a third of the rows or more) are split across tasks with correct results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside.operators.chains import find_roots
from quayside.operators.keyed import join_lookup
from quayside.operators.ordered import (
    MIN_BLOCK_ROWS_SETTING,
    OrderedBlocks,
    as_of_join,
    with_preceding_max,
)
from quayside.plans.feed_reports import find_frequent_objects
from quayside.sources.tables import create_local_dataframe
from tests.support.compare import assert_rows, get_physical_plan, collect_rows
from tests.support.odd_tables import envelope


def create_skewed_df(spark, num_rows):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 997)
    return spark.range(num_rows, numPartitions=16).select(key.alias("key"), "id")


@pytest.fixture(params=["5", "1000000"], ids=["many blocks", "one block"])
def any_block_size(request, settings):
    settings({MIN_BLOCK_ROWS_SETTING: request.param})


def test_splits_hot_key_into_blocks(spark):
    block_sizes_df = (
        OrderedBlocks(create_skewed_df(spark, 600_000), ["key"], ["id"])
        .rows.groupBy("key", "block")
        .count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] < 200_000 / 3


@pytest.mark.usefixtures("any_block_size")
def test_preceding_max_matches_window_function(spark):
    # Sparse values leave most blocks all null, so the max must propagate across many blocks.
    df = create_skewed_df(spark, 9000).withColumn(
        "value", F.when(F.hash("id") % 200 == 0, F.hash("id"))
    )
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = collect_rows(df.withColumn("peak", F.max("value").over(window)))
    assert_rows(with_preceding_max(df, ["key"], ["id"], "value", "peak"), expected)


@pytest.mark.usefixtures("any_block_size")
def test_as_of_join_handles_duplicate_timestamps(spark):
    rng = random.Random(2)
    keys = ["hot"] * 3 + ["a", "b", None]
    left_rows = [(rng.choice(keys), rng.randrange(-5, 6)) for _ in range(900)]
    right_rows = [
        (rng.choice(keys), rng.randrange(-4, 5), value) for value in range(25)
    ]
    actual_df = as_of_join(
        create_local_dataframe(spark, left_rows, "key string, at bigint"),
        create_local_dataframe(spark, right_rows, "key string, at bigint, value int"),
        ["key"],
        "at",
        "value",
    )
    expected = [
        (
            key,
            ts,
            max(
                (v for k, right_ts, v in right_rows if k == key and right_ts <= ts),
                default=None,
            ),
        )
        for key, ts in left_rows
    ]
    assert_rows(actual_df, expected)


@pytest.mark.usefixtures("any_block_size")
def test_finds_roots_of_long_interleaved_and_branching_chains(spark):
    rng = random.Random(4)
    parents = {("line", node): node - 1 if node else None for node in range(3000)}
    parents |= {("woven", node): node - 3 for node in range(1500)}
    parents |= {("star", node): min(node - 1, 1) for node in range(300)}
    parents |= {
        ("tree", node): rng.randrange(node) for node in rng.sample(range(1, 500), 400)
    }
    expected = {}
    for (key, node), parent in sorted(parents.items()):
        root, depth, is_broken = expected.get(
            (key, parent), (node, -1, parent is not None)
        )
        expected[key, node] = root, depth + 1, is_broken
    nodes_df = create_local_dataframe(
        spark,
        ((*node_id, parent) for node_id, parent in parents.items()),
        "key string, node long, link long",
    )
    assert_rows(
        find_roots(nodes_df, ["key"]),
        [(*node_id, *result) for node_id, result in expected.items()],
    )


def test_lookup_between_aggregations_uses_aqe_skew_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = create_skewed_df(spark, 200_000)
    max_ids_df = df.groupBy("key").agg(F.max("id").alias("peak"))
    gaps_df = (
        join_lookup(df, max_ids_df, ["key"])
        .groupBy("key")
        .agg(F.sum(F.col("peak") - F.col("id")))
    )
    gaps_df.collect()
    assert "skew=true" in get_physical_plan(gaps_df)


def test_finds_frequent_objects_when_cardinality_exceeds_sketch_capacity(spark):
    total, row_id = 200_000, F.col("id")
    object_name = (
        F.when(row_id % 4 == 0, "hot")
        .when(row_id % 320 == 1, "warm")
        .when(row_id % 640 == 2, "cool")
        .otherwise(row_id.cast("string"))
    )
    body_template = envelope(
        {"bucketId": "b", "objectId": "%s", "eventType": "OBJECT_FINALIZE"}
    )
    feed_df = spark.range(total).select(
        row_id.alias("delivery_id"),
        F.timestamp_seconds(row_id).alias("received_at"),
        F.format_string(body_template, object_name).alias("body"),
    )
    actual = {
        row.object_name: row.approx_deliveries
        for row in find_frequent_objects(feed_df).collect()
    }
    assert actual == pytest.approx(
        {"hot": total / 4, "warm": total / 320}, abs=total / 1000
    )
