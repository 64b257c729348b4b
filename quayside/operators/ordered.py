"""Skew-resistant window operations and as-of joins that avoid sorting a whole key in one task.

A window partitioned by key sends all rows of a hot key to one task. Here rows are range-partitioned
by (key, order) into blocks of similar size. Windows run per block, and a lookup table with one row
per boundary carries a key's state between blocks. Results do not depend on the boundaries chosen.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import evaluate_once, nested_literal
from quayside.operators.keyed import join_lookup
from quayside.session import task_count
from quayside.workspace import materialize

MIN_BLOCK_ROWS_SETTING = "spark.quayside.minBlockRows"
_MIN_BLOCK_ROWS = 8192
_BLOCKS_PER_TASK = 8
_MAX_BOUNDARIES = 65_536


class OrderedBlocks:
    """Rows range-partitioned into blocks. ``order_by`` names integer columns, unique within a key.

    ``self.rows`` adds ``block``, and ``ends_block`` to flag rows of the key at its upper boundary.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        df = materialize(df)
        sort_key = F.array(
            F.xxhash64(*keys), *(F.col(name).cast("long") for name in order_by)
        )
        bounds = _sample_boundaries(df, sort_key)
        bounds_array = nested_literal(bounds, "array<array<bigint>>")
        block = evaluate_once(
            sort_key, lambda x: search_sorted(bounds_array, len(bounds), x)
        )
        self.is_cut = bool(bounds)
        self.window = Window.partitionBy(*keys, "block").orderBy(*order_by)
        self.rows = df.withColumn("block", block if bounds else F.lit(0)).withColumn(
            "ends_block", F.get(bounds_array, F.col("block"))[0] == sort_key[0]
        )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the maximum non-null ``value_col`` over the key's preceding rows.

    If ``value_col`` is a struct starting with the order columns, this is the latest preceding value.
    """
    blocks = OrderedBlocks(df, keys, order_by)
    local_max = F.max(value_col).over(
        blocks.window.rowsBetween(Window.unboundedPreceding, -1)
    )
    if not blocks.is_cut:
        return blocks.rows.select(*df.columns, local_max.alias(output_col))
    running_max = F.max("peak").over(Window.partitionBy(*keys).orderBy("block"))
    carryover = (
        blocks.rows.filter("ends_block")
        .groupBy(*keys, "block")
        .agg(F.max(value_col).alias("peak"))
        .withColumn("carried", running_max)
        .select(*keys, (F.col("block") + 1).alias("block"), "carried")
    )
    return join_lookup(blocks.rows, materialize(carryover), [*keys, "block"]).select(
        *df.columns, F.greatest(local_max, "carried").alias(output_col)
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add to each left row its key's maximum ``value_col`` in ``right`` at or before its time.

    Both sides must have the join keys and an integer ``time_col``. They are unioned and scanned
    once, so the cost does not grow with the product of their row counts.
    """
    right_max = right.groupBy(*keys, time_col).agg(
        F.max(value_col).alias(value_col), F.lit(0).alias("is_probe")
    )
    # The IDs only break ties between left rows; they are stable once the rows are materialized.
    probes = left.withColumns(
        {"is_probe": F.lit(1), "probe_no": F.monotonically_increasing_id()}
    )
    combined = probes.unionByName(
        right_max.withColumn("probe_no", F.lit(0)), allowMissingColumns=True
    )
    return (
        with_preceding_max(
            combined, keys, [time_col, "is_probe", "probe_no"], value_col, "found"
        )
        .filter(F.col("is_probe") == 1)
        .select(*left.columns, F.col("found").alias(value_col))
    )


def forward_as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], start: Column, time_col: str
) -> DataFrame:
    """Add to each left row its key's earliest ``time_col`` in ``right`` at or after ``start``."""
    negated_time = -F.unix_micros(time_col)
    joined = as_of_join(
        left.withColumn("countdown", -F.unix_micros(start)),
        right.select(
            *keys, negated_time.alias("countdown"), negated_time.alias(time_col)
        ),
        keys,
        "countdown",
        time_col,
    )
    return joined.withColumn(time_col, F.timestamp_micros(-F.col(time_col))).drop(
        "countdown"
    )


def _sample_boundaries(df: DataFrame, sort_key: Column) -> list[list[int]]:
    """Sample a bounded number of sort keys to use as block boundaries, in ascending order."""
    spark = df.sparkSession
    row_count = df.count()
    min_block_rows = int(spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(_MIN_BLOCK_ROWS)))
    sample_size = min(
        row_count // min_block_rows - 1,
        _BLOCKS_PER_TASK * task_count(spark),
        _MAX_BOUNDARIES // 2,
    )
    if sample_size < 1:
        return []
    sampled = (
        df.select(sort_key.alias("cut"))
        .sample(sample_size / row_count, seed=0)
        .limit(_MAX_BOUNDARIES)
    )
    return sampled.agg(F.sort_array(F.collect_set("cut"))).first()[0]


def search_sorted(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""
    strides = nested_literal(
        [1 << power for power in reversed(range(length.bit_length()))], "array<int>"
    )

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + stride - 1) < value, count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)
