"""Running sums within groups, for groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.keyed import join_lookup
from quayside.workspace import materialize


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``value`` per group, including the current row.

    ``order_by`` must be unique within a group. Rows are split into range partitions of similar size.
    Each is summed independently, then offset by the group's total from preceding partitions.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    partitioned = materialize(partitioned.withColumn("part", F.spark_partition_id()))
    block_keys = [*keys, "part"]
    offset_window = Window.partitionBy(*keys).orderBy("part")
    offsets = (
        partitioned.groupBy(block_keys)
        .agg(F.sum(value).alias("total"))
        .select(
            *block_keys,
            (F.sum("total").over(offset_window) - F.col("total")).alias("carry")
        )
    )
    local_window = (
        Window.partitionBy(block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.col("carry") + F.sum(value).over(local_window)
    return join_lookup(partitioned, offsets, block_keys).select(
        *df.columns, total.alias(output_col)
    )
