"""Joins, aggregations and repartitioning that tolerate key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import task_count


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using null-safe key matching.

    There is no broadcast hint: Spark broadcasts ``lookup_df`` if it is small enough, and otherwise
    splits skewed partitions. Skew join optimization only applies when no other operator reuses the
    join's shuffles, so the keys are packed into a struct that no adjacent aggregation partitions by.
    """
    keyed_df = df.withColumn("lookup_key", F.struct(*keys))
    keyed_lookup_df = lookup_df.withColumn("lookup_key", F.struct(*keys)).drop(*keys)
    return keyed_df.join(keyed_lookup_df, "lookup_key", how).drop("lookup_key")


def top_row_per_key(df: DataFrame, keys: Sequence[str], *order_cols: str) -> DataFrame:
    """Return the greatest row per key by ``order_cols``, aggregating partially before the shuffle.

    The remaining columns break ties, so the result is deterministic across task retries.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    top_row = F.max(F.struct(*order_cols, *other_cols))
    return (
        df.groupBy(*keys)
        .agg(top_row.alias("top"))
        .select(*keys, "top.*")
        .select(df.columns)
    )


def resolve_by_precedence(
    candidates_df: DataFrame, keys: Sequence[str], existing_df: DataFrame | None = None
) -> DataFrame:
    """Return the highest-``precedence`` candidate per key, unless ``existing_df`` outranks it."""
    top_df = top_row_per_key(candidates_df, keys, "precedence")
    if existing_df is None:
        return top_df
    existing_precedence_df = existing_df.select(
        *keys, F.col("precedence").alias("held")
    )
    takes_precedence = F.col("held").isNull() | (F.col("precedence") >= F.col("held"))
    return (
        top_df.join(existing_precedence_df, list(keys), "left")
        .filter(takes_precedence)
        .drop("held")
    )


def repartition_across_workers(df: DataFrame, *id_cols: str) -> DataFrame:
    """Hash-partition rows across all workers by their identifying columns.

    The partition count is explicit because a manifest row's size does not reflect the cost of
    processing its file. Otherwise, Spark would coalesce a whole manifest into one task.
    """
    return df.repartition(task_count(df.sparkSession), *id_cols)
