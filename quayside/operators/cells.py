"""Unpivot string columns into (column, value) pairs and compute value counts and cardinality.

Only top-level string columns are considered. Values are compared exactly, and the empty string
counts as a value. Rows are grouped by both column and value, so no single task has to hold all the
values of a column.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quayside.functions.columns import column
from quayside.sources.tables import create_local_dataframe

# 2**15 registers give a standard error near 0.6 percent.
_SKETCH_BITS = 15


def string_columns(df: DataFrame) -> list[str]:
    """Return the names of the top-level string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], data_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``cell_value``, with ``keep`` as id columns."""
    if not columns:
        null_value = F.lit(None).cast(data_type).alias("cell_value")
        return df.select(*keep, F.lit("").alias("column_name"), null_value).filter(
            F.lit(False)
        )
    values = [column(name).cast(data_type).alias(name) for name in columns]
    return df.unpivot(list(keep), values, "column_name", "cell_value")


def unpivot_string_columns(
    df: DataFrame, columns: Sequence[str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the given columns (all string columns by default) and drop null values."""
    columns = string_columns(df) if columns is None else columns
    return unpivot_columns(df, columns, "string", keep).filter(
        F.col("cell_value").isNotNull()
    )


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the row count for each distinct non-null value of each column."""
    non_null_cells = unpivot_string_columns(df, columns)
    return non_null_cells.groupBy("column_name", "cell_value").agg(
        F.count("*").alias("row_count")
    )


def exact_cardinality(df: DataFrame) -> DataFrame:
    """Return ``distinct_count`` and ``null_count`` per string column, even for an empty table."""
    columns = string_columns(df)
    value = F.col("cell_value")
    counts = (
        unpivot_columns(df, columns, "string").groupBy("column_name", value).count()
    )
    zero_counts = create_local_dataframe(
        df.sparkSession,
        ((name, None, 0) for name in columns),
        "column_name string, cell_value string, count bigint",
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy("column_name")
        .agg(
            F.count(value).alias("distinct_count"),
            F.sum(F.when(value.isNull(), F.col("count"))).alias("null_count"),
        )
    )


def estimated_cardinality(
    df: DataFrame, known_cardinalities: Mapping[str, int]
) -> DataFrame:
    """Return ``filled_count`` (non-null count) and ``approx_distinct`` per string column.

    Each task emits one fixed-size HyperLogLog sketch per column, so no raw values are shuffled.
    Columns in ``known_cardinalities`` use the supplied count instead of a sketch.
    """

    def estimate_distinct(name: str) -> Column:
        if name in known_cardinalities:
            return F.lit(known_cardinalities[name])
        # Hash the values first because the sketch ignores empty strings.
        hashed = F.when(column(name).isNotNull(), F.xxhash64(column(name)))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _SKETCH_BITS))

    def summarize_column(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(column(name)).alias("filled_count"),
            estimate_distinct(name).alias("approx_distinct"),
        )

    summaries = F.array(*map(summarize_column, string_columns(df))).cast(
        "array<struct<column_name: string, filled_count: bigint, approx_distinct: bigint>>"
    )
    return df.agg(summaries.alias("summaries")).select(F.inline("summaries"))
