"""Small helpers for building column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by name, without treating dots as nested field access."""
    return F.col(quote_identifier(name))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal in one call. The optimizer folds it into a constant."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row.

    Spark inlines a regular column's expression into each filter that references it, which would
    parse the same text repeatedly. Generator output is not inlined.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without a double's precision loss."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))
