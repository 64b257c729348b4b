"""Reconcile schema drift across exports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.errors import MissingColumnsError


def resolve_names(available: Sequence[str], requested: Iterable[str]) -> list[str]:
    """Resolve names to the input's columns case-insensitively, as Spark does (``hln`` -> ``HLN``)."""
    lookup = {name.lower(): name for name in available} | {
        name: name for name in available
    }
    resolved = {name: lookup.get(name, lookup.get(name.lower())) for name in requested}
    if missing := [
        name for name, actual_name in resolved.items() if actual_name is None
    ]:
        raise MissingColumnsError(missing)
    return list(resolved.values())


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select, reorder and cast the columns of ``df`` to match ``target_schema``.

    Extra columns are dropped. Missing columns raise rather than being silently filled with nulls.
    """
    resolve_names(df.columns, target_schema.names)
    return df.to(target_schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, null-filling missing columns and widening numeric types."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames as ``union_all`` does, recording each one's name in ``label_col``."""
    return union_all(df.withColumn(label_col, F.lit(name)) for name, df in dfs.items())
