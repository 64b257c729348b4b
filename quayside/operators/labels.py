"""Label encoding: each category's code is its 0-based rank in code point order.

A mapping holds at most ``limit`` values per column, so it is embedded in the query plan as
literals. Encoding and decoding are each a single projection, with no join or shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.errors import CardinalityLimitError
from quayside.functions.columns import column, nested_literal
from quayside.operators.cells import unpivot_string_columns, string_columns
from quayside.operators.schemas import resolve_names
from quayside.sources.outputs import write_parquet
from quayside.sources.tables import read_parquet, create_local_dataframe

CATEGORY_LIMIT = 15
UNSEEN_CODE = -1

# Maximum allowed category limit, which bounds the size of a mapping.
MAX_CATEGORY_LIMIT = 4096

_CARDINALITY_SAMPLE_ROWS = 2000
_MAPPING_SCHEMA = "column_no int, column_name string, category string, code bigint"


@dataclass(frozen=True)
class LabelMapping:
    """Maps each encoded column, in output order, to its categories ordered by code."""

    categories: Mapping[str, Sequence[str]]

    @property
    def columns(self) -> list[str]:
        return list(self.categories)

    def code(self, name: str) -> Column:
        """Return a column's label code. Nulls stay null; unmapped values get ``UNSEEN_CODE``."""
        text = column(name).cast("string")
        values = self.categories[name]
        if not values or any("," in value for value in values):
            return F.array_position(self._values(name), text) - 1
        # Same lookup, but generates a call rather than a per-column loop, which the JVM compiles slowly.
        return F.find_in_set(text, F.lit(",".join(values))).cast("long") - 1

    def encode(self, df: DataFrame) -> DataFrame:
        """Return the mapped columns as 64-bit codes, followed by the other columns unchanged."""
        encoded_cols = [self.code(name).alias(name) for name in self.categories]
        other_cols = [
            column(name) for name in df.columns if name not in self.categories
        ]
        return df.select(*encoded_cols, *other_cols)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Convert codes back to categories. Unseen values cannot be recovered and become null."""
        return encoded_df.withColumns(
            {
                name: F.get(self._values(name), column(name).cast("int"))
                for name in self.categories
            }
        )

    def unseen_count(self) -> Column:
        """Count the codes in an encoded row that equal ``UNSEEN_CODE``."""
        flags = (
            column(name).eqNullSafe(UNSEEN_CODE).cast("int") for name in self.categories
        )
        return sum(flags, F.lit(0))

    def entries(self) -> list[tuple[str, str, int]]:
        """Return all (column name, category, code) tuples."""
        return [
            (name, category, code)
            for name, values in self.categories.items()
            for code, category in enumerate(values)
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per entry, including its column's category count."""
        entries = ((*entry, len(self.categories[entry[0]])) for entry in self.entries())
        schema = (
            "column_name string, category string, code bigint, category_count bigint"
        )
        return create_local_dataframe(spark, entries, schema)

    def to_document(self, spark: SparkSession) -> DataFrame:
        """Return a single row whose ``mapping`` is a nested map of column to category to code."""
        codes_by_column = {
            name: {category: code for code, category in enumerate(values)}
            for name, values in self.categories.items()
        }
        document = nested_literal(codes_by_column, "map<string, map<string, bigint>>")
        return spark.range(1, numPartitions=1).select(document.alias("mapping"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the table at ``path``. A column with no categories gets one null entry."""
        write_parquet(
            create_local_dataframe(spark, self._saved_rows(), _MAPPING_SCHEMA).coalesce(
                1
            ),
            path,
        )

    def save_additions(self, spark: SparkSession, path: str) -> None:
        """Append categories missing from the table at ``path``, leaving existing rows unchanged."""
        existing_rows = set(self.load(spark, path)._saved_rows())
        if new_rows := [row for row in self._saved_rows() if row not in existing_rows]:
            create_local_dataframe(spark, new_rows, _MAPPING_SCHEMA).coalesce(
                1
            ).write.parquet(path, mode="append")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LabelMapping":
        entries = read_parquet(spark, path, _MAPPING_SCHEMA).collect()
        categories: dict[str, list[str]] = {}
        for entry in sorted(
            entries, key=lambda entry: (entry.column_no, entry.code or 0)
        ):
            values = categories.setdefault(entry.column_name, [])
            if entry.code is not None:
                values.append(entry.category)
        return cls(categories)

    def _values(self, name: str) -> Column:
        return nested_literal(list(self.categories[name]), "array<string>")

    def _saved_rows(self) -> list[tuple]:
        return [
            (column_no, name, category, code)
            for column_no, (name, values) in enumerate(self.categories.items(), start=1)
            for code, category in (enumerate(values) if values else [(None, None)])
        ]


def fit(
    df: DataFrame, columns: Sequence[str] | None = None, limit: int = CATEGORY_LIMIT
) -> LabelMapping:
    """Fit a label mapping on ``columns``, or on detected categorical columns if omitted."""
    return (
        fit_detected_columns(df, limit)
        if columns is None
        else fit_specified_columns(df, columns, limit)
    )


def fit_detected_columns(df: DataFrame, limit: int = CATEGORY_LIMIT) -> LabelMapping:
    """Fit a mapping on every top-level string column with 1 to ``limit`` distinct values."""
    categories = find_categories(df, _find_candidate_columns(df, limit), limit)
    return LabelMapping({name: values for name, values in categories.items() if values})


def fit_specified_columns(
    df: DataFrame,
    columns: Sequence[str],
    limit: int = CATEGORY_LIMIT,
    strict: bool = True,
) -> LabelMapping:
    """Fit a mapping on exactly the given columns.

    A column over ``limit`` raises ``CardinalityLimitError`` if ``strict`` is set, and otherwise
    gets no categories.
    """
    categories = find_categories(df, resolve_names(df.columns, columns), limit)
    over_limit_cols = [name for name, values in categories.items() if values is None]
    if over_limit_cols and strict:
        raise CardinalityLimitError(over_limit_cols, limit)
    return LabelMapping({name: values or [] for name, values in categories.items()})


def find_categories(
    df: DataFrame, columns: Sequence[str], limit: int = CATEGORY_LIMIT
) -> dict[str, list[str] | None]:
    """Return each column's sorted distinct values (``None`` if over ``limit``) in a single scan."""
    distinct_values_df = unpivot_string_columns(df, columns).distinct()
    categories = dict(sorted_categories(distinct_values_df, limit).collect())
    return {name: categories.get(name, []) for name in columns}


def sorted_categories(
    distinct_values_df: DataFrame, limit: int = CATEGORY_LIMIT
) -> DataFrame:
    """Return each column's ``categories`` in code point order, or null if it exceeds ``limit``.

    ``limit + 1`` values are enough to detect that a column is over the limit. Spark applies the
    rank filter in each task before the shuffle, so a high-cardinality column is never collected
    in one partition.
    """
    if not 0 < limit <= MAX_CATEGORY_LIMIT:
        raise ValueError(
            f"the category limit must be from 1 to {MAX_CATEGORY_LIMIT}, not {limit}"
        )
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy("cell_value"))
    values = F.sort_array(F.collect_list("cell_value"))
    return (
        distinct_values_df.withColumn("rank", rank)
        .filter(F.col("rank") <= limit + 1)
        .groupBy("column_name")
        .agg(F.when(F.count("*") <= limit, values).alias("categories"))
    )


def find_unseen_values(
    df: DataFrame, mapping: LabelMapping, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the cells that would encode as unseen, ignoring mapped columns missing from ``df``."""
    columns = [name for name in mapping.columns if name in df.columns]
    unseen_cols = [
        F.when(mapping.code(name) == UNSEEN_CODE, column(name)).alias(name)
        for name in columns
    ]
    return unpivot_string_columns(df.select(*keep, *unseen_cols), columns, keep)


def _find_candidate_columns(df: DataFrame, limit: int) -> list[str]:
    """Return the string columns whose cardinality in a small sample does not exceed ``limit``.

    This only keeps the full scan from reading and shuffling high-cardinality columns. It cannot
    change the mapping: every remaining column is still counted exactly, over all rows.
    """
    columns = string_columns(df)
    hashes = (
        F.when(column(name).isNotNull(), F.hash(column(name))) for name in columns
    )
    sample_rows = df.select(*hashes).take(_CARDINALITY_SAMPLE_ROWS + limit)
    return [
        name
        for index, name in enumerate(columns)
        if len({row[index] for row in sample_rows} - {None}) <= limit
    ]
