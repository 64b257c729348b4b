"""Label-encode the splits of many Parquet files in parallel, following the rules in ``labels``.

Tasks count values per split, Spark aggregates the counts into one mapping per input, and tasks then
encode each split. Other columns keep their Parquet types, even those Spark does not support.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.errors import MissingColumnsError
from quayside.operators.labels import CATEGORY_LIMIT
from quayside.operators.parquet_files import (
    SPLIT_COLUMNS,
    ParquetSplit,
    aggregate_split_errors,
    open_piece,
    part_path,
    write_part,
)
from quayside.operators.schemas import resolve_names
from quayside.sources.files import FileAccess, for_each_file
from quayside.sources.outputs import DEFAULT_CODEC
from quayside.sources.pieces import CORRUPT_FILE_ERRORS

_TEXT_TYPES = (pa.string(), pa.large_string(), pa.string_view())
_COUNTS_SCHEMA = """
    schema string, error string,
    counts array<struct<column_no: int, column_name: string, category: string, row_count: bigint>>
"""


@dataclass(frozen=True)
class SplitEncoder:
    """Label-encodes ``columns``, by default the string columns with 1 to ``limit`` distinct values.

    If ``template`` is set, each file must contain its columns and is projected to them. Columns
    that are strings in the template must also be strings in the file.
    """

    access: FileAccess
    columns: Sequence[str] | None = None
    limit: int = CATEGORY_LIMIT
    codec: str = DEFAULT_CODEC
    template: pa.Schema | None = None

    def count(self, splits: DataFrame) -> DataFrame:
        """Scan each split in full and add its ``schema`` and value ``counts``, or its ``error``."""
        return for_each_file(
            splits, self._count, SPLIT_COLUMNS, _COUNTS_SCHEMA, drop=["file_bytes"]
        )

    def fit(self, split_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return each input's ``codes`` with row counts, and any requested columns ``over_limit``.

        ``damage`` holds the error if its splits cannot be read as one table, and is otherwise null.
        """
        column_keys = [*keys, "column_no", "column_name"]
        rank_window = Window.partitionBy(column_keys).orderBy("category")
        entry = F.struct("column_no", "column_name", "category", "code", "row_count")
        # A null category is a sentinel for a column that exceeds the limit within a single split.
        is_over_limit = F.bool_or(
            F.col("category").isNull() | (F.col("code") == self.limit)
        )
        is_rejected = F.col("is_over") & F.lit(self.columns is not None)
        rejected_cols = F.collect_set(F.when(is_rejected, F.col("column_name")))
        codes = F.sort_array(F.collect_list(F.when(~F.col("is_over"), entry)))
        return (
            split_counts.select(*keys, F.inline("counts"))
            .groupBy(*column_keys, "category")
            .agg(F.sum("row_count").alias("row_count"))
            .withColumn("rank", F.row_number().over(rank_window))
            .filter(F.col("rank") <= self.limit + 1)
            .withColumn("code", F.col("rank").cast("long") - 1)
            .withColumn("is_over", is_over_limit.over(Window.partitionBy(column_keys)))
            .unionByName(
                split_counts.select(*keys, "schema", "error"), allowMissingColumns=True
            )
            .groupBy(*keys)
            .agg(
                F.transform(codes, lambda code: code.dropFields("column_no")).alias(
                    "codes"
                ),
                F.sort_array(rejected_cols).alias("over_limit"),
                aggregate_split_errors().alias("damage"),
            )
        )

    def write(self, splits: DataFrame) -> DataFrame:
        """Encode each split with its ``codes`` and write a part file to each of its ``folders``."""
        input_cols = ["folders", "piece_no", "codes", *SPLIT_COLUMNS]
        inputs = splits.select(input_cols)
        return for_each_file(
            inputs, self._write, input_cols, "path string", drop=input_cols
        )

    def _count(self, *split_args) -> tuple:
        try:
            with open_piece(self.access, *split_args) as split:
                schema, batches = self._conformed(split)
                counters = {index: Counter() for index in self._candidates(schema)}
                for batch in batches:
                    for index, counter in counters.items():
                        if len(counter) <= self.limit:
                            value_counts = pc.value_counts(
                                _as_text(batch[index]).drop_null()
                            )
                            values, counts = value_counts[: self.limit + 1].flatten()
                            counter.update(
                                dict(zip(values.to_pylist(), counts.to_pylist()))
                            )
        except CORRUPT_FILE_ERRORS as error:
            return None, str(error), None
        counts = [
            (column_no, schema.names[index], *entry)
            for column_no, (index, counter) in enumerate(counters.items())
            for entry in (
                counter.items() if len(counter) <= self.limit else [(None, None)]
            )
        ]
        return str(pa.struct(schema)), None, counts

    def _write(
        self, folders: list[str], split_index: int, codes: list | None, *split_args
    ) -> tuple:
        categories: dict[str, list[str]] = {}
        for code in codes or ():
            categories.setdefault(code["column_name"], []).append(code["category"])
        path, *copy_paths = (part_path(folder, split_index) for folder in folders)
        with open_piece(self.access, *split_args) as split:
            schema, batches = self._conformed(split)
            vocabularies = {
                index: pa.array(
                    categories.get(schema.names[index], []), pa.large_string()
                )
                for index in self._candidates(schema)
                if self.columns is not None or schema.names[index] in categories
            }
            passthrough = [
                index for index in range(len(schema)) if index not in vocabularies
            ]
            encoded_fields = [
                pa.field(schema.names[index], pa.int64()) for index in vocabularies
            ]
            output_schema = pa.schema(
                [*encoded_fields, *map(schema.field, passthrough)]
            )

            def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
                ranks = (
                    pc.index_in(_as_text(batch[i]), values)
                    for i, values in vocabularies.items()
                )
                arrays = [
                    *(rank.cast(pa.int64()) for rank in ranks),
                    *map(batch.column, passthrough),
                ]
                return pa.record_batch(arrays, schema=output_schema)

            write_part(
                self.access, path, output_schema, map(encode_batch, batches), self.codec
            )
        for copy_path in copy_paths:
            with self.access.creating(copy_path) as sink:
                sink.writelines(self.access.chunks(path))
        return (path,)

    def _candidates(self, schema: pa.Schema) -> list[int]:
        """Return the indices of the candidate categorical columns, in output order."""
        if len(set(schema.names)) < len(schema):
            raise ValueError("two columns have the same name")
        if self.columns is None:
            return [
                index
                for index, data_type in enumerate(schema.types)
                if _is_text(data_type)
            ]
        return list(map(schema.names.index, resolve_names(schema.names, self.columns)))

    def _conformed(
        self, split: ParquetSplit
    ) -> tuple[pa.Schema, Iterator[pa.RecordBatch]]:
        if self.template is None:
            return split.schema, split.batches
        source_types = dict(zip(split.schema.names, split.schema.types))
        if missing := [
            field.name
            for field in self.template
            if field.name not in source_types
            or _is_text(field.type)
            and not _is_text(source_types[field.name])
        ]:
            raise MissingColumnsError(missing)
        names = self.template.names
        return self.template, (
            batch.select(names).cast(self.template) for batch in split.batches
        )


def _is_text(data_type: pa.DataType) -> bool:
    return (
        data_type.value_type if pa.types.is_dictionary(data_type) else data_type
    ) in _TEXT_TYPES


def _as_text(values: pa.Array) -> pa.Array:
    return values.cast(pa.large_string())
