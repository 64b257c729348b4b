"""Shared text operator helpers: tokenisation, document keys, materialisation and Arrow batching."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from quayside.functions.columns import column, with_column_evaluated_once
from quayside.operators.keyed import repartition_across_workers
from quayside.session import default_settings
from quayside.workspace import materialize, scratch_scope

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY = ["id_key", "text_key"]

_STORE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BYTES = 8 << 20
_SLICE_SIZE = 1 << 18
_LEVELS_PER_DOUBLING = 8


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def split_words_batch(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split Arrow texts like ``split_words``, returning flattened words and per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return (
        tokens.flatten().filter(is_word),
        lengths_to_offsets(is_word)[lengths_to_offsets(tokens.value_lengths())],
    )


def ensure_scan_parallelism(documents: DataFrame) -> DataFrame:
    """Repartition a file-backed table only if scanning it would leave most cores idle.

    Spark cannot split a row group or a gzip file, and text costs far more to process than to
    shuffle. For tables with few files, this counts the non-empty partitions, reading no columns.
    """
    min_partitions = documents.sparkSession.sparkContext.defaultParallelism / 2
    non_empty_partitions = documents.select(F.spark_partition_id()).distinct()
    if (
        len(documents.inputFiles()) >= min_partitions
        or non_empty_partitions.count() >= min_partitions
    ):
        return documents
    return repartition_across_workers(documents, "doc_id")


def select_with_document_key(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and ``DOCUMENT_KEY``, the join key from derived rows to their document.

    The key is non-null and deterministic across task retries. It distinguishes different texts
    with the same id, and spreads duplicate texts with different ids across partitions.
    """
    keyed = documents.select(
        F.coalesce("doc_id", F.lit(0)).cast("long").alias("id_key"),
        F.xxhash64(text_or_empty(), F.isnull("doc_id")).alias("text_key"),
        *columns,
    )
    # Generated code would otherwise rehash the text for every exploded word.
    return with_column_evaluated_once(keyed, "text_key", F.col("text_key"))


def pack_passthrough_columns(names: Sequence[str]) -> Column:
    """Pack the caller's columns into a struct to avoid name collisions with operator columns."""
    return F.struct(*map(column, names)).alias("carried")


def unpack_passthrough_columns(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Select the ``carried`` fields, then ``result_columns``, which replace same-named fields."""
    names = rows.select("carried.*").drop(*result_columns).columns
    return rows.select(
        *(F.col("carried")[name].alias(name) for name in names), *result_columns
    )


def store(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame to shared storage and clean up its upstream shuffle files."""
    with default_settings(rows.sparkSession, _STORE_SETTINGS):
        return materialize(rows)


@contextmanager
def interim_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete intermediate results on exit. Yields a ``store`` whose results outlive the scope."""
    outer_context = copy_context()
    with scratch_scope(spark):
        yield partial(outer_context.run, store)


def store_with_row_ids(rows: DataFrame) -> DataFrame:
    """Add a unique ``row`` id and materialise the result so that the ids are stable."""
    return store(rows.withColumn("row", F.monotonically_increasing_id()))


def hot_key_condition(
    key_counts: DataFrame, limit: int, eligible: Column | None = None
) -> Column:
    """Return a predicate matching at most ``limit`` rows with the highest ``count`` above 1.

    These rows are the hot keys of a join, and few enough to broadcast. The cutoff comes from a
    histogram of at most 512 logarithmic levels, so no task has to rank the whole table.
    """
    level = F.floor(F.log2("count") * _LEVELS_PER_DOUBLING)
    is_candidate = (F.col("count") > 1) & (
        F.lit(True) if eligible is None else eligible
    )
    histogram = sorted(
        key_counts.where(is_candidate).groupBy(level).count().collect(), reverse=True
    )
    running_totals = accumulate(n_rows for _, n_rows in histogram)
    hot_levels = [
        bin_level
        for (bin_level, _), total in zip(histogram, running_totals)
        if total <= limit
    ]
    return is_candidate & (level >= hot_levels[-1]) if hot_levels else F.lit(False)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already sets a limit.

    Spark's default suits short rows, not documents. The setting is not restored afterwards
    because DataFrames are evaluated lazily.
    """
    if spark.conf.get(_ARROW_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BYTES_SETTING, str(_ARROW_BYTES))


def with_arrow_columns(
    rows: DataFrame,
    compute: Callable[..., Sequence],
    inputs: Sequence[Column | str],
    schema: str,
    drop: Sequence[str] = (),
    slice_size: int = _SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to Arrow arrays of ``inputs``.

    ``compute`` receives slices of whole rows, each about ``slice_size`` bytes or elements of the
    first input, and returns one sequence per added column. Columns in ``drop`` are omitted.
    """
    limit_arrow_batches(rows.sparkSession)
    added_schema = StructType.fromDDL(schema)
    added_types = [to_arrow_type(field.dataType) for field in added_schema]
    passthrough_schema = rows.drop(*added_schema.names, *drop).schema
    n_passthrough = len(passthrough_schema)
    output_schema = StructType(
        [
            StructField(f"c{i}", f.dataType)
            for i, f in enumerate([*passthrough_schema, *added_schema])
        ]
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_slice_bounds(
                batch.column(n_passthrough), slice_size
            ):
                arrays = batch.slice(start, end - start).columns
                computed = map(
                    _to_arrow_array, compute(*arrays[n_passthrough:]), added_types
                )
                yield pa.record_batch(
                    [*arrays[:n_passthrough], *computed], names=output_schema.names
                )
        # Workers are reused and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()

    input_df = rows.select(*map(column, passthrough_schema.names), *inputs)
    input_df = input_df.toDF(*(f"c{i}" for i in range(n_passthrough + len(inputs))))
    return input_df.mapInArrow(process_batches, output_schema).toDF(
        *passthrough_schema.names, *added_schema.names
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_slice_bounds(
    values: pa.Array, size: int = _SLICE_SIZE
) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` row ranges of about ``size`` bytes or list elements each."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    slice_ids = (
        lengths_to_offsets(length_fn(values).fill_null(0).to_numpy() + 1)[:-1] // size
    )
    return pairwise([*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)])


def _to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
