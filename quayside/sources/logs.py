"""Log-structured Parquet tables with idempotent appends, so retries never duplicate rows."""

from collections.abc import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.precedence import PRECEDENCE_TYPE
from quayside.operators.keyed import top_row_per_key
from quayside.operators.schemas import union_all
from quayside.sources import folders
from quayside.sources.tables import FILE_STREAM_OPTIONS

_ENTRY_PREFIX = "entry="


class AppendLog:
    """An append-only table with one subdirectory per named entry, such as a run or a micro-batch.

    Entries are committed atomically by a rename. Each entry must have a single writer process.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        folders.create(spark, path)

    def has(self, entry: str | int) -> bool:
        return folders.exists(self.spark, self._entry_path(entry))

    def entries(self) -> list[str]:
        names = folders.child_names(self.spark, self.path)
        return [
            unquote(name.removeprefix(_ENTRY_PREFIX))
            for name in names
            if name.startswith(_ENTRY_PREFIX)
        ]

    def append(self, df: DataFrame, entry: str | int) -> DataFrame:
        """Append ``df`` as ``entry`` unless it already exists, and return the entry's stored rows."""
        if not self.has(entry):
            with folders.staging(self.spark, self.path) as staging_dir:
                df.select(self.schema.names).write.parquet(staging_dir)
                folders.rename(self.spark, staging_dir, self._entry_path(entry))
        return self.read(entry)

    def read(self, *entries: str | int) -> DataFrame:
        """Read the given entries, or the entire log if none are given."""
        paths = [self._entry_path(entry) for entry in entries] or [self.path]
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(folders.literal, paths))

    def stream(self) -> DataFrame:
        """Read the log as a stream of existing and newly appended rows."""
        return (
            self.spark.readStream.schema(self.schema)
            .options(recursiveFileLookup=True, **FILE_STREAM_OPTIONS)
            .parquet(folders.literal(self.path))
        )

    def _entry_path(self, entry: str | int) -> str:
        return f"{self.path}/{_ENTRY_PREFIX}{quote(str(entry), safe='')}"


class UpsertTable:
    """A keyed merge-on-read table updated by numbered micro-batches.

    Each batch writes only its changed rows, and reads return the latest row per key. A full
    snapshot is written every ``snapshot_every`` batches to bound how many a read has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        snapshot_every: int = 16,
    ):
        data_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        storage_schema = (
            StructType(list(data_schema))
            .add("batch_id", "long")
            .add("is_removed", "boolean")
        )
        self.keys = list(keys)
        self._columns = data_schema.names
        self._snapshot_every = snapshot_every
        self._changes = AppendLog(spark, f"{path}/changes", storage_schema)
        self._snapshots = AppendLog(spark, f"{path}/snapshots", storage_schema)

    def is_new(self) -> bool:
        """Return True if no batch has been applied yet."""
        return not self._changes.entries()

    def has(self, batch_id: int) -> bool:
        return self._changes.has(batch_id)

    def upsert(
        self, updates_df: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> None:
        """Upsert one row per changed key and delete the ``removed`` keys. Replayed batches are ignored."""
        changes_df = updates_df.select(self._columns).withColumn(
            "is_removed", F.lit(False)
        )
        if removed is not None:
            tombstones_df = removed.select(self.keys).withColumn(
                "is_removed", F.lit(True)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._changes.append(
            changes_df.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id
        )
        if len(self._since_snapshot()[1]) >= self._snapshot_every:
            self._snapshots.append(self._current(), batch_id)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the key values in ``keys_df``."""
        return self._current(keys_df).select(self._columns)

    def _since_snapshot(self) -> tuple[int, list[int]]:
        snapshot_id = max(map(int, self._snapshots.entries()), default=-1)
        return snapshot_id, [
            batch_id
            for batch_id in map(int, self._changes.entries())
            if batch_id > snapshot_id
        ]

    def _current(self, keys_df: DataFrame | None = None) -> DataFrame:
        snapshot_id, batch_ids = self._since_snapshot()
        dfs = [self._changes.read(*batch_ids)] if batch_ids else []
        if snapshot_id >= 0:
            dfs.append(self._snapshots.read(snapshot_id))
        if not dfs:
            return self._changes.read().filter(F.lit(False))
        merged_df = union_all(dfs)
        if keys_df is not None:
            merged_df = merged_df.join(keys_df.distinct(), keys_df.columns, "left_semi")
        if len(batch_ids) + (snapshot_id >= 0) > 1:
            merged_df = top_row_per_key(merged_df, self.keys, "batch_id")
        return merged_df.filter(~F.col("is_removed"))


class PrecedenceTable(UpsertTable):
    """Tracks the precedence of the last write per key, to detect out-of-order writes."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        column_defs = [
            *(f"{key} string" for key in keys),
            f"precedence {PRECEDENCE_TYPE}",
        ]
        super().__init__(spark, path, ", ".join(column_defs), keys)
