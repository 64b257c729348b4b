"""Base classes for checkpointed streaming jobs with available-now or processing-time triggers."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.session import default_settings, task_count
from quayside.sources.logs import AppendLog, UpsertTable
from quayside.workspace import scratch_scope

# Late rows must never be dropped, so there are no watermarks and state grows with the number of
# keys. RocksDB keeps state off-heap, and changelog checkpointing uploads only each batch's changes.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder``.

    A new job on the same folder resumes from the checkpoint.
    """

    output_mode = "append"

    def __init__(self, stream: DataFrame, folder: str):
        self.spark = stream.sparkSession
        self.folder = folder
        self._stream = stream

    @abstractmethod
    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, as a restart can replay the batch."""

    def catch_up(self) -> bool:
        """Process all available input, stop, and return whether any batch ran."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return any(
            "addBatch" in progress["durationMs"] for progress in query.recentProgress
        )

    def start(self, interval: str = "10 seconds") -> StreamingQuery:
        """Start the query in the background, triggering every ``interval``."""
        return self._start(processingTime=interval)

    def _handle_in_scope(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.handle(batch, batch_id)

    def _start(self, **trigger_options) -> StreamingQuery:
        writer = (
            self._stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._handle_in_scope)
            .trigger(**trigger_options)
        )
        # The state partition count is fixed at first start, so set it unless already configured.
        partition_config = {"spark.sql.shuffle.partitions": str(task_count(self.spark))}
        with default_settings(self.spark, _STATE_STORE_CONFIG | partition_config):
            return writer.start()


def _replay_batch_for_state(batch: DataFrame) -> None:
    """Run an already written batch into a no-op sink; Spark commits state only if it executes."""
    batch.write.format("noop").mode("append").save()


class AppendJob(StreamJob):
    """Appends every row of a stream to ``log``, exactly once."""

    def __init__(self, stream: DataFrame, folder: str):
        super().__init__(stream, folder)
        self.log = AppendLog(self.spark, f"{folder}/log", stream.schema)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.has(batch_id):
            _replay_batch_for_state(batch)
        self.log.append(batch, batch_id)


class UpsertJob(StreamJob):
    """Keeps ``table`` in sync with a streaming aggregation by upserting only the changed keys."""

    output_mode = "update"

    def __init__(self, aggregation: DataFrame, folder: str, keys: list[str]):
        super().__init__(aggregation, folder)
        self.table = UpsertTable(
            self.spark, f"{folder}/table", aggregation.schema, keys
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            _replay_batch_for_state(batch)
        self.table.upsert(batch, batch_id)
