"""Streaming encoder service that processes the router's launch requests."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.lab import CATEGORY_COLUMNS
from quayside.operators.routing import ENCODED_OBJECT
from quayside.plans.bucket_encoding import encode_result_files
from quayside.sources.buckets import BucketStore
from quayside.sources.logs import AppendLog, PrecedenceTable
from quayside.streaming.job import StreamJob
from quayside.streaming.router import FAILED, LAUNCH_REQUEST_SCHEMA

ENCODED = "encoded"
SUPERSEDED = "superseded"

RUN_SCHEMA = (
    f"{LAUNCH_REQUEST_SCHEMA}, status string, error string, output_version_id string,"
    " mapping array<struct<column_name: string, category: string, code: bigint>>"
)


class EncoderService(StreamJob):
    """Encodes each requested result file into its bucket, and records the outcome in ``runs``.

    Each bucket has one output, produced by its latest successful request; other requests that did
    not fail are superseded. Every run refits the encoder, so its category-to-code ``mapping`` is
    recorded too. ``on_encoded`` is called with each batch's new outputs to publish notifications.
    """

    def __init__(
        self,
        requests: DataFrame,
        store: BucketStore,
        folder: str,
        on_encoded: Callable[[DataFrame, int], None],
        encoded_object: str = ENCODED_OBJECT,
        columns: Sequence[str] | None = CATEGORY_COLUMNS,
    ):
        super().__init__(requests, folder)
        self.store = store
        self.encoded_object = encoded_object
        self.columns = columns
        self.runs = AppendLog(self.spark, f"{folder}/runs", RUN_SCHEMA)
        self._on_encoded = on_encoded
        self._outputs = PrecedenceTable(
            self.spark, f"{folder}/outputs", ["bucket_name"]
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if not self.runs.has(batch_id):
            self.runs.append(self._run(batch), batch_id)
        encoded_runs = self.runs.read(batch_id).filter(F.col("status") == ENCODED)
        outputs = encoded_runs.select(
            "bucket_name",
            F.lit(self.encoded_object).alias("object_name"),
            "precedence",
            F.col("output_version_id").alias("version_id"),
        )
        self._outputs.upsert(outputs, batch_id)
        self._on_encoded(outputs, batch_id)

    def _run(self, requests: DataFrame) -> DataFrame:
        current_outputs = self._outputs.read(requests.select("bucket_name"))
        results = encode_result_files(
            requests,
            self.store,
            self.store,
            self.encoded_object,
            self.columns,
            current_outputs,
        )
        status = (
            F.when(F.col("error").isNotNull(), FAILED)
            .when(F.col("output_version_id").isNotNull(), ENCODED)
            .otherwise(SUPERSEDED)
        )
        mapping = F.transform("codes", lambda code: code.dropFields("row_count"))
        return results.withColumns({"status": status, "mapping": mapping})
