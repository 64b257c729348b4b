"""Streaming label encoding and category cardinality monitoring for laboratory results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.lab import CATEGORY_COLUMNS
from quayside.operators.cells import unpivot_string_columns
from quayside.operators.labels import CATEGORY_LIMIT, LabelMapping
from quayside.sources import folders
from quayside.sources.logs import AppendLog, UpsertTable
from quayside.sources.tables import create_local_dataframe
from quayside.streaming.job import AppendJob, UpsertJob

STATUS_SCHEMA = (
    "column_name string, known_values bigint, new_values bigint, over_limit boolean,"
    " crossed_at timestamp"
)

_VALUE_KEY_COLUMNS = ["column_name", "cell_value"]


def create_row_encoding_job(
    results: DataFrame, mapping_path: str, folder: str
) -> AppendJob:
    """Create a job that encodes incoming rows and appends them with an ``unseen_count`` column.

    The mapping is snapshotted on first start, so a value has the same code in every batch even if
    the mapping at ``mapping_path`` is later refitted.
    """
    spark = results.sparkSession
    snapshot_path = f"{folder}/mapping"
    if folders.exists(spark, snapshot_path):
        mapping = LabelMapping.load(spark, snapshot_path)
    else:
        mapping = LabelMapping.load(spark, mapping_path)
        mapping.save(spark, snapshot_path)
    encoded = mapping.encode(results).withColumn("unseen_count", mapping.unseen_count())
    return AppendJob(encoded, folder)


class CategoryLimitMonitor(UpsertJob):
    """Tracks in ``status`` whether and when each category column exceeded the cardinality limit.

    Values in ``baseline`` count as known. Streaming state holds the first-seen timestamp of each
    (column, value) pair.
    """

    def __init__(
        self,
        results: DataFrame,
        baseline: DataFrame,
        folder: str,
        columns: Sequence[str] = CATEGORY_COLUMNS,
        limit: int = CATEGORY_LIMIT,
    ):
        timestamped_results = results.filter(F.col("resulted_at").isNotNull())
        cells = unpivot_string_columns(
            timestamped_results, columns, keep=["resulted_at"]
        )
        first_seen = cells.groupBy(_VALUE_KEY_COLUMNS).agg(
            F.min("resulted_at").alias("first_at")
        )
        super().__init__(first_seen, folder, _VALUE_KEY_COLUMNS)
        self.columns = columns
        self.limit = limit
        self.status = UpsertTable(
            self.spark, f"{folder}/status", STATUS_SCHEMA, ["column_name"]
        )
        baseline_log = AppendLog(
            self.spark, f"{folder}/known", "column_name string, cell_value string"
        )
        self._known = baseline_log.append(
            unpivot_string_columns(baseline, columns).distinct(), "baseline"
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        super().handle(batch, batch_id)
        self.status.upsert(self._current_status(), batch_id)

    def _current_status(self) -> DataFrame:
        new_values = self.table.read().join(
            self._known, _VALUE_KEY_COLUMNS, "left_anti"
        )
        column_names = create_local_dataframe(
            self.spark, zip(self.columns), "column_name string"
        )
        counts = (
            self._known.select("column_name", F.lit(False).alias("is_new"))
            .unionByName(new_values.select("column_name", F.lit(True).alias("is_new")))
            .unionByName(column_names, allowMissingColumns=True)
            .groupBy("column_name")
            .agg(
                F.count_if(~F.col("is_new")).alias("known_values"),
                F.count_if("is_new").alias("new_values"),
            )
        )
        # The value that crosses the limit must be among the first limit + 1 new values, so the
        # rank filter lets tasks drop the rest before the shuffle.
        rank = F.row_number().over(
            Window.partitionBy("column_name").orderBy("first_at")
        )
        crossing_candidates = (
            new_values.withColumn("rank", rank)
            .filter(F.col("rank") <= self.limit + 1)
            .select(
                "column_name",
                (self.limit + 1 - F.col("rank")).alias("known_values"),
                F.col("first_at").alias("crossed_at"),
            )
        )
        return counts.join(
            crossing_candidates, ["column_name", "known_values"], "left"
        ).withColumn(
            "over_limit", F.col("known_values") + F.col("new_values") > self.limit
        )
