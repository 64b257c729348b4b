"""Versioned buckets represented as a table with one row per stored version.

The columns are ``bucket_name``, ``object_name``, ``generation``, ``created_at``, ``deleted_at``
and ``file_bytes``. An object's live version is its highest generation, unless that was deleted.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.keyed import join_lookup, repartition_across_workers
from quayside.sources.files import FileAccess

OBJECT_KEYS = ["bucket_name", "object_name"]
VERSION_KEYS = [*OBJECT_KEYS, "generation"]

# Columns that uniquely identify an object's content. A null ``version_id`` means the current content.
CONTENT_KEY_COLUMNS = [*OBJECT_KEYS, "version_id"]


def build_content_key() -> Column:
    """Serialize ``CONTENT_KEY_COLUMNS`` into a single non-null string key."""
    return F.to_json(F.array(*CONTENT_KEY_COLUMNS))


def get_distinct_contents(requests_df: DataFrame) -> DataFrame:
    """Return the distinct content keys with their ``file_key``, repartitioned across workers."""
    return repartition_across_workers(
        requests_df.select(build_content_key().alias("file_key"), *CONTENT_KEY_COLUMNS),
        "file_key",
    ).distinct()


def get_live_version_keys(versions_df: DataFrame) -> DataFrame:
    """Return the key of each live version without reading file contents."""
    undeleted_generation = F.when(F.col("deleted_at").isNull(), F.col("generation"))
    return (
        versions_df.groupBy(OBJECT_KEYS)
        .agg(
            F.max("generation").alias("generation"),
            F.max(undeleted_generation).alias("undeleted"),
        )
        .filter(F.col("generation") == F.col("undeleted"))
        .select(VERSION_KEYS)
    )


def get_live_versions(versions_df: DataFrame) -> DataFrame:
    """Return the live versions. The unique join key avoids skew from frequently rewritten objects."""
    return versions_df.join(
        get_live_version_keys(versions_df), VERSION_KEYS, "left_semi"
    )


@dataclass(frozen=True)
class VersionTableStore:
    """Table-backed counterpart of ``BucketStore`` that provides live object content to loaders.

    Each object is stored in a single ``file_bytes`` value, so it has exactly one split.
    ``access`` is used for any files written from that content.
    """

    versions: DataFrame
    access: FileAccess = field(default_factory=FileAccess)

    def locate(self, requests_df: DataFrame) -> DataFrame:
        """Return the requested objects that are live, each with its ``generation``."""
        return join_lookup(
            requests_df, get_live_version_keys(self.versions), OBJECT_KEYS, "inner"
        )

    def cut_csv(self, files_df: DataFrame, delimiters: str) -> DataFrame:
        return files_df.withColumns({"piece_no": F.lit(0), "is_sound": F.lit(True)})

    def read_csv(self, splits_df: DataFrame) -> DataFrame:
        is_utf8 = F.is_valid_utf8(F.col("file_bytes").cast("string"))
        return repartition_across_workers(self.read(splits_df), "file_key").withColumn(
            "is_utf8", is_utf8
        )

    def cut_parquet(self, files_df: DataFrame) -> DataFrame:
        single_split_columns = {
            "part": F.lit(None).cast("string"),
            "row_groups": F.lit(None).cast("array<int>"),
        }
        return files_df.withColumns({"piece_no": F.lit(0), **single_split_columns})

    def read_parquet(self, splits_df: DataFrame) -> DataFrame:
        return repartition_across_workers(self.read(splits_df), "file_key")

    def read(self, located_df: DataFrame) -> DataFrame:
        """Add ``file_bytes`` to the objects returned by ``locate``.

        Micro-batches request recent generations, so a range filter lets the scan skip older files.
        """
        min_generation, max_generation = located_df.agg(
            F.min("generation"), F.max("generation")
        ).first()
        in_range_df = self.versions.filter(
            F.col("generation").between(F.lit(min_generation), F.lit(max_generation))
        )
        return in_range_df.select(*VERSION_KEYS, "file_bytes").join(
            located_df, VERSION_KEYS
        )
