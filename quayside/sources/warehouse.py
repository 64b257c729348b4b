"""Warehouse tables: external Parquet tables in the Spark catalog, loaded by full refresh.

An in-place overwrite loses the table if the load fails partway through. Instead, each load writes
to a new directory, and the catalog entry is updated only once the write completes. Previous
directories are retained so that in-flight reads can finish and a load can be rolled back.
"""

import hashlib
import json
import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.errors import InputValidationError
from quayside.functions.columns import quote_identifier
from quayside.session import default_settings
from quayside.sources import folders
from quayside.sources.outputs import MICROSECOND_TIMESTAMPS

TABLE_KEY_COLUMNS = ["dataset", "table_name"]

_RESERVED_NAMES = ("global_temp", "spark_catalog")
_MAX_NAME_LENGTH = 100
_HASH_SUFFIX_LENGTH = 16
_SAFE_NAME_PATTERN = re.compile(
    rf"[a-z0-9_]{{1,{_MAX_NAME_LENGTH}}}(?<!__[0-9a-f]{{{_HASH_SUFFIX_LENGTH}}})"
)


def catalog_name(name: str) -> str:
    """Convert ``name`` to a valid catalog identifier, keeping distinct names distinct.

    Catalogs are case-insensitive and reject punctuation. Sanitized names are suffixed with a hash
    of the original, so ``Patients`` and ``stock-levels`` do not collide with ``patients`` and
    ``stock_levels``.
    """
    if _SAFE_NAME_PATTERN.fullmatch(name) and name not in _RESERVED_NAMES:
        return name
    sanitized = re.sub(r"[^A-Za-z0-9_]", "_", name).lower()[:_MAX_NAME_LENGTH]
    return f"{sanitized}__{hashlib.sha256(name.encode()).hexdigest()[:_HASH_SUFFIX_LENGTH]}"


class Warehouse:
    """Manages tables stored under ``root``. Each dataset is a database in the current catalog."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = folders.qualify_path(spark, root)

    def identifier(self, dataset: str, table_name: str) -> str:
        return f"{quote_identifier(catalog_name(dataset))}.{quote_identifier(catalog_name(table_name))}"

    def table(self, dataset: str, table_name: str) -> DataFrame:
        return self.spark.table(self.identifier(dataset, table_name))

    def has(self, dataset: str, table_name: str) -> bool:
        return self.spark.catalog.tableExists(self.identifier(dataset, table_name))

    def replace(self, dataset: str, table_name: str, df: DataFrame) -> str:
        """Replace a table's data and schema, creating the table and its dataset if needed.

        Returns the new location. If the write fails, the table is unchanged.
        """
        location = self.new_location(dataset, table_name)
        with default_settings(df.sparkSession, MICROSECOND_TIMESTAMPS):
            df.write.parquet(location)
        self.attach(dataset, table_name, location, df.schema)
        return location

    def attach(
        self, dataset: str, table_name: str, location: str, schema: StructType
    ) -> None:
        """Point a table at a fully written directory. This is a metadata-only operation.

        On failure, the existing table is preserved.
        """
        catalog = self.spark.catalog
        name = self.identifier(dataset, table_name)
        if not catalog.tableExists(name):
            # Dropping a database deletes its directory, so keep it separate from the table data.
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quote_identifier(catalog_name(dataset))} LOCATION :folder",
                args={"folder": f"{self.root}/{catalog_name(dataset)}.db"},
            )
            catalog.createTable(name, location, "parquet", schema)
        elif catalog.getTable(name).tableType != "EXTERNAL":
            # Dropping a managed table would delete data files that this warehouse does not own.
            raise InputValidationError(f"{name} exists and is not an external table")
        elif (
            self._is_plain_parquet(name)
            and self.spark.table(name).schema == schema.toNullable()
        ):
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION :folder", args={"folder": location}
            )
        else:
            backup_table = self.identifier(dataset, f"replaced_{uuid.uuid4().hex}")
            self.spark.sql(f"ALTER TABLE {name} RENAME TO {backup_table}")
            try:
                catalog.createTable(name, location, "parquet", schema)
            except BaseException:
                self.spark.sql(f"ALTER TABLE {backup_table} RENAME TO {name}")
                raise
            self.spark.sql(f"DROP TABLE {backup_table}")

    def _is_plain_parquet(self, name: str) -> bool:
        """Return True if the table is Parquet with no partitioning or bucketing."""
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0]
        )
        is_partitioned_or_bucketed = metadata.get("partition_columns") or metadata.get(
            "num_buckets"
        )
        return (
            metadata.get("provider", "").lower() == "parquet"
            and not is_partitioned_or_bucketed
        )

    def new_location(self, dataset: str, table_name: str) -> str:
        """Return a unique directory path for the table's next load."""
        load_id = f"{datetime.now(timezone.utc):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
        return (
            f"{self.root}/{catalog_name(dataset)}/{catalog_name(table_name)}/{load_id}"
        )
