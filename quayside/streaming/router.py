"""Routes each notification to a table overwrite, an encoder launch request, or no action."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions import names
from quayside.functions.precedence import PRECEDENCE_TYPE
from quayside.operators.csv_pieces import CsvFormat
from quayside.operators.notifications import is_finalize_event, parse_envelopes
from quayside.operators.routing import DEFAULT_RULES, ENCODE, IGNORE, Rules, with_routes
from quayside.plans.loading import CURRENT_LOAD_SCHEMA, ObjectSource, load_objects
from quayside.sources.logs import AppendLog, UpsertTable
from quayside.sources.tables import read_parquet
from quayside.sources.versions import OBJECT_KEYS
from quayside.sources.warehouse import TABLE_KEY_COLUMNS, Warehouse
from quayside.streaming.job import StreamJob

LOADED = "loaded"
FAILED = "failed"
LAUNCHED = "launched"

_DELIVERY_SCHEMA = (
    "delivery_id bigint, bucket_name string, object_name string, version_id string,"
    f" precedence {PRECEDENCE_TYPE}"
)
STATUS_SCHEMA = f"{_DELIVERY_SCHEMA}, status string, dataset string, table_name string, row_count bigint, error string"
LAUNCH_REQUEST_SCHEMA = f"{_DELIVERY_SCHEMA}, run_name string"


class Router(StreamJob):
    """Routes a feed of notifications about ``objects``.

    ``statuses`` has one row per delivery, ``launches`` has one per requested encoder run, and
    ``tables`` tracks the current load of each warehouse table. Load precedence follows delivery
    order, regardless of micro-batch boundaries.

    The status is ``loaded`` or ``failed`` for a load, ``launched`` for an encoder run, ``ignored``
    if no rule matches, ``skipped`` for a non-finalize event, and ``invalid`` if parsing fails.
    """

    def __init__(
        self,
        feed: DataFrame,
        objects: ObjectSource,
        warehouse: Warehouse,
        folder: str,
        rules: Rules = DEFAULT_RULES,
        csv_format: CsvFormat = CsvFormat(),
    ):
        super().__init__(feed, folder)
        self.objects = objects
        self.warehouse = warehouse
        self.rules = rules
        self.csv_format = csv_format
        self.statuses = AppendLog(self.spark, f"{folder}/statuses", STATUS_SCHEMA)
        self.launches = AppendLog(
            self.spark, f"{folder}/launches", LAUNCH_REQUEST_SCHEMA
        )
        self.tables = UpsertTable(
            self.spark, f"{folder}/tables", CURRENT_LOAD_SCHEMA, TABLE_KEY_COLUMNS
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.statuses.has(batch_id):
            return
        requests = with_routes(parse_envelopes(batch), self.rules).select(
            "delivery_id",
            "is_valid",
            *OBJECT_KEYS,
            "version_id",
            "precedence",
            *(
                F.when(is_finalize_event(), F.col(name)).alias(name)
                for name in ("route", *TABLE_KEY_COLUMNS)
            ),
        )
        current_loads = self.tables.read()
        loads = load_objects(
            requests, self.objects, self.warehouse, current_loads, self.csv_format
        )
        if loads.n_replaced:
            self.tables.upsert(loads.replaced, batch_id)

        route = F.col("route")
        if ENCODE in loads.routes:
            run_name = names.run_name(F.lit("encode"), F.col("precedence.at"))
            launches = loads.outcomes.filter(route == ENCODE).withColumn(
                "run_name", run_name
            )
            self.launches.append(launches, batch_id)

        status = (
            F.when(~F.col("is_valid"), "invalid")
            .when(route.isNull(), "skipped")
            .when(route == ENCODE, LAUNCHED)
            .when(route == IGNORE, "ignored")
            .when(F.col("error").isNull(), LOADED)
            .otherwise(FAILED)
        )
        # Write the status rows last, as they are the batch's commit marker.
        self.statuses.append(loads.outcomes.withColumn("status", status), batch_id)

    def table_summary(self) -> DataFrame:
        """Return the ``loads`` and ``failures`` counts and current load of each target table."""
        status = F.col("status")
        return (
            self.statuses.read()
            .filter(status.isin(LOADED, FAILED))
            .groupBy(TABLE_KEY_COLUMNS)
            .agg(
                F.count_if(status == LOADED).alias("loads"),
                F.count_if(status == FAILED).alias("failures"),
            )
            .join(self.tables.read(), TABLE_KEY_COLUMNS, "left")
        )

    def restore_catalog(self) -> None:
        """Re-register loaded tables in a catalog that does not persist across sessions."""
        loaded_tables = self.tables.read().select(*TABLE_KEY_COLUMNS, "table_location")
        for dataset, table_name, location in loaded_tables.toLocalIterator():
            if not self.warehouse.has(dataset, table_name):
                schema = read_parquet(self.spark, location).schema
                self.warehouse.attach(dataset, table_name, location, schema)
