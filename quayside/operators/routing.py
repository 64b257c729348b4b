"""Route incoming objects to a processing step based on their names."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import names

LOAD_CSV = "load_csv"
LOAD_PARQUET = "load_parquet"
ENCODE = "encode"
IGNORE = "ignore"
LOADS = (LOAD_CSV, LOAD_PARQUET)

DEFAULT_CATALOG = "warehouse"

# The input object that triggers the encoder, and the output object it writes.
RESULT_OBJECT = "raw/result.parquet"
ENCODED_OBJECT = "test_transformation/output2/encoded/encoded.parquet"


@dataclass(frozen=True)
class Rule:
    """Assigns ``route`` to objects matching ``name`` exactly, or by suffix if ``is_suffix``."""

    route: str
    name: str
    is_suffix: bool = False

    def __post_init__(self) -> None:
        if self.route not in (*LOADS, ENCODE, IGNORE):
            raise ValueError(f"unknown route: {self.route}")

    def matches(self, object_name: Column | str) -> Column | bool:
        return (
            object_name.endswith(self.name)
            if self.is_suffix
            else object_name == self.name
        )


Rules = tuple[Rule, ...]

DEFAULT_RULES: Rules = (
    Rule(LOAD_CSV, names.CSV, is_suffix=True),
    Rule(ENCODE, RESULT_OBJECT),
    Rule(LOAD_PARQUET, ENCODED_OBJECT),
)


def get_default_rules(*routes: str) -> Rules:
    """Return the default rules for the given routes."""
    return tuple(rule for rule in DEFAULT_RULES if rule.route in routes)


def match_route(object_name: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the route of the first matching rule, or ``ignore`` if none matches."""
    matches = (F.when(rule.matches(object_name), rule.route) for rule in rules)
    return F.coalesce(*matches, F.lit(IGNORE))


def with_routes(objects: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``route`` and, for loads, ``dataset`` and ``table_name`` derived from the object name."""
    name, route = F.col("object_name"), F.col("route")
    extension = F.when(route == LOAD_CSV, names.CSV).when(
        route == LOAD_PARQUET, names.PARQUET_EXTENSION
    )
    return objects.withColumn("route", match_route(name, rules)).withColumns(
        {
            "dataset": names.dataset_name(name, extension),
            "table_name": names.table_name(name, extension),
        }
    )


def has_target_table() -> Column:
    """Return whether an object has a load route and a non-empty ``dataset`` and ``table_name``."""
    return F.coalesce(
        (F.col("dataset") != "") & (F.col("table_name") != ""), F.lit(False)
    )


def validate_no_encoder_loop(rules: Rules, encoded_object: str) -> None:
    """Raise if the encoder's own output would trigger the encoder again."""
    route = next((rule.route for rule in rules if rule.matches(encoded_object)), IGNORE)
    if route == ENCODE:
        raise ValueError(
            f"the rules send the encoder's output {encoded_object} back to it"
        )
