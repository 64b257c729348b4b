"""Queries on the categorical columns of the laboratory exports and their label mappings."""

from pyspark.sql import DataFrame, SparkSession

from quayside.lab import CATEGORY_COLUMNS, ORDER_COLUMNS
from quayside.operators.cells import value_counts
from quayside.operators.labels import fit_detected_columns
from quayside.plans import abnormal_model, label_upkeep
from quayside.session import run_jobs
from quayside.sources.tables import read_table, stream_table
from quayside.streaming.results import CategoryLimitMonitor
from quayside.workspace import make_unique_path

EXPORTS = ("lab_results", "lab_results_next")


def string_value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the occurrences of each distinct value in every string column."""
    return value_counts(read_table(spark, sf_dir, "lab_results"))


def approx_string_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each string column's cardinality, with an exact check of whether it is encodable."""
    return label_upkeep.estimate_cardinality(read_table(spark, sf_dir, "lab_results"))


def encoding_preflight(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each export's low-cardinality columns are the 16 that the encoder expects."""
    exports = {name: read_table(spark, sf_dir, name) for name in EXPORTS}
    return label_upkeep.validate_category_columns(exports, CATEGORY_COLUMNS)


def fit_label_mapping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a label mapping on all low-cardinality string columns and save it for later runs."""
    results = read_table(spark, sf_dir, "lab_results")
    mapping = label_upkeep.publish_mapping(
        results, f"{make_unique_path(spark, 'labels')}/mapping"
    )
    return mapping.to_frame(spark)


def label_code_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which codes change meaning when the mapping is refitted on the next export."""
    old_mapping, new_mapping = run_jobs(
        spark,
        lambda name: fit_detected_columns(read_table(spark, sf_dir, name)),
        EXPORTS,
    )
    return label_upkeep.detect_code_drift(spark, old_mapping, new_mapping)


def unseen_label_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report unseen values in the next export, which the earlier mapping would encode as -1."""
    mapping = fit_detected_columns(read_table(spark, sf_dir, "lab_results"))
    return label_upkeep.unseen_values(
        read_table(spark, sf_dir, "lab_results_next"), mapping
    )


def extend_label_mapping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the next export's new values into the saved mapping, within the cardinality limit."""
    mapping_path = f"{make_unique_path(spark, 'labels')}/mapping"
    fit_detected_columns(read_table(spark, sf_dir, "lab_results")).save(
        spark, mapping_path
    )
    return label_upkeep.extend_mapping(
        read_table(spark, sf_dir, "lab_results_next"), mapping_path
    )


def stream_category_limit_watch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the next export and report which categorical columns exceed the limit, and when."""
    monitor = CategoryLimitMonitor(
        stream_table(spark, sf_dir, "lab_results_next"),
        read_table(spark, sf_dir, "lab_results"),
        make_unique_path(spark, "limit-watch"),
    )
    monitor.catch_up()
    return monitor.status.read()


def abnormal_result_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the earlier export and predict how likely each result in the next is abnormal."""
    model_dir = make_unique_path(spark, "model")
    abnormal_model.train(read_table(spark, sf_dir, "lab_results"), model_dir)
    return abnormal_model.score(
        read_table(spark, sf_dir, "lab_results_next"), model_dir
    ).select(
        "result_key",
        *ORDER_COLUMNS,
        abnormal_model.is_abnormal().alias("is_abnormal"),
        "probability",
    )
