"""Maintain label mappings as categories are added to and removed from the exports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.names import ascii_lower
from quayside.operators.cells import estimated_cardinality, exact_cardinality
from quayside.operators.labels import (
    CATEGORY_LIMIT,
    LabelMapping,
    fit_detected_columns,
    sorted_categories,
    find_unseen_values,
)
from quayside.operators.schemas import union_labelled
from quayside.sources.outputs import write_document
from quayside.workspace import materialize


def publish_mapping(
    df: DataFrame, path: str, limit: int = CATEGORY_LIMIT
) -> LabelMapping:
    """Fit a label mapping and save it as a table at ``path`` and as JSON at ``path.json``."""
    spark = df.sparkSession
    mapping = fit_detected_columns(df, limit)
    mapping.save(spark, path)
    write_document(
        mapping.to_document(spark).select(F.to_json("mapping")), f"{path}.json"
    )
    return mapping


def validate_category_columns(
    exports: Mapping[str, DataFrame],
    expected_columns: Sequence[str],
    limit: int = CATEGORY_LIMIT,
) -> DataFrame:
    """Check that each export's low-cardinality columns match those the encoder expects.

    An expected column's ``verdict`` is ``encode``, or ``over_limit`` if its cardinality exceeds
    ``limit``. Any other column is ``keep``, or ``unlisted`` if it looks categorical. A column with
    no values is ``all_null``. An export passes if no column is ``over_limit`` or ``unlisted``.
    """
    cardinalities = {name: exact_cardinality(df) for name, df in exports.items()}
    distinct_count = F.col("distinct_count")
    is_listed = F.col("is_listed")
    verdict = (
        F.when(distinct_count == 0, "all_null")
        .when(
            distinct_count <= limit, F.when(is_listed, "encode").otherwise("unlisted")
        )
        .otherwise(F.when(is_listed, "over_limit").otherwise("keep"))
    )
    all_columns_valid = F.bool_and(~F.col("verdict").isin("unlisted", "over_limit"))
    return (
        union_labelled(cardinalities, "export_name")
        .select("export_name", "column_name", "distinct_count", "null_count")
        .withColumn("is_listed", F.col("column_name").isin(*expected_columns))
        .withColumn("verdict", verdict)
        .withColumn(
            "export_agrees", all_columns_valid.over(Window.partitionBy("export_name"))
        )
    )


def estimate_cardinality(df: DataFrame, limit: int = CATEGORY_LIMIT) -> DataFrame:
    """Estimate each string column's cardinality. The ``is_encodable`` flag is exact."""
    exact_counts = {
        name: len(values)
        for name, values in fit_detected_columns(df, limit).categories.items()
    }
    is_encodable = F.col("column_name").isin(list(exact_counts))
    return estimated_cardinality(df, exact_counts).withColumn(
        "is_encodable", is_encodable
    )


def detect_code_drift(
    spark: SparkSession, old_mapping: LabelMapping, new_mapping: LabelMapping
) -> DataFrame:
    """Compare each category's code across two mappings and report what its old code now maps to.

    Refitting reassigns codes, so one new value can shift every later code, and data stored with
    the old codes then decodes to the wrong categories. ``change_kind`` shows whether the column or
    just the value was added or removed, or else whether the code ``shifted`` or is the ``same``.
    """

    def get_codes(mapping: LabelMapping, category_col: str, code_col: str) -> DataFrame:
        return (
            mapping.to_frame(spark)
            .drop("category_count")
            .toDF("column_name", category_col, code_col)
        )

    column_name = F.col("column_name")
    old_code = F.col("old_code")
    new_code = F.col("new_code")
    change_kind = (
        F.when(~column_name.isin(old_mapping.columns), "column_added")
        .when(~column_name.isin(new_mapping.columns), "column_removed")
        .when(old_code.isNull(), "added")
        .when(new_code.isNull(), "removed")
        .when(old_code != new_code, "shifted")
        .otherwise("same")
    )
    return (
        get_codes(old_mapping, "category", "old_code")
        .join(
            get_codes(new_mapping, "category", "new_code"),
            ["column_name", "category"],
            "full",
        )
        .join(
            get_codes(new_mapping, "now_means", "old_code"),
            ["column_name", "old_code"],
            "left",
        )
        .select(
            column_name,
            "category",
            old_code,
            new_code,
            change_kind.alias("change_kind"),
            "now_means",
        )
    )


def unseen_values(results: DataFrame, mapping: LabelMapping) -> DataFrame:
    """Report values missing from the mapping, with their row count, patient count and time range.

    ``lookalike`` is a known category that differs only in ASCII case or leading and trailing
    spaces, which usually indicates a typo rather than a new category.
    """

    def build_match_key(column_name: str) -> Column:
        return ascii_lower(F.trim(column_name)).alias("likeness")

    normalized_categories = (
        mapping.to_frame(results.sparkSession)
        .groupBy("column_name", build_match_key("category"))
        .agg(F.min("category").alias("lookalike"))
    )
    unseen_stats = (
        find_unseen_values(results, mapping, keep=["patient_key", "resulted_at"])
        .groupBy("column_name", "cell_value")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("patient_key").alias("patient_count"),
            F.min("resulted_at").alias("first_at"),
            F.max("resulted_at").alias("last_at"),
        )
    )
    return (
        unseen_stats.withColumn("likeness", build_match_key("cell_value"))
        .join(normalized_categories, ["column_name", "likeness"], "left")
        .select(*unseen_stats.columns, "lookalike")
    )


def extend_mapping(
    df: DataFrame, mapping_path: str, limit: int = CATEGORY_LIMIT
) -> DataFrame:
    """Add an export's new categories to a saved mapping without changing any existing code.

    If a column's new values would push it over the limit, none of them are added. The result lists
    every saved and new value as ``kept``, ``added`` or ``refused``.
    """
    spark = df.sparkSession
    saved_mapping = LabelMapping.load(spark, mapping_path)
    new_values = materialize(find_unseen_values(df, saved_mapping).distinct())
    updated_categories = {
        name: [*saved_mapping.categories[name], *values]
        for name, values in sorted_categories(new_values, limit).collect()
        if values and len(saved_mapping.categories[name]) + len(values) <= limit
    }
    extended_mapping = LabelMapping({**saved_mapping.categories, **updated_categories})
    extended_mapping.save_additions(spark, mapping_path)

    existing_labels = saved_mapping.to_frame(spark).withColumn("status", F.lit("kept"))
    candidate_labels = (
        new_values.withColumnRenamed("cell_value", "category")
        .join(extended_mapping.to_frame(spark), ["column_name", "category"], "left")
        .withColumn(
            "status", F.when(F.col("code").isNull(), "refused").otherwise("added")
        )
    )
    return existing_labels.unionByName(candidate_labels).drop("category_count")
