import pytest
from pyspark.sql import functions as F

from quayside.errors import MissingColumnsError, CardinalityLimitError
from quayside.operators.cells import unpivot_string_columns
from quayside.operators.labels import (
    MAX_CATEGORY_LIMIT,
    LabelMapping,
    fit_detected_columns,
    fit_specified_columns,
    sorted_categories,
)
from quayside.plans.label_upkeep import (
    estimate_cardinality,
    extend_mapping,
    validate_category_columns,
)
from quayside.sources.tables import create_local_dataframe
from tests.support.compare import assert_rows, get_physical_plan
from tests.support.files import read_files

SORTED_VALUES = ["", " a", "10", "9", "B", "a", "e\u0301", "é", "\uff5e", "\U0001f600"]


def create_status_df(spark, *values):
    return create_local_dataframe(spark, zip(values), "status string")


def test_categories_are_sorted_by_code_point_not_frequency(spark):
    df = create_status_df(spark, None, *reversed(SORTED_VALUES), "a", "a")
    assert fit_detected_columns(df).categories == {"status": SORTED_VALUES}


def test_encode_preserves_nulls_and_maps_unseen_values_to_minus_one(spark):
    mapping = fit_detected_columns(create_status_df(spark, "b", "c"))
    encoded_df = mapping.encode(create_status_df(spark, "c", None, "C", ""))
    assert_rows(encoded_df, [(1,), (None,), (-1,), (-1,)])
    assert_rows(mapping.decode(encoded_df), [("c",), (None,), (None,), (None,)])


@pytest.mark.parametrize(
    "known", [[], [""], ["a", "b"], ["", "b"], ["b", ""], [",", "a,b", "b"]]
)
def test_encodes_commas_and_empty_strings_as_regular_values(spark, known):
    values = ["", ",", "a", "a,b", "b"]
    df = create_status_df(spark, *values).select(
        "status", LabelMapping({"status": known}).code("status")
    )
    assert_rows(
        df, [(value, known.index(value) if value in known else -1) for value in values]
    )


def test_single_rare_value_pushes_column_over_cardinality_limit(spark):
    category_col = (F.col("id") % 15).cast("string")
    df = spark.range(50_000).select(
        category_col.alias("at_limit"),
        F.when(F.col("id") == 49_999, "rare").otherwise(category_col).alias("over"),
        F.when(F.col("id") > 40_000, F.col("id").cast("string")).alias("late_text"),
        F.lit(None).cast("string").alias("all_null"),
        F.array(category_col).alias("nested"),
    )
    assert fit_detected_columns(df).columns == ["at_limit"]
    assert fit_detected_columns(df, limit=16).columns == ["at_limit", "over"]
    encodable_df = estimate_cardinality(df).filter("is_encodable").select("column_name")
    assert_rows(encodable_df, [("at_limit",)])


def test_fit_specified_columns_reports_invalid_columns_by_name(spark):
    df = spark.range(16).select(F.col("id").cast("string"), F.lit("x").alias("HLN"))
    with pytest.raises(CardinalityLimitError, match="id"):
        fit_specified_columns(df, ["hln", "id"])
    with pytest.raises(MissingColumnsError, match="absent"):
        fit_specified_columns(df, ["hln", "absent"])
    assert fit_specified_columns(df, ["hln", "id"], strict=False).categories == {
        "HLN": ["x"],
        "id": [],
    }


def test_rejects_limit_above_max_category_limit(spark):
    with pytest.raises(ValueError, match="limit"):
        fit_detected_columns(create_status_df(spark, "a"), MAX_CATEGORY_LIMIT + 1)


@pytest.mark.parametrize(
    "name", ["a.b", "back`tick", "with space", "column_name", "cell_value"]
)
def test_encodes_columns_with_special_names(spark, name):
    df = create_local_dataframe(
        spark, [(7, "y"), (8, "x")], "id int, text string"
    ).toDF("id", name)
    encoded_df = fit_detected_columns(df).encode(df)
    assert encoded_df.columns == [name, "id"]
    assert_rows(encoded_df, [(1, 7), (0, 8)])


def test_encode_is_noop_without_string_columns(spark):
    df = spark.range(3)
    assert_rows(fit_detected_columns(df).encode(df), [(0,), (1,), (2,)])


def test_encode_plan_has_no_shuffle_or_python_udf(spark, given_dir):
    df = spark.read.parquet(f"{given_dir}/lab_results.parquet")
    plan = get_physical_plan(fit_detected_columns(df).encode(df))
    assert "Exchange" not in plan and "Python" not in plan and "from_json" not in plan


def test_sorted_categories_applies_partial_limit_before_window_shuffle(
    spark, given_dir
):
    unpivoted_df = unpivot_string_columns(
        spark.read.parquet(f"{given_dir}/lab_results.parquet")
    )
    assert "row_number(), 16, Partial" in get_physical_plan(
        sorted_categories(unpivoted_df.distinct())
    )


def test_mapping_round_trip_preserves_order_and_empty_columns(spark, tmp_path):
    mapping = LabelMapping({"z": ["b", "", "a"], "empty": [], "a": SORTED_VALUES})
    mapping.save(spark, f"{tmp_path}/mapping")
    loaded = LabelMapping.load(spark, f"{tmp_path}/mapping")
    assert list(loaded.categories.items()) == list(mapping.categories.items())


def test_extend_mapping_is_append_only_and_idempotent(spark, tmp_path):
    path = f"{tmp_path}/mapping"
    fit_detected_columns(create_status_df(spark, "m", "n")).save(spark, path)
    initial_files = read_files(path)
    extend_mapping(create_status_df(spark, "z", "a", "m"), path)
    extended_files = read_files(path)
    rerun_df = extend_mapping(create_status_df(spark, "z", "a", "m"), path)
    assert LabelMapping.load(spark, path).categories == {"status": ["m", "n", "a", "z"]}
    assert initial_files.items() < extended_files.items() == read_files(path).items()
    assert {row.status for row in rerun_df.collect()} == {"kept"}


def test_preflight_reports_columns_of_empty_export(spark):
    report_df = validate_category_columns(
        {"empty": create_status_df(spark)}, ["status"]
    )
    assert_rows(report_df, [("empty", "status", 0, 0, True, "all_null", True)])
