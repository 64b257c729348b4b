import math
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from quayside.lab import ORDER_COLUMNS
from quayside.operators.labels import LabelMapping
from quayside.plans import abnormal_model
from quayside.queries.categories import abnormal_result_model
from tests.support.compare import read_table_rows

LABELS = {"H": True, "HH": True, "L": True, "LL": True, "N": False}
FEATURE_PAIR = ("po_to_department_key", "po_encounter_type_common_key")


def log_loss(predictions):
    return fmean(-math.log(prob if label else 1 - prob) for label, prob in predictions)


def create_results_df(spark, count, **columns):
    null_columns = dict.fromkeys(ORDER_COLUMNS, F.lit(None))
    return spark.range(count).withColumns(
        {
            name: column.cast("string")
            for name, column in (null_columns | columns).items()
        }
    )


def test_model_outperforms_frequency_baseline_on_held_out_rows(spark, given_dir):
    label_counts = defaultdict(Counter)
    for row in read_table_rows(given_dir, "lab_results"):
        if row["hln"] in LABELS:
            label_counts[tuple(map(row.get, FEATURE_PAIR))][LABELS[row["hln"]]] += 1

    def predict_baseline(row):
        counts = label_counts[tuple(row[name] for name in FEATURE_PAIR)]
        return (counts[True] + 1) / (counts.total() + 2)

    labelled_rows = (
        abnormal_result_model(spark, given_dir).dropna(subset="is_abnormal").collect()
    )
    assert len(labelled_rows) > 1000
    model_loss = log_loss((row.is_abnormal, row.probability) for row in labelled_rows)
    assert model_loss < log_loss(
        (row.is_abnormal, predict_baseline(row)) for row in labelled_rows
    )


def test_scores_every_row_using_only_its_features(spark, data_dir):
    scored_rows = abnormal_result_model(spark, data_dir).collect()
    expected = Counter(
        (row["result_key"], *map(row.get, ORDER_COLUMNS), LABELS.get(row["hln"]))
        for row in read_table_rows(data_dir, "lab_results_next")
    )
    assert Counter(row[:-1] for row in scored_rows) == expected
    assert all(0 < row.probability < 1 for row in scored_rows)
    assert len({row[1:-2] for row in scored_rows}) == len(
        {(*row[1:-2], row[-1]) for row in scored_rows}
    )


def test_model_learns_feature_interaction(spark, tmp_path):
    department = F.col("id") % 2
    encounter_type = F.floor(F.col("id") / 2) % 2
    flag = F.when(department == encounter_type, "H").otherwise("N")
    train_df = create_results_df(
        spark, 20_000, **dict(zip(FEATURE_PAIR, (department, encounter_type))), hln=flag
    )
    abnormal_model.train(train_df, str(tmp_path))
    scored_df = (
        abnormal_model.score(train_df, str(tmp_path))
        .select("hln", "probability")
        .distinct()
    )
    assert (
        log_loss((row.hln == "H", row.probability) for row in scored_df.collect())
        < 0.05
    )


def test_model_learns_from_high_cardinality_feature(spark, tmp_path):
    def generate_results(count, seed):
        department = F.col("id") % 1000
        is_high = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(100)) < 10 + 80 * (
            department % 2
        )
        flag = F.when(is_high, "H").otherwise("N")
        return create_results_df(
            spark, count, **{FEATURE_PAIR[0]: department}, hln=flag
        )

    train_df = generate_results(40_000, seed=1)
    abnormal_model.train(train_df, str(tmp_path))
    high_counts = dict(
        train_df.groupBy(FEATURE_PAIR[0]).agg(F.count_if(F.col("hln") == "H")).collect()
    )
    scored_rows = abnormal_model.score(
        generate_results(10_000, seed=2), str(tmp_path)
    ).collect()
    baseline_loss = log_loss(
        (row.hln == "H", (high_counts[row[FEATURE_PAIR[0]]] + 1) / 42)
        for row in scored_rows
    )
    assert (
        log_loss((row.hln == "H", row.probability) for row in scored_rows)
        <= 1.01 * baseline_loss
    )
    saved_mapping = LabelMapping.load(spark, f"{tmp_path}/mapping")
    assert saved_mapping.categories[FEATURE_PAIR[0]] == sorted(map(str, range(1000)))


@pytest.mark.parametrize(
    ("flag", "expected"), [("N", 1 / 10), ("H", 9 / 10), ("?", 1 / 2)]
)
def test_training_without_both_classes_falls_back_to_smoothed_rate(
    spark, tmp_path, flag, expected
):
    train_df = create_results_df(spark, 8, hln=F.lit(flag))
    abnormal_model.train(train_df, str(tmp_path))
    assert abnormal_model.score(
        train_df, str(tmp_path)
    ).first().probability == pytest.approx(expected)
