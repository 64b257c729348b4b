"""Predict whether a lab order's result will be abnormal from its label-encoded features.

Codes are categorical, so each level, including null, gets its own weight of evidence (WoE): the
difference between its log-odds and the overall log-odds, smoothed for rare levels. A ridge logistic
regression then fits one coefficient per term, so correlated features are not double-counted. Codes
and weights are joined as lookup tables, so feature cardinality is unlimited.
"""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.lab import ORDER_COLUMNS
from quayside.operators.keyed import join_lookup
from quayside.operators.labels import UNSEEN_CODE
from quayside.operators.running_sums import running_sum
from quayside.sources.outputs import write_parquet
from quayside.sources.tables import read_parquet, create_local_dataframe
from quayside.workspace import materialize

# The values of ``hln`` that label a result: high, very high, low, very low; and normal.
ABNORMAL_FLAGS = ("H", "HH", "L", "LL")
NORMAL_FLAG = "N"

# The intercept (empty term), a main effect per order column, and a department-by-encounter-type
# interaction, since inpatient populations can differ between departments.
TERMS = (
    (),
    *((name,) for name in ORDER_COLUMNS),
    ("po_to_department_key", "po_encounter_type_common_key"),
)

_PRIOR_ROWS = 10.0
_L2_PENALTY = 8.0
_MAX_LOG_ODDS = 30.0
_LEVEL_KEYS = ["term_no", "codes"]


def is_abnormal() -> Column:
    """Return whether a result is abnormal, or null if it is flagged neither normal nor abnormal."""
    flag = F.col("hln")
    return F.when(flag.isin(*ABNORMAL_FLAGS), True).when(flag == NORMAL_FLAG, False)


def train(results: DataFrame, model_folder: str) -> None:
    """Fit a label mapping on all results and a model on the labelled ones, and save both."""
    # Pre-aggregate duplicate rows into counts, so later steps scale with distinct rows only.
    label = is_abnormal().cast("int").alias("label")
    examples = materialize(results.groupBy(_order_features(), label).count())
    mapping = write_parquet(_fit_label_mapping(examples), f"{model_folder}/mapping")
    labelled = examples.filter("label IS NOT NULL")
    class_counts = dict(labelled.groupBy("label").sum("count").collect())
    total_normal = class_counts.get(0, 0)
    total_abnormal = class_counts.get(1, 0)
    base_rate = (total_abnormal + 1) / (total_normal + total_abnormal + 2)

    def compute_woe(n_abnormal: Column, n_rows: Column) -> Column:
        n_normal = n_rows - n_abnormal
        return F.log(
            (n_abnormal / base_rate + _PRIOR_ROWS)
            / (n_normal / (1 - base_rate) + _PRIOR_ROWS)
        )

    levels = materialize(_explode_term_levels(labelled, mapping))
    level_counts = levels.groupBy(_LEVEL_KEYS).agg(
        F.sum(F.col("label") * F.col("count")).alias("abnormal"),
        F.sum("count").alias("rows"),
    )
    intercept = math.log(base_rate / (1 - base_rate))
    coefficients = [0.0] * len(TERMS)
    if total_normal and total_abnormal:
        # Leave-one-out encoding avoids target leakage, which makes rare codes look fully predictive.
        leave_one_out_woe = compute_woe(
            F.col("abnormal") - F.col("label"), F.col("rows") - 1
        )
        features = array_to_vector(_collect_by_term(leave_one_out_woe)).alias(
            "features"
        )
        training_data = (
            join_lookup(levels, level_counts, _LEVEL_KEYS)
            .groupBy(labelled.columns)
            .agg(features)
        )
        penalty = _L2_PENALTY / (total_normal + total_abnormal)
        regression = GeneralizedLinearRegression(
            family="binomial", weightCol="count", regParam=penalty, tol=1e-3
        )
        model = regression.fit(materialize(training_data.drop("order")))
        intercept = model.intercept
        coefficients = model.coefficients.toArray().tolist()

    weight = F.get(F.lit(coefficients), "term_no") * compute_woe(
        F.col("abnormal"), F.col("rows")
    )
    weights = level_counts.filter("term_no > 0").select(
        *_LEVEL_KEYS, weight.alias("weight")
    )
    intercept_df = create_local_dataframe(
        results.sparkSession, [(0, [], intercept)], weights.schema.toDDL()
    )
    write_parquet(weights.union(intercept_df), f"{model_folder}/weights")


def score(results: DataFrame, model_folder: str) -> DataFrame:
    """Add ``probability``, strictly between 0 and 1, using a saved mapping and model."""
    mapping, weights = (
        read_parquet(results.sparkSession, f"{model_folder}/{name}")
        for name in ("mapping", "weights")
    )
    levels = _explode_term_levels(results.select(_order_features()).distinct(), mapping)
    log_odds = F.aggregate(
        _collect_by_term(F.zeroifnull("weight")), F.lit(0.0), lambda acc, x: acc + x
    )
    clipped_log_odds = F.least(
        F.greatest(log_odds, F.lit(-_MAX_LOG_ODDS)), F.lit(_MAX_LOG_ODDS)
    )
    probability = (1 / (1 + F.exp(-clipped_log_odds))).alias("probability")
    scores = join_lookup(levels, weights, _LEVEL_KEYS).groupBy("order").agg(probability)
    return join_lookup(
        results.select("*", _order_features()), materialize(scores), ["order"]
    ).drop("order")


def _order_features() -> Column:
    return F.array(*ORDER_COLUMNS).cast("array<string>").alias("order")


def _explode_features(orders: DataFrame) -> DataFrame:
    return orders.select("*", F.posexplode("order").alias("index", "category"))


def _fit_label_mapping(orders: DataFrame) -> DataFrame:
    """Index each column's categories from 0 in code point order, in the saved mapping format."""
    categories = (
        _explode_features(orders).select("index", "category").dropna().distinct()
    )
    return running_sum(categories, ["index"], ["category"], F.lit(1), "rank").select(
        (F.col("index") + 1).alias("column_no"),
        F.get(F.lit(list(ORDER_COLUMNS)), "index").alias("column_name"),
        "category",
        (F.col("rank") - 1).alias("code"),
    )


def _explode_term_levels(orders: DataFrame, mapping: DataFrame) -> DataFrame:
    """Explode ``orders``, which must be distinct, into one row per term with its ``codes``."""
    code_lookup = mapping.select(
        (F.col("column_no") - 1).alias("index"), "category", "code"
    )
    code = F.when(
        F.col("category").isNotNull(), F.coalesce("code", F.lit(UNSEEN_CODE))
    ).alias("code")
    encoded = (
        join_lookup(_explode_features(orders), code_lookup, ["index", "category"])
        .groupBy(orders.columns)
        .agg(
            F.sort_array(F.collect_list(F.struct("index", code)))["code"].alias(
                "all_codes"
            )
        )
    )
    term_codes = (
        F.array(*(F.col("all_codes")[ORDER_COLUMNS.index(name)] for name in term))
        for term in TERMS
    )
    return encoded.select(
        *orders.columns, F.posexplode(F.array(*term_codes)).alias(*_LEVEL_KEYS)
    )


def _collect_by_term(value: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct("term_no", value.alias("value"))))[
        "value"
    ]
