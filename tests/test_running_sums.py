from itertools import accumulate

from pyspark.sql import functions as F

from quayside.operators.running_sums import running_sum
from tests.support.compare import assert_rows


def test_running_sum_accumulates_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(500).withColumn("group", F.when(F.col("id") >= 20, "hot"))
    sums_df = running_sum(df, ["group"], ["id"], F.col("id"), "sum").select("id", "sum")
    assert_rows(
        sums_df, list(enumerate([*accumulate(range(20)), *accumulate(range(20, 500))]))
    )
