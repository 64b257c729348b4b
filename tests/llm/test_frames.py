import pytest
from pyspark.sql import functions as F

from quayside.llm.frames import ensure_scan_parallelism
from tests.llm.corpus import create_documents_df, make_edge_case_rows
from tests.support.compare import assert_rows


def round_trip_parquet(df, directory):
    df.write.parquet(str(directory / "table"))
    return df.sparkSession.read.parquet(str(directory / "table"))


def test_repartitions_single_row_group_and_preserves_rows(spark, tmp_path):
    if spark.sparkContext.defaultParallelism <= 2:
        pytest.skip("one task already keeps half of the cores busy")
    df = round_trip_parquet(
        create_documents_df(spark, make_edge_case_rows(300)).coalesce(1), tmp_path
    )
    repartitioned_df = ensure_scan_parallelism(df)
    assert repartitioned_df.select(F.spark_partition_id()).distinct().count() > 2
    assert repartitioned_df.schema == df.schema
    assert_rows(repartitioned_df, df.collect())


def test_skips_shuffle_when_input_has_enough_files(spark, tmp_path):
    ids_df = spark.range(1000, numPartitions=spark.sparkContext.defaultParallelism)
    df = round_trip_parquet(ids_df.toDF("doc_id"), tmp_path)
    assert ensure_scan_parallelism(df) is df


def test_handles_empty_input(spark, tmp_path):
    assert ensure_scan_parallelism(
        round_trip_parquet(create_documents_df(spark, []), tmp_path)
    ).isEmpty()
