import pytest

from tests.llm import corpus


@pytest.fixture
def folder_of(spark, tmp_path):
    """Return a function that writes rows as the ``documents`` table in a temporary directory."""

    def write_documents(rows):
        corpus.create_documents_df(spark, rows).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        return str(tmp_path)

    return write_documents


@pytest.fixture(autouse=True)
def large_data_plans(settings):
    """Simulate large data by forcing shuffle joins and multiple Arrow batches per partition."""
    settings(
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "700",
            "spark.sql.execution.arrow.maxBytesPerBatch": "300000",
        }
    )
