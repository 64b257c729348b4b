"""Label-encode landed result files and write each output back to its source bucket."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.keyed import join_lookup, resolve_by_precedence
from quayside.operators.parquet_labels import SplitEncoder
from quayside.operators.routing import ENCODED_OBJECT
from quayside.plans.loading import OBJECT_NOT_FOUND_ERROR, ObjectSource
from quayside.sources.buckets import BucketStore
from quayside.sources.files import execute_side_effects
from quayside.sources.versions import build_content_key, get_distinct_contents
from quayside.workspace import materialize


def encode_result_files(
    requests: DataFrame,
    source: ObjectSource,
    store: BucketStore,
    encoded_object: str = ENCODED_OBJECT,
    columns: Sequence[str] | None = None,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Label-encode any number of files of any size, fitting a separate mapping for each.

    ``requests`` lists objects with a ``version_id`` and a ``precedence``. If ``columns`` is omitted,
    categorical columns are inferred per file. Each request is returned with its ``codes`` or an
    ``error``; failures are isolated per file. Unless ``existing`` has a later one, each bucket's
    latest valid request is written to ``encoded_object``, a folder of part files, and gets an
    ``output_version_id``. If that request is duplicated, only one of its rows gets the ID.
    """
    encoder = SplitEncoder(store.access, columns)
    keyed_requests = requests.withColumn("file_key", build_content_key())
    splits = source.cut_parquet(source.locate(get_distinct_contents(requests)))
    split_counts = materialize(encoder.count(source.read_parquet(splits)))

    error_prefix = F.lit(f"more than {encoder.limit} distinct values in: ")
    cardinality_error = F.concat(
        error_prefix, F.nullif(F.array_join("over_limit", ", "), F.lit(""))
    )
    mappings = encoder.fit(split_counts, ["file_key", "generation"])
    error = F.when(F.isnull("codes"), OBJECT_NOT_FOUND_ERROR).otherwise(
        F.coalesce("damage", cardinality_error)
    )
    results = materialize(
        join_lookup(keyed_requests, mappings, ["file_key"]).select(
            *keyed_requests.columns,
            F.monotonically_increasing_id().alias("request_no"),
            "generation",
            F.when(error.isNull(), F.col("codes")).alias("codes"),
            error.alias("error"),
        )
    )

    valid_requests = results.filter("error IS NULL")
    candidates = valid_requests.select(
        "bucket_name", "precedence", "file_key", "request_no", "codes"
    )
    # Write two copies: one stays readable by version ID, the other is promoted to the live object.
    outputs = materialize(
        resolve_by_precedence(candidates, ["bucket_name"], existing).withColumns(
            {"output_version_id": _new_version_id(), "version_id": _new_version_id()}
        )
    )
    locations = F.array(
        *map(store.version_location, ["output_version_id", "version_id"])
    )
    targets = outputs.select("file_key", "codes", locations.alias("folders"))
    execute_side_effects(
        encoder.write(source.read_parquet(split_counts.join(targets, "file_key")))
    )
    store.promote(outputs.withColumn("object_name", F.lit(encoded_object)))

    output_versions = outputs.select("request_no", "output_version_id")
    return results.join(output_versions, "request_no", "left").drop(
        "request_no", "file_key"
    )


def _new_version_id() -> Column:
    return F.md5(F.concat(F.lit(uuid.uuid4().hex), "file_key"))
