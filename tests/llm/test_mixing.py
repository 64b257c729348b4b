import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from quayside.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix, word_count
from quayside.llm.queries import source_mix
from quayside.sources.tables import create_local_dataframe
from tests.llm.corpus import create_documents_df, make_edge_case_rows, split_words
from tests.support.compare import assert_rows, collect_rows, read_table_rows

SOURCES = ["b", "B", None, "", "é", "😀", "￿"]
ROWS = [
    *(
        (i, text, None, source)
        for (i, text), source in zip(make_edge_case_rows(3000), cycle(SOURCES))
    ),
    *((1000 + i, "word " * (i % 37), None, "hot") for i in range(3000)),
    *[(7, "the same row again", None, "again")] * 50,
    (8, None, None, "no words"),
]


@pytest.fixture(autouse=True)
def several_ranges(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def compute_target_sizes(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = dict(zip(sorted_sources, cycle([5, 2, 1]))), {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        shares = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes.keys() - capped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_mix(result_df, rows):
    plan_rows = result_df.collect()
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    expected = Counter(
        (doc_id, len(split_words(text)), source) for doc_id, text, _, source in rows
    )
    assert Counter((row.doc_id, row.size, row.source) for row in plan_rows) == expected
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    for source, target in compute_target_sizes(sizes).items():
        source_rows, sampling_rate = rows_by_source[source], target / max(
            sizes[source], 1
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        for row in source_rows:
            assert row.source_size == sizes[source] and row.target == pytest.approx(
                float(target)
            )
            assert (
                math.floor(sampling_rate) <= row.copies <= math.ceil(sampling_rate) <= 2
            )


def test_meets_targets_with_edge_case_rows_and_skewed_source(spark, folder_of):
    assert_mix(source_mix(spark, folder_of(ROWS)), ROWS)


def test_sample_document_mix_is_independent_of_partitioning(spark, given_dir, settings):
    baseline_df = source_mix(spark, given_dir)
    assert_mix(
        baseline_df,
        [tuple(row.values())[:4] for row in read_table_rows(given_dir, "documents")],
    )
    settings({"spark.sql.shuffle.partitions": "7"})
    assert_rows(source_mix(spark, given_dir), collect_rows(baseline_df))


def test_replicates_rows_unchanged_and_drops_unweighted_sources(spark):
    docs_df = create_documents_df(spark, ROWS)
    weights_df = create_local_dataframe(
        spark, [("hot", 9.0), (None, 1.0)], "source string, weight double"
    )
    plan_rows = (
        plan_mix(docs_df, weights_df, word_count())
        .select("doc_id", "source", "copies")
        .collect()
    )
    mixed_df = mix_sources(docs_df, weights_df, word_count())
    assert mixed_df.columns == docs_df.columns and set(collect_rows(mixed_df)) <= set(
        collect_rows(docs_df)
    )
    expected = [row[:2] for row in plan_rows for _ in range(row.copies)]
    assert_rows(mixed_df.select("doc_id", "source"), expected)
    assert {source for _, source in expected} == {"hot", None}


def test_handles_empty_input(spark, folder_of):
    assert source_mix(spark, folder_of([])).count() == 0


def test_compressible_texts_stay_distributed_across_partitions(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    docs_df = create_documents_df(
        spark, [(i, "word " * 1000, None, "web") for i in range(60)]
    )
    mixed_df = mix_sources(docs_df, assign_cyclic_weights(docs_df, [1]), word_count())
    rows = mixed_df.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 90 and len({row.task for row in rows}) > 1
