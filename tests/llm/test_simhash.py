import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from quayside.llm.components import connected_components
from quayside.llm.queries import simhash_groups
from quayside.llm.simhash import covering_masks, drop_near_duplicates, link_fingerprints
from quayside.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.compare import assert_rows, collect_rows, read_table_rows

ORIGINAL_TEXT = generate_text("original", 900)
NEAR_DUPLICATES = [
    (300 + i, f"{ORIGINAL_TEXT} {generate_text(i, i)}".upper()) for i in range(25)
]


def compute_reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_roots(fingerprints, radius=3):
    pairs = combinations(set(fingerprints), 2)
    return find_component_roots(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius],
    )


def compute_expected_groups(rows):
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    roots = find_near_duplicate_roots(fingerprints)
    min_doc_ids = {}
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        if doc_id is not None:
            min_doc_ids[roots[fingerprint]] = min(
                doc_id, min_doc_ids.get(roots[fingerprint], doc_id)
            )
    return [
        (row[0], f"{fp:016x}", min_doc_ids.get(roots[fp]))
        for row, fp in zip(rows, fingerprints)
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_every_set_of_differing_bits_is_disjoint_from_some_mask(radius):
    for fixed_mask in (0, covering_masks(radius)[0]):
        masks = covering_masks(radius, fixed_mask)
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        assert all(mask & fixed_mask == fixed_mask for mask in masks)
        for differing_bits in map(sum, combinations(free_bits, radius)):
            assert any(not mask & differing_bits for mask in masks)


def test_edge_case_groups_match_brute_force(spark, folder_of):
    rows = make_edge_case_rows() + NEAR_DUPLICATES
    assert_rows(simhash_groups(spark, folder_of(rows)), compute_expected_groups(rows))


def test_sample_document_groups_match_brute_force(spark, given_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(given_dir, "documents")
    ]
    assert_rows(simhash_groups(spark, given_dir), compute_expected_groups(rows))


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(1)
    fingerprints = {
        -77 ^ sum(1 << bit for bit in rng.sample(range(26), 5)) for _ in range(600)
    }
    fingerprints_df = create_local_dataframe(
        spark, [(fp,) for fp in fingerprints], "fingerprint long"
    )
    components_df = connected_components(
        link_fingerprints(fingerprints_df, radius=3, bucket_size=8)
    )
    expected = [
        (node, root)
        for node, root in find_near_duplicate_roots(fingerprints).items()
        if node != root
    ]
    assert len({root for _, root in expected}) > 20
    assert_rows(components_df, expected)


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7, 7),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "one long, other long")
    )
    expected_star = [(node, 1000) for node in [*range(1001, 3000), 5000]]
    assert_rows(components_df, [(node, 0) for node in range(1, 200)] + expected_star)


def test_deduplication_keeps_only_lowest_doc_id_per_group(spark):
    rows = make_edge_case_rows(500) + NEAR_DUPLICATES
    documents_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    groups = compute_expected_groups(rows)
    roots = find_near_duplicate_roots([int(fp_hex, 16) for _, fp_hex, _ in groups])
    expected = {roots[int(fp_hex, 16)]: min_doc_id for _, fp_hex, min_doc_id in groups}
    actual = collect_rows(deduplicated_df)
    assert deduplicated_df.columns == documents_df.columns and set(actual) <= set(
        collect_rows(documents_df)
    )
    assert len(actual) == len(expected)
    assert {
        roots[compute_reference_simhash(text)]: doc_id for doc_id, text, *_ in actual
    } == expected


def test_empty_input_returns_no_rows(spark, folder_of):
    assert simhash_groups(spark, folder_of([])).count() == 0
