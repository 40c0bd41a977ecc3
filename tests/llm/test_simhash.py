"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from firmrisk.llm import queries, simhash
from firmrisk.llm.components import find_connected_components
from firmrisk.operators.frames import create_local_df
from firmrisk.sources.tables import read_table
from tests.llm.support import (
    make_documents,
    reference_hamming_clusters,
    make_edge_case_documents,
    make_edge_case_rows,
    has_same_rows,
    reference_simhash,
)
from tests.support import collect_shuffle_metrics


def test_fingerprint_matches_reference_implementation():
    for _, text in [*make_edge_case_rows(), (0, "a b c d"), (0, "A  b\tC")]:
        assert simhash.fingerprint(
            (text or "").encode()
        ) % 2**64 == reference_simhash(text)


def test_query_matches_brute_force(spark, data_dir):
    rows = read_table(spark, data_dir, "documents").orderBy("doc_id").collect()
    fingerprints = [reference_simhash(row.text) for row in rows]
    expected = [
        (row.doc_id, f"{fingerprint:016x}", rows[root_index].doc_id)
        for row, fingerprint, root_index in zip(
            rows, fingerprints, reference_hamming_clusters(fingerprints, 2)
        )
    ]
    assert has_same_rows(queries.simhash_groups(spark, data_dir), expected)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_similar_fingerprints_form_expected_hamming_clusters(spark, distance):
    rng = random.Random(distance)
    bits = [1 << position for position in range(0, 63, 4)] + [-(2**63)]
    fingerprints = sorted(
        {sum(rng.sample(bits, rng.randint(0, 3 + 2 * distance))) for _ in range(150)}
    )
    df = create_local_df(
        spark, [[fingerprint] for fingerprint in fingerprints * 2], "fingerprint bigint"
    )
    edges = simhash.find_similar_fingerprints(df, distance).collect()
    assert all(0 < ((src ^ dst) % 2**64).bit_count() <= distance for src, dst in edges)
    component_ids = {fingerprint: fingerprint for fingerprint in fingerprints}
    for _ in fingerprints:
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    assert list(component_ids.values()) == [
        fingerprints[root_index]
        for root_index in reference_hamming_clusters(fingerprints, distance)
    ]
    assert 1 < len(set(component_ids.values())) < len(fingerprints)


def test_does_not_shuffle_variants_of_isolated_fingerprints_even_with_duplicates(spark):
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) - 2**63 for _ in range(2000)]
    near_duplicate = fingerprints[0] ^ 0b101
    df = create_local_df(
        spark,
        [[fingerprint] for fingerprint in [*fingerprints, near_duplicate, None, 0] * 2],
        "fingerprint bigint",
    )
    edges = simhash.find_similar_fingerprints(df, 2)
    assert (
        len(fingerprints)
        < sum(n_rows for n_rows, _ in collect_shuffle_metrics(edges))
        < 10 * len(fingerprints)
    )
    assert [set(edge) for edge in edges.collect()] == [
        {fingerprints[0], near_duplicate}
    ]


@pytest.mark.parametrize("rows", [0, 10**6, 10**9, 10**11])
def test_bounded_mask_set_tolerates_two_bit_differences_with_low_collision_rate(rows):
    masks = [mask % 2**64 for mask in simhash._block_masks(1, rows)]
    for i, j in combinations(range(64), 2):
        assert any(mask & (1 << i | 1 << j) == 0 for mask in masks)
    assert (
        len(masks) <= 21 and sum(rows / 2 ** mask.bit_count() for mask in masks) < 0.1
    )


def test_finds_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(200), 200)
    star = [(5000, leaf) for leaf in range(1000, 1300)]
    edges = create_local_df(
        spark, [*zip(chain, chain[1:]), *star, (7, 7)], "one bigint, other bigint"
    )
    expected = [(node, 0) for node in range(1, 200)] + [
        (n, 1000) for n in [*range(1001, 1300), 5000]
    ]
    assert has_same_rows(find_connected_components(edges), expected)


def test_assigns_group_to_every_edge_case_row(spark):
    groups = simhash.group_near_duplicates(make_edge_case_documents(spark)).select(
        "doc_id", "component_id"
    )
    component_ids = [1, 1, 1, 4, 5, 6, 6, 6, 0, 1, 0, -9, 10, 11]
    assert has_same_rows(
        groups, zip((doc_id for doc_id, _ in make_edge_case_rows()), component_ids)
    )


def test_drop_near_duplicates_keeps_one_unchanged_row_per_group(spark):
    docs = make_edge_case_documents(spark)
    deduplicated = simhash.drop_near_duplicates(docs).collect()
    assert sorted(row.doc_id for row in deduplicated) == [-9, 0, 1, 4, 5, 6, 6, 10, 11]
    assert set(deduplicated) <= set(docs.collect()) and len(set(deduplicated)) == len(
        deduplicated
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.group_near_duplicates(make_documents(spark, [])).isEmpty()
