"""Test SimHash fingerprints, BK-trees and connected components against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from feverline.llm import bk_tree, queries
from feverline.llm.components import connected_components
from feverline.llm.simhash import (
    SimHash,
    block_masks,
    drop_near_duplicates,
    refine_masks,
    find_near_duplicates,
    find_spanning_edges,
)
from tests.compare import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, in_order, split_words


def fingerprint(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def cluster_by_hamming_distance(values) -> dict:
    return find_connected_components(
        values,
        (
            (a, b)
            for a, b in combinations(set(values), 2)
            if ((a ^ b) % 2**64).bit_count() <= 3
        ),
    )


def expected_clusters(texts) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in texts]
    clusters = cluster_by_hamming_distance([value for _, value in fingerprints])
    rows_with_id = [row for row in fingerprints if row[0] is not None]
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other_value in rows_with_id
                    if other_value in clusters[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


@settings(deadline=None, derandomize=True)
@given(
    st.sets(st.integers(0, 1023) | st.integers(0, 2**64 - 1), min_size=1),
    st.integers(0, 5),
)
def test_bk_tree_radius_search_matches_brute_force(fingerprints, radius):
    values = np.array(list(fingerprints), np.uint64)
    probes = np.concatenate([values, values ^ np.uint64(5)])
    batches = bk_tree.search_within_radius(
        values, bk_tree.build_bk_tree(values), probes, radius
    )
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ values) <= radius)
    assert sorted(pair for batch in batches for pair in zip(*batch)) == sorted(
        zip(*expected)
    )


@pytest.mark.parametrize(
    ("shards", "masks"), [(1, 4), (2**16, 4), (2**20, 10), (2**28, 20)]
)
def test_block_masks_tolerate_any_three_bit_flips(shards, masks):
    actual_masks = block_masks(3, shards)
    assert len(actual_masks) == masks
    assert all(
        any(not mask & sum(1 << bit for bit in bits) for mask in actual_masks)
        for bits in combinations(range(64), 3)
    )


@pytest.mark.parametrize("broadcast_nodes", [10_000, 100])
def test_splitting_hot_shards_preserves_connectivity(spark, capsys, broadcast_nodes):
    rng = random.Random(1)
    values = {-(2**63) + rng.getrandbits(12) for _ in range(400)}
    for _ in range(60):
        value = rng.getrandbits(63)
        for _ in range(8):
            value ^= sum(1 << bit for bit in rng.sample(range(63), rng.choice([3, 4])))
            values.add(value)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges_df = find_spanning_edges(
        fingerprints_df,
        SimHash(shard_size=16, tree_size=32, broadcast_nodes=broadcast_nodes),
    )
    edges_df.explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == (
        broadcast_nodes > len(values)
    )
    edges = to_sorted_tuples(edges_df)
    assert find_connected_components(values, edges) == cluster_by_hamming_distance(
        values
    )
    assert len(edges) < 6 * len(values)


@pytest.mark.parametrize("mask", [*block_masks(3, 1), -8])
def test_refined_masks_tolerate_any_three_unmasked_bit_flips(mask):
    refined_masks = refine_masks(mask, 3)
    unmasked_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    assert all(refined & mask == mask for refined in refined_masks)
    assert all(
        any(not refined & sum(bits) for refined in refined_masks)
        for bits in combinations(unmasked_bits, 3)
    )


def test_repartitioning_oversized_shard_preserves_connectivity(spark, capsys):
    # All fingerprints collide under the first mask, and many edges can only be found with that mask.
    rng = random.Random(3)
    unmasked_bits = [1 << bit for bit in range(63) if bit % 4]
    values = set()
    for _ in range(300):
        value = sum(rng.sample(unmasked_bits, 24))
        for _ in range(5):
            value ^= sum(rng.sample(unmasked_bits, rng.choice([3, 4])))
            values.add(value)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges_df = find_spanning_edges(
        fingerprints_df, SimHash(shard_size=16, tree_size=64, broadcast_nodes=200)
    )
    edges_df.explain()
    assert (
        "BroadcastExchange" in capsys.readouterr().out
    ), "Few trees should be left that other probes must visit"
    assert find_connected_components(
        values, to_sorted_tuples(edges_df)
    ) == cluster_by_hamming_distance(values)


def test_split_with_empty_trees_preserves_connectivity(spark):
    values = range(0, 240, 7)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    assert find_connected_components(
        values,
        to_sorted_tuples(find_spanning_edges(fingerprints_df, SimHash(tree_size=1))),
    ) == cluster_by_hamming_distance(values)


def test_connected_components_handles_long_path_star_and_degenerate_edges(spark):
    path = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(500, 700)),
        (7, 7),
        (None, 3),
        (-1, -5),
        (-5, -1),
    ]
    expected = {
        **dict.fromkeys(range(1, 100), 0),
        **dict.fromkeys([*range(501, 700), 900], 500),
        -1: -5,
    }
    assert to_sorted_tuples(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ) == sorted(expected.items())


def test_find_near_duplicates_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    actual = [
        (doc_id, value % 2**64, component)
        for doc_id, value, component in find_near_duplicates(odd_docs).collect()
    ]
    assert in_order(actual) == in_order(expected_clusters(EDGE_CASE_TEXTS))
    assert find_near_duplicates(no_docs).isEmpty()


def test_drop_near_duplicates_keeps_one_full_row_per_component(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert [doc_id for (doc_id,) in to_sorted_tuples(deduplicated_df, "doc_id")] == [
        None,
        -(2**62),
        1,
        4,
        5,
        6,
        8,
        8,
        9,
        2**62,
    ]


def test_sample_document_clusters_match_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (doc_id, f"{value:016x}", component)
        for doc_id, value, component in expected_clusters(sample_texts)
    ]
    assert to_sorted_tuples(
        queries.find_near_duplicate_documents(spark, sample_dir)
    ) == in_order(expected)
