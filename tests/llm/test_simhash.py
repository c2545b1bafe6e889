import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywright.llm.components import connected_components
from tallywright.llm.hamming_join import (
    cluster_by_hamming_distance,
    root_masks,
    find_spanning_edges,
)
from tallywright.llm.simhash import find_near_duplicates
from tallywright.session import settings as spark_settings
from tallywright.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_rows,
    documents,
    lower_ascii,
    generate_text,
)


def fingerprint(text: str | None) -> int:
    words = re.findall("[^ \t\n\v\f\r]+", lower_ascii(text))
    shingles = (
        [" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def brute_force_clusters(keys, max_distance: int) -> dict:
    return find_connected_components(
        keys,
        (
            (a, b)
            for a, b in combinations(keys, 2)
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


def generate_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate fingerprints by flipping bits of earlier ones, so many pairs fall near the Hamming distance threshold."""
    rng, keys = random.Random(seed), [0, 2**64 - 1]
    while len(keys) < count:
        keys.append(
            rng.choice(keys)
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 4, 5, 30]))
            )
        )
    return sorted(set(keys))


def test_near_duplicate_clusters_match_brute_force(spark, as_if_large):
    rows = [
        *EDGE_CASE_ROWS,
        *[(n, "a third of all rows") for n in range(500, 530)],
        (600, "A  THIRD of\tall rows"),
    ]
    for seed in range(3):
        words = generate_text(seed, 400).split()
        for step in range(15):
            words[step * 20] = "changed"
            rows.append((100 * seed + 50 - step, " ".join(words)))
    fingerprints = [fingerprint(text) for _, text in rows]
    clusters = brute_force_clusters(set(fingerprints), 4)
    assert max(map(len, clusters.values())) > 5

    def get_min_doc_id(key: int) -> int | None:
        ids = (
            doc_id
            for (doc_id, _), doc_key in zip(rows, fingerprints)
            if doc_key in clusters[key] and doc_id is not None
        )
        return min(ids, default=None)

    actual = find_near_duplicates(documents(spark, rows)).collect()
    assert count_rows(
        (doc_id, key % 2**64, component) for doc_id, key, component in actual
    ) == count_rows(
        (doc_id, key, get_min_doc_id(key))
        for (doc_id, _), key in zip(rows, fingerprints)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


@settings(deadline=None, max_examples=40, database=None)
@given(seed=st.integers(), count=st.integers(2, 150), distance=st.integers(0, 8))
def test_trie_clustering_matches_brute_force(seed, count, distance):
    groups = [
        generate_clustered_fingerprints(seed, count),
        [5],
        generate_clustered_fingerprints(seed + 1, count),
    ]
    keys = [key for group in groups for key in group]
    group_offsets = np.cumsum([0, len(groups[0]), 1])
    expected = [
        min(clusters[key])
        for group in groups
        for clusters in [brute_force_clusters(group, distance)]
        for key in group
    ]
    assert [
        keys[n]
        for n in cluster_by_hamming_distance(
            np.array(keys, np.uint64), group_offsets, distance
        )
    ] == expected


@pytest.mark.parametrize("max_task_rows", [100, 10_000])
def test_finds_pairs_for_any_split_of_differing_bits_between_halves(
    spark, max_task_rows
):
    rng, keys = random.Random(4), []
    for distance in (4, 5):
        for num_high_bits in [*range(distance + 1)] * 12:
            flipped_bits = [
                *rng.sample(range(50, 64), num_high_bits),
                *rng.sample(range(18, 32), distance - num_high_bits),
            ]
            keys += [
                key := rng.getrandbits(64),
                key ^ sum(1 << bit for bit in flipped_bits),
            ]
    keys = np.array(keys, np.uint64).view(np.int64).tolist()
    edges = find_spanning_edges(
        create_small_df(spark, [(key,) for key in keys], "fingerprint long"),
        4,
        max_task_rows,
    )
    assert find_connected_components(keys, edges.collect()) == brute_force_clusters(
        keys, 4
    )


@pytest.mark.parametrize("budget", [0, 1, 2])
def test_root_masks_have_bounded_width_and_colocate_every_close_pair(budget):
    assert root_masks(budget, 0) == [0]
    for partition_bits in range(1, 21):
        masks = [mask % 2**64 for mask in root_masks(budget, partition_bits)]
        assert all(
            partition_bits <= mask.bit_count() < partition_bits + 4
            and mask % 2**32 == 0
            for mask in masks
        )
        for bits in combinations(range(32, 64), budget):
            assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_splitting_oversized_trie_nodes_preserves_connectivity(spark):
    rng = random.Random(1)
    skewed_keys = {
        sum(rng.getrandbits(1) << bit for bit in range(3, 64, 6)) for _ in range(70)
    }
    keys = (
        np.array(
            sorted({*skewed_keys, *generate_clustered_fingerprints(2, 40)}), np.uint64
        )
        .view(np.int64)
        .tolist()
    )
    fingerprints = create_small_df(spark, [(key,) for key in keys], "fingerprint long")
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        edges = find_spanning_edges(fingerprints, 1, max_task_rows=24).collect()
    assert edges and find_connected_components(keys, edges) == brute_force_clusters(
        keys, 1
    )


def test_connected_components_labels_chain_and_star_with_min_node(spark):
    chain = random.Random(3).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, n) for n in range(100, 140)],
        (100, 500),
        (7000, 7000),
    ]
    roots = connected_components(create_small_df(spark, edges, "one long, other long"))
    assert count_rows(roots) == count_rows(
        [
            *[(n, -20) for n in range(-19, 20)],
            *[(n, 100) for n in (*range(101, 140), 500)],
        ]
    )
