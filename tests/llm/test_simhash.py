"""Tests for the trie self-join, connected components and near duplicates against an all-pairs reference."""

import random

import pytest

from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import read_texts
from threadmood.llm import hamming_join, queries
from threadmood.llm.components import connected_components
from threadmood.sources.files import create_small_dataframe


def generate_clustered_fingerprints(count):
    """Generate random walks of up to six bit flips per step, so many pairs are near the distance threshold."""
    rng = random.Random(count)
    values = [0, 2**64 - 1, 2**63]
    while len(set(values)) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        values.append(
            rng.choice(values) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    return dict(enumerate(set(values)))


def compute_linked_components(spark, fingerprints, distance, **options):
    signed_rows = [
        (node, (value + 2**63) % 2**64 - 2**63) for node, value in fingerprints.items()
    ]
    fingerprints_df = create_small_dataframe(
        spark, signed_rows, "node long, fingerprint long"
    )
    edges = hamming_join.find_hamming_edges(
        fingerprints_df, distance, **options
    ).collect()
    return plain.components(fingerprints, edges), len(edges)


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_trie_join_components_match_all_pairs_reference(spark, distance):
    fingerprints = generate_clustered_fingerprints(1_500)
    components, _ = compute_linked_components(spark, fingerprints, distance)
    assert components == plain.hamming_components(fingerprints, distance)


def test_higher_block_count_produces_same_components(spark, monkeypatch):
    monkeypatch.setattr(hamming_join, "_block_count", lambda count, distance: 7)
    fingerprints = generate_clustered_fingerprints(600)
    assert compute_linked_components(spark, fingerprints, 4)[
        0
    ] == plain.hamming_components(fingerprints, 4)


def test_skewed_subtries_are_split_across_tasks(spark):
    rng = random.Random(2)
    # These fingerprints differ only in their highest 12 bits.
    fingerprints = dict(enumerate({rng.getrandbits(12) << 52 | 5 for _ in range(60)}))
    components, _ = compute_linked_components(spark, fingerprints, 2, pair_size=30)
    assert components == plain.hamming_components(fingerprints, 2)


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    fingerprints = dict(
        enumerate({1 << a | 1 << b for a in range(64) for b in range(64)})
    )
    components, edge_count = compute_linked_components(spark, fingerprints, 4)
    assert set(components.values()) == {0} and edge_count < 5 * len(fingerprints)


def test_components_are_merged_across_tasks(spark):
    nodes = random.Random(1).sample(range(-500, 500), 400)
    path_edges = zip(nodes[:60], nodes[1:60])
    star_edges = ((nodes[60], node) for node in nodes[61:300])
    edges = [
        (max(edge), min(edge))
        for edge in (*path_edges, *star_edges, *zip(nodes[300::2], nodes[301::2]))
    ]
    edges_df = create_small_dataframe(spark, edges * 2, "node long, root long")
    expected = [
        row for row in plain.components(nodes, edges).items() if row[0] != row[1]
    ]
    assert_same_rows(
        connected_components(edges_df, links_per_task=100).collect(), expected
    )


def test_sample_corpus_matches_all_pairs_reference(spark, sample_corpus):
    actual = queries.simhash_components(spark, sample_corpus).collect()
    assert_same_rows(actual, plain.simhash_groups(read_texts(sample_corpus)))
