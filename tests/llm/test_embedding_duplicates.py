"""Test forest-based near-duplicate detection against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from tallymill.llm import embedding_duplicates
from tallymill.llm.embedding_duplicates import (
    ForestConfig,
    find_leaves,
    cluster_embeddings,
)
from tests.llm.support import find_component_roots, table, with_clashing_columns


def embeddings(spark, rows):
    return table(
        spark,
        "embeddings",
        ({"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows),
    )


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_duplicates(vectors):
    adjacency = unit(vectors.astype(float)) @ unit(vectors.astype(float)).T >= 0.95
    roots = find_component_roots(len(vectors), zip(*np.nonzero(adjacency)))
    return [
        (vec_id, adjacency[vec_id].sum() - 1, root, root == vec_id)
        for vec_id, root in enumerate(roots)
    ]


def test_neighbour_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(200, 16))
    noisy = np.repeat(centres[:30], 3, axis=0) + rng.normal(scale=0.22, size=(90, 16))
    cluster = centres[30] + rng.normal(scale=0.2, size=(160, 16))
    vectors = np.vstack(
        [centres, noisy, cluster, np.repeat(noisy[:2], 40, axis=0), 3 * centres[40:45]]
    ).astype(np.float32)
    rows = cluster_embeddings(
        embeddings(spark, enumerate(vectors)),
        ForestConfig(recall=0.999999, leaf_size=24),
    ).collect()
    assert sorted(rows) == brute_force_duplicates(vectors)


def test_dense_clusters_are_counted_exactly_without_all_pairs_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    centres = unit(rng.normal(size=(12, 16)))
    clusters = [
        centres[0] + rng.normal(scale=scale, size=(size, 16))
        for scale, size in ((0.02, 700), (0.06, 20))
    ]
    # Place the second cluster opposite the first so that even this test's shallow trees separate them.
    clusters.append(-centres[0] + rng.normal(scale=0.01, size=(300, 16)))
    vectors = np.vstack([*clusters, clusters[0][:5], centres]).astype(np.float32)

    assign_to_cells = embedding_duplicates._deal_to_cells
    assignment_counts = Counter()

    def assign_and_count(*args):
        for cells in assign_to_cells(*args):
            assignment_counts.update(
                (bytes(node), leaf)
                for node, leaf in cells.select("node", "leaf").collect()
            )
            yield cells

    monkeypatch.setattr(embedding_duplicates, "_deal_to_cells", assign_and_count)
    monkeypatch.setattr(ForestConfig, "shape", lambda *_: (6, 2))
    rows = cluster_embeddings(
        embeddings(spark, enumerate(vectors)), ForestConfig(spill=0.4, leaf_size=12)
    ).collect()
    assert sorted(rows) == brute_force_duplicates(vectors)
    # Comparing all block pairs would replicate each vector in the larger cluster to at least 30 cells per leaf.
    assert assignment_counts.total() < 15 * len(assignment_counts)


@pytest.mark.parametrize("n_vectors", [10**4, 10**9])
def test_meets_target_recall_at_similarity_threshold(n_vectors):
    rng = np.random.default_rng(1)
    config = ForestConfig(recall=0.95)
    left = unit(rng.normal(size=(600, 32)))
    noise = rng.normal(size=(600, 32))
    right = 0.95 * left + math.sqrt(1 - 0.95**2) * unit(
        noise - left * (noise * left).sum(axis=1, keepdims=True)
    )
    leaves = (
        find_leaves(vectors, *config.shape(n_vectors, 0.0), config.spill)
        for vectors in (left, right)
    )
    assert np.mean([len(np.intersect1d(*pair)) > 0 for pair in zip(*leaves)]) > 0.93


def test_handles_edge_case_vectors(spark):
    invalid = [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]]
    rows = [
        *enumerate(invalid * 2),
        (20, [1, 0]),
        (20, [1, 0]),
        (None, [3e38, 0]),
        (21, [1, 0, 0]),
        (22, [-1, 0]),
    ]
    rows += [(30, [0, 1e-40]), (31, [0.32, 1]), (32, [-0.33, 1]), (None, None)]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(12), 21, 22, 32, None)
    ] + [(20, 2, 20, True)] * 2
    expected += [(None, 2, 20, False), (30, 1, 30, True), (31, 1, 30, False)]
    assert Counter(
        cluster_embeddings(with_clashing_columns(embeddings(spark, rows))).collect()
    ) == Counter(expected)
