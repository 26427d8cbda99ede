"""Test Order MinHash and banded alignment against full dynamic programming over all pairs."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import near_duplicates, order_minhash
from tallymill.llm.components import label_components
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    generate_words,
    find_component_roots,
    with_clashing_columns,
    split_words,
)


def lcs_length(a, b):
    row, b = np.zeros(len(b) + 1, int), np.array(b)
    for item in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == item)))
    return row[-1]


def is_similar(a, b):
    if 9 * (Counter(a) & Counter(b)).total() < 4 * (len(a) + len(b)):
        return False
    return 9 * lcs_length(a, b) >= 4 * (len(a) + len(b))


def shingles(text):
    words = split_words((text or "").lower())
    return [
        hash(tuple(words[start : start + 5])) for start in range(max(1, len(words) - 4))
    ]


def apply_random_edits(words, n_edits, seed):
    rng, words = random.Random(seed), list(words)
    for edit in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"edit{seed}x{edit}"] * rng.randint(
            0, 1
        )
    return words


@settings(deadline=None, database=None, max_examples=300)
@given(*[st.lists(st.integers(0, 2), min_size=1, max_size=14)] * 2)
def test_similarity_check_matches_reference(a, b):
    assert order_minhash.are_similar(np.uint32(a), np.uint32(b), 0.8) == is_similar(
        a, b
    )


@pytest.mark.parametrize("seed", range(6))
def test_banded_lcs_is_exact_when_length_meets_threshold(seed):
    rng = np.random.default_rng(seed)
    source = rng.integers(0, 4, 900 + 100 * seed)
    a, b = (source[rng.random(len(source)) > 0.1][offset:] for offset in (0, 60 * seed))
    expected_length = int(lcs_length(a, b))
    for left, right in (a, b), (b, a):
        assert (
            order_minhash.banded_lcs_length(left, right, expected_length)
            == expected_length
        )
        assert (
            order_minhash.banded_lcs_length(left, right, expected_length + 1)
            <= expected_length
        )


def test_sketches_are_sensitive_to_order_and_repetition():
    def collision_rate(a, b):
        return np.mean(
            order_minhash.compute_sketches(np.uint32(a), 2000, 4)
            == order_minhash.compute_sketches(np.uint32(b), 2000, 4)
        )

    tokens = np.arange(900)
    assert collision_rate(tokens, tokens + 100) == pytest.approx(0.8**4, abs=0.04)
    assert collision_rate(tokens, np.roll(tokens, 450)) == pytest.approx(
        2 * 0.5**4, abs=0.03
    )
    assert collision_rate(tokens, tokens[::-1]) == 0
    assert collision_rate(tokens[:9], np.tile(tokens[:9], 100)) < 0.01


@pytest.fixture(scope="module")
def corpus():
    passage = generate_words("passage", 70)
    original = generate_words("origin", 150)
    chain = generate_words("chain", 200)
    texts = [
        *(apply_random_edits(original, seed % 9, seed) for seed in range(70)),
        *(generate_words(seed, 2 + seed % 25) + passage for seed in range(50)),
        *(
            apply_random_edits(generate_words(seed, 2 + seed % 25) + passage, 1, seed)
            for seed in range(10, 25)
        ),
        *(chain[start : start + 100] for start in range(0, 100, 9)),
        *(generate_words(f"alone {seed}", 40) for seed in range(20)),
        original[75:] + original[:75],
    ]
    texts = [" ".join(words) for words in texts] + [
        "\n".join(original).upper(),
        None,
        "",
        " ",
        "a b",
        "A  b",
        "b a",
    ]
    sequences = [shingles(text) for text in texts]
    edges = (
        pair
        for pair in combinations(range(len(texts)), 2)
        if is_similar(*(sequences[i] for i in pair))
    )
    return texts, find_component_roots(len(texts), edges)


@pytest.mark.parametrize("block_size", [1024, 3])
def test_clusters_match_all_pairs_reference(spark, corpus, block_size):
    texts, expected = corpus
    clusters_df = near_duplicates.cluster_documents(
        documents(spark, texts), near_duplicates.MinHashConfig(block_size=block_size)
    )
    assert sorted(clusters_df.collect()) == [
        (doc_id, root, doc_id == root) for doc_id, root in enumerate(expected)
    ]
    assert 40 < len(set(expected)) < 120


def test_deduplication_keeps_one_row_per_cluster(spark):
    short_a, short_b, long_text = (
        generate_words(seed, size) for seed, size in enumerate((30, 30, 150_000))
    )
    texts = [
        short_a,
        short_a,
        short_a,
        short_b,
        short_b,
        long_text,
        apply_random_edits(long_text, 500, 1),
        generate_words("same id", 30),
    ]
    docs = documents(
        spark,
        [*map(" ".join, texts), None],
        doc_id=[None, 5, 5, None, None, 8, 7, 5, 9],
    )
    rows = near_duplicates.deduplicate_documents(with_clashing_columns(docs)).collect()
    assert Counter(row.doc_id for row in rows) == {5: 2, None: 1, 7: 1, 9: 1}
    assert_clashing_columns_preserved(rows)


def test_connected_components_merge_across_tasks(spark):
    edges = [(node, node + 1) for node in range(59) if node != 29] + [
        (100, node) for node in range(101, 140)
    ]
    labels = label_components(
        spark.createDataFrame(edges, "node long, neighbour long"), links_per_task=20
    ).collect()
    assert sorted(Counter(row.component for row in labels).values()) == [30, 30, 40]
