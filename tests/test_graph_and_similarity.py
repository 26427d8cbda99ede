"""Test connected components, shortest distances and similarity matching against brute-force results."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, product

import pytest

from tallymill.operators import graph, similarity
from tallymill.operators.graph import connected_components, bipartite_shortest_distances
from tests.support import NO_BROADCAST_OR_COALESCE_CONF, collect_multiset, settings


def collect_components(spark, edges):
    components = defaultdict(list)
    for node, label in connected_components(
        spark.createDataFrame(edges, "node long, neighbour long")
    ).collect():
        components[label].append(node)
    assert all(label in nodes for label, nodes in components.items())
    return sorted(sorted(nodes) for nodes in components.values())


def test_connected_components_on_random_graph(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [
        (999, 999)
    ]
    components = []
    for edge in map(set, edges):
        components = [c for c in components if not c & edge] + [
            edge.union(*(c for c in components if c & edge))
        ]
    assert collect_components(spark, edges * 2) == sorted(map(sorted, components))


def test_connected_components_on_long_path_and_star_graphs(spark):
    path_edges = [(node, node + 1) for node in range(2000)]
    star_edges = [(-1, -node) for node in range(2, 20_000)]
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        assert collect_components(spark, path_edges + star_edges) == [
            list(range(-19_999, 0)),
            list(range(2001)),
        ]


def test_connected_components_on_isolated_nodes(spark):
    assert collect_components(spark, [(1, 1), (1, 1), (2, 2)]) == [[1], [2]]


def test_shortest_distances_on_long_path_graph(spark):
    rows = [(team, f"m{team + offset}") for team in range(2000) for offset in (0, 1)]
    distances_df = bipartite_shortest_distances(
        spark.createDataFrame(rows, "team long, member string"), "m0"
    )
    assert collect_multiset(distances_df) == {(f"m{i}", i): 1 for i in range(2001)}
    assert (
        distances_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2
    )


@pytest.mark.parametrize(
    ("start", "tail"), [("m0", 1000), ("m0", 12), ("nobody", 1000)]
)
def test_shortest_distances_match_breadth_first_search(spark, monkeypatch, start, tail):
    monkeypatch.setattr(graph, "TAIL_MEMBERSHIPS", tail)
    monkeypatch.setattr(graph, "STEPS_BETWEEN_PRUNING", 2)
    rng = random.Random(4)
    teams = [{f"m{i}", f"m{i + 1}", f"m{i + rng.randint(0, 3)}"} for i in range(20)]
    teams += [{"x", "y"}, {"z"}, teams[0]]
    expected = dict.fromkeys(set().union(*teams))
    frontier, distance = {start} & set(expected), 0
    while frontier:
        expected |= dict.fromkeys(frontier, distance)
        frontier = {
            member
            for team in teams
            if team & frontier
            for member in team
            if expected[member] is None
        }
        distance += 1

    rows = [(team, member) for team, members in enumerate(teams) for member in members]
    distances_df = bipartite_shortest_distances(
        spark.createDataFrame(rows, "team long, member string"), start
    )
    assert collect_multiset(distances_df) == dict.fromkeys(expected.items(), 1)


@pytest.mark.parametrize(
    ("threshold", "min_shared", "largest_sorted", "block"),
    [
        (Fraction(1, 2), 3, 100, 1000),
        (Fraction(1, 2), 3, 4, 3),
        (Fraction(1, 5), 1, 100, 10),
        (Fraction(1), 1, 6, 2),
    ],
)
def test_find_similar_sets_matches_brute_force_jaccard(
    spark, monkeypatch, threshold, min_shared, largest_sorted, block
):
    monkeypatch.setattr(similarity, "LARGEST_SORTED_SET", largest_sorted)
    monkeypatch.setattr(similarity, "ROWS_PER_BLOCK", block)
    rng = random.Random(5)
    sets = [
        {int(rng.paretovariate(0.6)) for _ in range(rng.randint(1, 14))}
        for _ in range(250)
    ]
    sets += sets[:10] + [set(range(150)), set(range(50, 200)), set(range(51, 201))]
    expected = {
        (id_a, id_b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b)): 1
        for (id_a, set_a), (id_b, set_b) in combinations(enumerate(sets), 2)
        if len(set_a & set_b) >= max(min_shared, threshold * len(set_a | set_b))
    }
    rows = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    memberships_df = spark.createDataFrame(rows * 2, "set_id long, member long")
    assert expected
    assert (
        collect_multiset(
            similarity.find_similar_sets(memberships_df, threshold, min_shared)
        )
        == expected
    )


def test_names_share_a_fuzzy_match_key_iff_one_edit_apart(spark):
    def generate_single_edits(name):
        splits = [(name[:i], name[i:]) for i in range(len(name) + 1)]
        edits = {
            head + letter + tail[skip:]
            for head, tail in splits
            for letter in ("", *"abé")
            for skip in (0, 1)
        }
        return edits | {head + tail[:2][::-1] + tail[2:] for head, tail in splits}

    names = [
        "".join(letters)
        for length in range(5)
        for letters in product("abé", repeat=length)
    ]
    names_df = spark.createDataFrame(zip(names, names), "node string, name string")
    match_keys = defaultdict(set)
    for name, match_key, _ in similarity.build_fuzzy_match_keys(names_df).collect():
        match_keys[name].add(match_key)
    for left, right in combinations(names, 2):
        assert bool(match_keys[left] & match_keys[right]) == (
            right in generate_single_edits(left)
        ), (left, right)
