"""Tests for the iterative graph operators against brute-force Python implementations."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from clickmill.operators.propagation import propagate_scores, page_rank
from clickmill.operators.reachability import (
    connected_components,
    reachable_from,
    shortest_paths,
)
from tests.frames import assert_same_rows, make_df

EDGES_SCHEMA = "source string, target string"
NODES = ["", *(f"n{i}" for i in range(39))]


def random_edges(count):
    """Generate edges, allowing self-loops, cycles and duplicates; the last nodes have no out-edges."""
    rng = random.Random(count)
    edges = [(rng.choice(NODES[:30]), rng.choice(NODES[:35])) for _ in range(count)]
    return edges + edges[:3]


def shuffled_chain():
    shuffled_nodes = random.Random(1).sample(NODES, len(NODES))
    return list(zip(shuffled_nodes, shuffled_nodes[1:]))


def hops_from(start, edges):
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        hops += 1
        frontier = {
            target for source, target in edges if source in frontier
        } - distances.keys()
        distances.update(dict.fromkeys(frontier, hops))
    return distances


GRAPHS = {
    "empty": [],
    "sparse": random_edges(25),
    "chain": shuffled_chain(),
    "hub": [("n5", node) for node in NODES] + random_edges(40),
}


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_reachable_from(spark, edges):
    start_nodes = ["n5", "", "n5", "unknown"]
    expected = set(start_nodes).union(
        *(hops_from(start, edges) for start in start_nodes)
    )
    nodes_df = make_df(spark, "node string", [(start,) for start in start_nodes])
    actual_df = reachable_from(nodes_df, make_df(spark, EDGES_SCHEMA, edges))
    assert_same_rows(actual_df, [(node,) for node in expected])


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_shortest_paths(spark, edges):
    expected = [
        (node, *target_and_hops)
        for node in NODES
        for target_and_hops in hops_from(node, edges).items()
    ]
    assert_same_rows(shortest_paths(make_df(spark, EDGES_SCHEMA, edges)), expected)


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_connected_components(spark, edges):
    undirected_edges = edges + [edge[::-1] for edge in edges]
    component_by_node = {
        node: min([node, *hops_from(node, undirected_edges)]) for node in NODES
    }
    expected = [
        (node, component)
        for node, component in component_by_node.items()
        if node != component
    ]
    assert_same_rows(
        connected_components(make_df(spark, EDGES_SCHEMA, edges)), expected
    )


@pytest.mark.parametrize("graph", ["empty", "hub"])
def test_page_rank_with_dangling_nodes_and_sharded_hub(spark, graph):
    edges = [(*edge, i % 4 + 1) for i, edge in enumerate(GRAPHS[graph])]
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight

    scores = dict.fromkeys(NODES, 1 / len(NODES))
    for _ in range(7):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        next_scores = dict.fromkeys(NODES, (0.15 + 0.85 * dangling_mass) / len(NODES))
        for source, target, weight in edges:
            next_scores[target] += 0.85 * scores[source] * weight / out_weights[source]
        scores = next_scores

    nodes_df = make_df(spark, "node string", [(node,) for node in NODES])
    edges_df = make_df(spark, f"{EDGES_SCHEMA}, weight bigint", edges)
    assert_same_rows(
        page_rank(nodes_df, edges_df, 7, 0.85, edges_per_shard=4), scores.items()
    )


def test_propagate_scores_with_sharded_hub(spark):
    edges = [(*edge, (i % 4 + 1) / 10) for i, edge in enumerate(GRAPHS["hub"])]
    base_scores = {node: i % 3 / 4 for i, node in enumerate(NODES, start=1)}

    scores = dict.fromkeys(NODES, 0.0)
    for _ in range(7):
        next_scores = dict(base_scores)
        for source, target, weight in edges:
            next_scores[target] += weight * scores[source]
        scores = next_scores

    nodes_df = make_df(spark, "node string, base double", base_scores.items())
    edges_df = make_df(spark, f"{EDGES_SCHEMA}, weight double", edges)
    assert_same_rows(
        propagate_scores(nodes_df, edges_df, 7, edges_per_shard=4).drop("base"),
        scores.items(),
    )
