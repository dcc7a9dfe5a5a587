"""Tests for the graph operators against brute-force reference implementations."""

import random
from itertools import pairwise

import numpy as np
import pytest

from tallyhouse.operators.graph import page_rank, shortest_paths_to, strong_components
from tallyhouse.plans.flights import network, queries
from tallyhouse.sources.tables import read_table
from tests.compare import assert_rows, collect_sorted_rows

LINK_SCHEMA = "src string, dst string, weight bigint"


def path(*nodes):
    return set(pairwise(nodes))


def make_node_names(prefix, n):
    return [f"{prefix}{number:03d}" for number in range(n)]


def tangle():
    rng = random.Random(3)
    nodes = ["hub", *make_node_names("n", 70)]
    return {tuple(rng.sample(nodes, 2)) for _ in range(120)}


def long_chains_and_rings():
    bidirectional_chain = ["hub", *make_node_names("t", 300)]
    return (
        path(*make_node_names("in", 500), "hub", *make_node_names("out", 100))
        | path(*bidirectional_chain)
        | path(*reversed(bidirectional_chain))
        | path("hub", *make_node_names("loop", 200), "hub")
        | path(*make_node_names("ring", 64), "ring000")
        | path("x", "y", "x")
    )


@pytest.fixture(params=[tangle, long_chains_and_rings])
def links(request):
    pairs = sorted(request.param())
    return [
        (src, dst, 1 + len(src) * index % 7) for index, (src, dst) in enumerate(pairs)
    ]


def distances(links):
    """Return the minimum hop count from each node to every reachable node, using BFS."""
    adjacency = {node: [] for link in links for node in link[:2]}
    for src, dst, _ in links:
        adjacency[src].append(dst)
    hops_by_source = {}
    for source in adjacency:
        hops, queue = {source: 0}, [source]
        for node in queue:
            unvisited = [
                neighbour for neighbour in adjacency[node] if neighbour not in hops
            ]
            hops |= dict.fromkeys(unvisited, hops[node] + 1)
            queue += unvisited
        hops_by_source[source] = hops
    return hops_by_source


def exact_page_rank(links):
    index = {
        node: i for i, node in enumerate({node for link in links for node in link[:2]})
    }
    weights = np.zeros((len(index), len(index)))
    for src, dst, weight in links:
        weights[index[dst], index[src]] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = len(index) * (
        np.eye(len(index)) - 0.85 * weights / weights.sum(axis=0)
    )
    return dict(zip(index, np.linalg.solve(coefficients, np.full(len(index), 0.15))))


def test_page_rank(frame, links):
    scores = dict(collect_sorted_rows(page_rank(frame(links, LINK_SCHEMA))))
    assert scores == pytest.approx(exact_page_rank(links), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_shortest_paths(frame, links):
    hops_to_hub = {node: hops.get("hub") for node, hops in distances(links).items()}
    expected = []
    for node, hops in hops_to_hub.items():
        next_hops = [
            dst
            for src, dst, _ in links
            if hops and src == node and hops_to_hub[dst] == hops - 1
        ]
        expected.append((node, hops, min(next_hops, default=None)))
    assert_rows(shortest_paths_to(frame(links, LINK_SCHEMA), "hub"), expected)


def test_shortest_paths_are_null_for_unknown_target(frame):
    paths_df = shortest_paths_to(frame([("a", "b", 1)], LINK_SCHEMA), "hub")
    assert_rows(paths_df, [("a", None, None), ("b", None, None)])


def test_strong_components(frame, links):
    reachable = distances(links)
    components = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    expected = [
        (node, min(component), len(component)) for node, component in components.items()
    ]
    assert_rows(strong_components(frame(links, LINK_SCHEMA)), expected)


def test_airport_hub_scores(spark, data_dir):
    links = collect_sorted_rows(
        network.build_route_links(read_table(spark, data_dir, "flights"))
    )
    scores = dict(collect_sorted_rows(queries.airport_hub_scores(spark, data_dir)))
    assert scores == pytest.approx(exact_page_rank(links), rel=1e-3)
