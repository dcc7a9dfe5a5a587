"""Test graph search and the pivot index against a brute-force pairwise comparison."""

from collections import defaultdict
from dataclasses import replace
from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.graph_search import search_brute_force, search_graph
from tallyhouse.llm.neighbour_graph import build_neighbour_graph
from tallyhouse.llm.pivot_index import PivotIndex, embedding_duplicate_groups
from tallyhouse.llm.search_recall import (
    measure_recall,
    search_with_recall,
    compute_ground_truth_scores,
)
from tests.compare import assert_rows
from tests.llm.samples import (
    VECTOR_SCHEMA,
    compute_component_ids,
    with_conflicting_columns,
)

INVALID_VECTORS = [None, [], [0, 0], [1, None], [nan, 1], [inf, 1], [1, 0, 0]]


@pytest.fixture
def table(frame):
    return lambda rows: with_conflicting_columns(frame(rows, VECTOR_SCHEMA))


def compute_cosine_matrix(vectors):
    vectors = np.array(vectors, np.float32).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))


def compute_recall(result_df, cosines, query_ids):
    """Return recall@5 after asserting that scores and ranks are correct."""
    neighbours = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(result_df.collect()):
        neighbours[query_id].append(vec_id)
        assert rank == len(neighbours[query_id])
        assert score == pytest.approx(cosines[query_id, vec_id], abs=1e-12)
    assert {i: len(ids) for i, ids in neighbours.items()} == dict.fromkeys(query_ids, 5)
    assert all(
        (np.diff(cosines[i, ids]) <= 1e-12).all() for i, ids in neighbours.items()
    )
    return np.mean(
        [np.isin(ids, np.argsort(-cosines[i])[:5]) for i, ids in neighbours.items()]
    )


def expected_duplicate_groups(vectors, labels):
    adjacency = (compute_cosine_matrix(vectors) >= 0.98) & np.equal.outer(
        labels, labels
    )
    roots = compute_component_ids(range(len(labels)), np.argwhere(adjacency).tolist())
    return [(i, int(adjacency[i].sum()), roots[i], roots[i] == i) for i in roots]


def test_queries_match_brute_force_on_sample_data(spark, sample_dir):
    sample = (
        pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id").to_pydict()
    )
    assert sample["vec_id"] == list(range(len(sample["vec_id"])))
    result_df = queries.nearest_neighbours(spark, sample_dir)
    assert (
        compute_recall(
            result_df,
            compute_cosine_matrix(sample["embedding"]),
            sample["vec_id"][::50],
        )
        >= 0.9
    )
    expected = expected_duplicate_groups(sample["embedding"], sample["label"])
    assert_rows(queries.embedding_duplicates(spark, sample_dir), expected)


def test_nn_descent_and_held_out_queries_have_high_recall(table):
    vectors = np.random.default_rng(0).normal(size=(3060, 12))
    cosines = compute_cosine_matrix(vectors)
    rows = [(i, vec, 0) for i, vec in enumerate(vectors.tolist())]
    cosines[:, 3000:] = -9
    graph = build_neighbour_graph(table(rows[:3000]), degree=10)
    adjacency = dict(graph.links.collect())
    assert len(adjacency) == 3000 and max(map(len, adjacency.values())) <= 20
    assert (
        np.mean([np.isin(np.argsort(-cosines[i])[:5], adjacency[i]) for i in adjacency])
        >= 0.9
    )
    result_df = search_graph(graph, table(rows[3000:]), beam_width=32)
    assert compute_recall(result_df, cosines, range(3000, 3060)) >= 0.9


def test_search_widens_beam_when_recall_is_low(table):
    vectors = np.random.default_rng(1).normal(size=(2040, 32))
    cosines = compute_cosine_matrix(vectors)
    rows = [(i, vec, 0) for i, vec in enumerate(vectors.tolist())]
    cosines[:, 2000:] = -9
    graph = build_neighbour_graph(table(rows[:2000]), degree=7)
    query_df = table(rows[2000:])
    narrow_df = search_graph(graph, query_df, beam_width=24)
    recall = compute_recall(narrow_df, cosines, range(2000, 2040))
    assert recall < 0.9
    assert measure_recall(
        narrow_df, compute_ground_truth_scores(graph, query_df, 5, 40)
    ) == pytest.approx(recall)
    widened_df = search_with_recall(graph, query_df, min_recall=0.9, beam_width=24)
    assert compute_recall(widened_df, cosines, range(2000, 2040)) >= 0.9

    no_edges_df = search_with_recall(
        replace(graph, links=graph.links.limit(0)), query_df
    )
    assert compute_recall(no_edges_df, cosines, range(2000, 2040)) == 1


def test_search_has_high_recall_in_large_near_duplicate_clusters(table):
    # Synthetic vectors: a third at pairwise cosine similarity 0.9999, and a third at 0.999999.
    vectors = np.random.default_rng(2).normal(size=(3600, 64))
    vectors[1200:2400] = vectors[0] + 0.01 * vectors[1200:2400]
    vectors[2400:] = vectors[1] + 0.001 * vectors[2400:]
    df = table([(i, vec, 0) for i, vec in enumerate(vectors.tolist())])
    result_df = search_graph(build_neighbour_graph(df), df.filter("vec_id % 30 = 0"))
    cosines = compute_cosine_matrix(vectors)
    recalls = []
    for start in (0, 1200, 2400):
        ids = range(start, start + 1200, 30)
        recalls.append(
            compute_recall(
                result_df.filter(result_df.query_id.isin(*ids)), cosines, ids
            )
        )
    assert min(recalls) >= 0.95, recalls


def test_spark_job_count_is_bounded_and_all_shards_are_searched(spark, table):
    # Synthetic vectors in 60 tight clusters, so the graph has no edges between clusters.
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(60, 24)).repeat(150, axis=0) + 0.05 * rng.normal(
        size=(9000, 24)
    )
    df = table([(i, vec, 0) for i, vec in enumerate(vectors.tolist())])
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    graph = build_neighbour_graph(df, degree=12)
    result_df = search_graph(graph, df.filter("vec_id % 50 = 0"))
    assert 0 < len(set(tracker.getJobIdsForGroup()) - previous_job_ids) <= 25
    assert graph.n_shards == 3 and graph.links.count() == 9000
    assert (
        compute_recall(result_df, compute_cosine_matrix(vectors), range(0, 9000, 50))
        >= 0.98
    )


def test_exact_search_over_many_blocks(table):
    vectors = 1 + 1e-4 * np.random.default_rng(3).normal(size=(200, 8))
    df = table([(i, vec, 0) for i, vec in enumerate(vectors.tolist())])
    result_df = search_brute_force(
        build_neighbour_graph(df, max_steps=1), df, block_components=32
    )
    assert compute_recall(result_df, compute_cosine_matrix(vectors), range(200)) == 1


def test_search_handles_ties_and_invalid_rows(table):
    rows = [(i, [1, 0], None) for i in range(100, 400)] + [
        (1, [0, 1], 0),
        (2, [2, 0], 0),
    ] * 2
    rows += [
        (None, [1, 0], 0),
        *[(10 + i, vec, 0) for i, vec in enumerate(INVALID_VECTORS)],
    ]
    graph = build_neighbour_graph(table(rows))
    result_df = search_graph(
        graph, table(rows).filter("vec_id <= 100 AND vec_id != 2"), k=2
    )
    assert_rows(
        result_df,
        [(1, 1, 2, 0.0), (1, 2, 100, 0.0), (100, 1, 2, 1.0), (100, 2, 101, 1.0)],
    )
    exact_df = search_brute_force(
        graph, table(rows).filter("vec_id <= 100 AND vec_id != 2"), k=2
    )
    assert_rows(exact_df, result_df.collect())
    ground_truth = compute_ground_truth_scores(
        graph, table(rows).filter("vec_id <= 100 AND vec_id != 2"), 2, 10
    )
    assert (
        ground_truth == {1: [0.0, 0.0], 100: [1.0, 1.0]}
        and measure_recall(result_df, ground_truth) == 1
    )


@pytest.mark.parametrize("n_rows", [0, 2])
def test_search_with_fewer_than_k_rows(table, n_rows):
    df = table([(i, [3, 4], 0) for i in range(n_rows)])
    result_df = search_graph(build_neighbour_graph(df), df)
    assert_rows(result_df, [(i, 1, 1 - i, 1.0) for i in range(n_rows)])


def test_duplicate_groups_handle_dense_clusters_chains_and_borderline_pairs(table):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(600, 32))
    angles = np.arange(12)[:, None] * 0.15
    vectors = np.concatenate(
        [
            base_vectors,
            base_vectors[:200] + 0.2 * rng.normal(size=(200, 32)),
            base_vectors[0] + 0.13 * rng.normal(size=(400, 32)),
            base_vectors[[1] * 100],
            np.cos(angles) * base_vectors[2] + np.sin(angles) * base_vectors[3],
        ]
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int).tolist()
    df = table(list(zip(range(len(labels)), vectors.tolist(), labels)))
    groups_df = embedding_duplicate_groups(df, index=PivotIndex(block_size=64))
    assert_rows(groups_df, expected_duplicate_groups(vectors, labels))


def test_duplicate_groups_handle_invalid_rows_and_empty_input(table):
    isolated = [(10 + i, vec, 0) for i, vec in enumerate(INVALID_VECTORS * 2)]
    isolated += [
        (4, [1, 0], None),
        (5, [1, 0], None),
        (6, [1, 0], 1),
        (None, [1, 0], 0),
    ]
    rows = [(1, [1, 0], 0), (1, [1, 0], 0), (2, [5, 0.1], 0), *isolated]
    expected = (
        [(1, 2, 1, True)] * 2
        + [(2, 2, 1, False)]
        + [(i, 0, i, True) for i, *_ in isolated]
    )
    assert_rows(embedding_duplicate_groups(table(rows)), expected)
    assert embedding_duplicate_groups(table([])).isEmpty()
