"""Graph search that measures recall against brute force and widens its beam to meet a recall target.

The required beam width depends on the number and distribution of the vectors, so no fixed width
suits every table. A bounded sample of queries (the probes) is compared with all vectors in one scan.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, desc, xxhash64

from tallyhouse.llm.batches import lists_to_matrix
from tallyhouse.llm.graph_search import (
    BEAM_WIDTH,
    ROUNDING_TOLERANCE,
    search_brute_force,
    search_graph,
)
from tallyhouse.llm.neighbour_graph import NeighbourGraph, deduplicate_embeddings
from tallyhouse.llm.vectors import normalize_rows
from tallyhouse.operators.ranking import top_n
from tallyhouse.scratch import IterationCheckpointer

# Maps each probe id to the cosine similarities of its exact nearest neighbours.
GroundTruthScores = dict[int, list[float]]


def search_with_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 5,
    min_recall: float = 0.93,
    n_probes: int = 256,
    beam_width: int = BEAM_WIDTH,
) -> DataFrame:
    """Run `search_graph` on all queries, doubling the beam until the probes reach `min_recall`.

    If a wider beam does not improve recall, the graph is missing the required edges, and all
    queries fall back to `search_brute_force`.
    """
    ground_truth = compute_ground_truth_scores(graph, queries, k, n_probes)
    checkpointer = IterationCheckpointer("nearest")
    previous_recall = -1.0
    while True:
        results = checkpointer.store(search_graph(graph, queries, k, beam_width))
        recall = measure_recall(results, ground_truth)
        if recall >= min_recall:
            return results
        if recall <= previous_recall:
            return checkpointer.store(search_brute_force(graph, queries, k))
        previous_recall = recall
        beam_width = 2 * beam_width


def compute_ground_truth_scores(
    graph: NeighbourGraph, queries: DataFrame, k: int, n_probes: int
) -> GroundTruthScores:
    """Return the exact top-`k` cosine similarities for up to `n_probes` hash-sampled queries.

    Only the probes are broadcast, and only their top scores are collected. Invalid queries are
    never sampled. Self-matches are excluded, and a probe with no other row to match is omitted.
    """
    valid_queries = deduplicate_embeddings(queries, graph.dimension)
    sampled_queries = (
        valid_queries.orderBy(xxhash64("vec_id")).limit(n_probes).toArrow()
    )
    if not len(sampled_queries):
        return {}
    probes = queries.sparkSession.sparkContext.broadcast(
        (
            sampled_queries["vec_id"].to_numpy(),
            normalize_rows(lists_to_matrix(sampled_queries["embedding"])),
        )
    )

    def compute_partition_top_k(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        probe_ids, unit_vectors = probes.value
        top_scores = np.full((len(probe_ids), k), -np.inf)
        for batch in record_batches:
            similarities = (
                unit_vectors @ normalize_rows(lists_to_matrix(batch["embedding"])).T
            )
            similarities[probe_ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
            top_scores = np.partition(np.hstack([top_scores, similarities]), -k)[:, -k:]
        rows, cols = np.nonzero(np.isfinite(top_scores))
        yield pa.record_batch(
            {"query_id": probe_ids[rows], "score": top_scores[rows, cols]}
        )

    candidates = graph.vectors.mapInArrow(
        compute_partition_top_k, "query_id bigint, score double"
    )
    nearest = top_n(candidates, ["query_id"], [desc("score")], k)
    return dict(nearest.groupBy("query_id").agg(collect_list("score")).collect())


def measure_recall(results: DataFrame, ground_truth: GroundTruthScores) -> float:
    """Return the fraction of the probes' exact nearest neighbours found, or 1 if there are none.

    A result whose score ties with a ground-truth neighbour counts as a hit.
    """
    if not ground_truth:
        return 1.0
    probe_results = results.filter(col("query_id").isin(list(ground_truth))).select(
        "query_id", "score"
    )
    n_hits = sum(
        score >= min(ground_truth[probe]) - ROUNDING_TOLERANCE
        for probe, score in probe_results.collect()
    )
    return n_hits / sum(map(len, ground_truth.values()))
