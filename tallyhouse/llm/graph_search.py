"""Approximate nearest neighbour search using greedy beam search over a `NeighbourGraph`.

Each block of queries is cogrouped with each graph shard. Within a shard, a query keeps a beam of
the best nodes seen and expands the unvisited ones. The per-shard results are then merged. Graph
traversal therefore needs no shuffle, and the cost is one bounded search per query and shard.

`search_brute_force` does not use the edges: it compares each query with every node.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, row_number, sequence, when

from tallyhouse.llm import batches
from tallyhouse.llm.neighbour_graph import (
    NO_NODE,
    NeighbourGraph,
    compute_shard_count,
    deduplicate_embeddings,
    read_unit_vectors,
)
from tallyhouse.llm.tiles import assign_block
from tallyhouse.llm.vectors import cosine_similarity, normalize_rows
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import top_n
from tallyhouse.scratch import write_scratch_table, write_scratch_table_with_count

BEAM_WIDTH = 192

# Cosine similarities within this tolerance count as equal, since summation order affects rounding.
ROUNDING_TOLERANCE = 1e-12

_N_ENTRY_POINTS = 32

# Vector components fetched per batch during a hop, sized to fit in the CPU cache.
_COMPONENTS_PER_BATCH = 1 << 16

# Approximate number of cosine similarities that brute-force search holds in memory at once.
_COSINES_PER_BATCH = 1 << 22

_CANDIDATE_SCHEMA = "query_id bigint, node bigint, score double"


def search_graph(
    graph: NeighbourGraph, queries: DataFrame, k: int = 5, beam_width: int = BEAM_WIDTH
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each `(vec_id, embedding)` query.

    Returns `(query_id, rank, vec_id, score)`. In each shard, the search starts from fixed entry
    points, plus the node with the query's own vector if present. It stops once the top quarter of
    the beam has been visited. The best candidates are reranked by exact cosine similarity, with
    ties broken by the lowest id, and the row with the query's id is excluded. A wider beam improves
    recall. Queries are validated like the graph's rows: an invalid query returns no results.
    """
    if beam_width < 4 * (k + 1):
        raise ValueError("The beam must be at least four times as wide as k + 1.")
    valid_queries = deduplicate_embeddings(queries, graph.dimension).toDF(
        "query_id", "embedding"
    )
    queries, n_queries = write_scratch_table_with_count(valid_queries, "queries")
    # The block count does not affect results. It exceeds what memory needs only to use idle cores.
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_shards = graph.n_shards
    n_blocks = max(compute_shard_count(n_queries, graph.dimension), n_cores // n_shards)

    def group_by_tile(
        df: DataFrame, first_tile: Column, n_tiles: int, step: int
    ) -> GroupedData:
        tile_ids = explode(
            sequence(first_tile, first_tile + (n_tiles - 1) * step, lit(step))
        )
        partitioned = df.withColumn("tile", tile_ids).repartitionById(
            n_blocks * n_shards, "tile"
        )
        return partitioned.groupBy("tile")

    def search_tile(query_block: pa.Table, shard_rows: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(query_block) and len(shard_rows):
            shard = _Shard(shard_rows)
            unit_vectors = normalize_rows(batches.lists_to_matrix(query_block["query"]))
            query_ids = query_block["query_id"].to_numpy()
            query_nodes = query_block["own"].to_pylist()
            for query_id, unit_vector, query_node in zip(
                query_ids, unit_vectors, query_nodes
            ):
                nodes, scores = shard.search(unit_vector, query_node, beam_width)
                # Keep the top `k + 1` plus ties, since one node may hold only the query's own row.
                is_candidate = scores >= scores[: k + 1][-1] - ROUNDING_TOLERANCE
                results.append(
                    (
                        np.full(is_candidate.sum(), query_id),
                        nodes[is_candidate],
                        scores[is_candidate],
                    )
                )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "node", "score"]
        )

    queries_with_nodes = lookup_join(queries, graph.nodes, ["embedding"], "left").toDF(
        "query_id", "query", "own"
    )
    index = graph.nodes.unionByName(graph.links, allowMissingColumns=True)
    blocks = group_by_tile(
        queries_with_nodes, assign_block("query_id", n_blocks) * n_shards, n_shards, 1
    )
    shards = group_by_tile(index, assign_block("node", n_shards), n_blocks, n_shards)
    candidates = blocks.cogroup(shards).applyInArrow(search_tile, _CANDIDATE_SCHEMA)
    top_candidates = top_n(
        candidates, ["query_id"], [desc("score"), "node"], beam_width // 4
    )
    cutoff = F.min(when(col("rank") <= k + 1, col("score"))).over(
        Window.partitionBy("query_id")
    )
    nearest = top_candidates.withColumn(
        "is_near", col("score") >= cutoff - ROUNDING_TOLERANCE
    ).filter("is_near")
    return _rank_candidates(
        graph,
        queries,
        write_scratch_table(nearest.select("query_id", "node"), "beams"),
        k,
    )


def search_brute_force(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 5,
    block_components: int = 1 << 23,
) -> DataFrame:
    """Like `search_graph`, but find the exact nearest neighbours in O(queries * nodes) time.

    Queries and nodes are partitioned into blocks of about `block_components` vector components.
    Each task compares one query block with one node block at a time.
    """
    valid_queries = deduplicate_embeddings(queries, graph.dimension).toDF(
        "query_id", "embedding"
    )
    queries, n_queries = write_scratch_table_with_count(valid_queries, "queries")
    n_blocks = {
        key: max(1, math.ceil(n_rows * graph.dimension / block_components))
        for key, n_rows in (("query_id", n_queries), ("node", graph.nodes.count()))
    }

    def group_by_tile(df: DataFrame, key: str, other_key: str) -> GroupedData:
        other_blocks = explode(sequence(lit(0), lit(n_blocks[other_key] - 1)))
        with_block = df.withColumn(f"{key}_block", assign_block(key, n_blocks[key]))
        replicated = with_block.withColumn(f"{other_key}_block", other_blocks)
        return replicated.groupBy("query_id_block", "node_block")

    def search_tile(query_block: pa.Table, node_block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(query_block) and len(node_block):
            node_ids, vectors = read_unit_vectors(node_block)
            for batch in query_block.to_batches(
                max(1, _COSINES_PER_BATCH // len(node_ids))
            ):
                cosines = (
                    normalize_rows(batches.lists_to_matrix(batch["embedding"]))
                    @ vectors.T
                )
                query_idx, node_idx = _top_n_per_row(cosines, min(k + 1, len(node_ids)))
                query_ids = batch["query_id"].to_numpy()
                results.append(
                    (
                        query_ids[query_idx],
                        node_ids[node_idx],
                        cosines[query_idx, node_idx],
                    )
                )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "node", "score"]
        )

    tiles = group_by_tile(queries, "query_id", "node").cogroup(
        group_by_tile(graph.nodes, "node", "query_id")
    )
    candidates = tiles.applyInArrow(search_tile, _CANDIDATE_SCHEMA)
    # Keep the top `k + 1`, since one node may hold only the query's own row.
    top_candidates = top_n(candidates, ["query_id"], [desc("score"), "node"], k + 1)
    return _rank_candidates(
        graph, queries, top_candidates.select("query_id", "node"), k
    )


def _top_n_per_row(values: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """Return the row and column indices of each row's top `n` values. Earlier columns win ties."""
    cutoff = np.partition(values, -n)[:, [-n]]
    is_above = values > cutoff
    is_tied = values == cutoff
    n_remaining = n - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(is_above | is_tied & (is_tied.cumsum(axis=1) <= n_remaining))


class _Shard:
    """The vectors and adjacency lists of one shard, built from its `nodes` and `links` rows."""

    def __init__(self, rows: pa.Table):
        is_vector = pc.field("embedding").is_valid()
        self._names, self._vectors = read_unit_vectors(rows.filter(is_vector))
        self._singles = self._vectors.astype(np.float32)
        self._places = {
            node_id: idx for idx, node_id in enumerate(self._names.tolist())
        }
        adjacency = rows.filter(~is_vector).sort_by("node")
        neighbours, offsets = batches.unpack_lists(
            adjacency["neighbours"].combine_chunks()
        )
        degrees = np.zeros(len(self._names), int)
        degrees[np.searchsorted(self._names, adjacency["node"].to_numpy())] = np.diff(
            offsets
        )
        is_edge = np.arange(degrees.max()) < degrees[:, None]
        self._links = np.full(is_edge.shape, NO_NODE, np.int32)
        self._links[is_edge] = np.searchsorted(self._names, neighbours)

        # A node with a lower random rank than all its neighbours is an entry point. This gives
        # even a tight cluster with no incoming edges an entry point.
        random_ranks = np.random.default_rng(0).permutation(len(self._names))
        is_local_min = (random_ranks[:, None] < random_ranks[self._links]).all(
            axis=1, where=is_edge
        ) & (degrees > 0)
        self._entries = np.flatnonzero(is_local_min | (random_ranks < _N_ENTRY_POINTS))
        self._entry_vectors = self._vectors[self._entries]

    def search(
        self, query: np.ndarray, query_node: int | None, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node ids and cosine scores of the final beam's top quarter, best first."""
        # The extra last slot represents the `NO_NODE` sentinel.
        is_unseen = np.ones(len(self._names) + 1, bool)
        is_unseen[self._entries] = is_unseen[NO_NODE] = False
        frontier = self._entries
        frontier_scores = self._entry_vectors @ query
        if is_unseen[query_node_idx := self._places.get(query_node, NO_NODE)]:
            frontier = np.append(frontier, query_node_idx)
            frontier_scores = np.append(frontier_scores, 1.0)
            is_unseen[query_node_idx] = False

        beam, scores = frontier[:0], frontier_scores[:0]
        while True:
            nodes = np.concatenate([beam, frontier])
            scores = np.concatenate([scores, frontier_scores])
            n_pruned = max(0, len(nodes) - beam_width)
            top_idx = np.flatnonzero(scores >= np.partition(scores, n_pruned)[n_pruned])
            top_idx = top_idx[
                np.lexsort((nodes[top_idx], -scores[top_idx]))[:beam_width]
            ]
            is_new = top_idx >= len(beam)
            beam = nodes[top_idx]
            scores = scores[top_idx]
            if not is_new[: beam_width // 4].any():
                return self._names[beam[: beam_width // 4]], scores[: beam_width // 4]
            neighbours = self._links.take(beam[is_new], axis=0).ravel()
            frontier = np.sort(neighbours.compress(is_unseen.take(neighbours)))
            frontier = np.append(
                frontier[:1], frontier[1:].compress(frontier[1:] != frontier[:-1])
            )
            is_unseen[frontier] = False
            if len(beam) == beam_width:
                frontier = self._may_beat(frontier, query, scores[-1])
            frontier_scores = self._vectors.take(frontier, axis=0) @ query

    def _may_beat(
        self, nodes: np.ndarray, query: np.ndarray, min_score: float
    ) -> np.ndarray:
        """Prune nodes whose float32 score is below `min_score` by more than the rounding error."""
        cosines = np.empty(len(nodes), np.float32)
        query = query.astype(np.float32)
        batch_size = max(1, _COMPONENTS_PER_BATCH // len(query))
        for start in range(0, len(nodes), batch_size):
            batch = slice(start, start + batch_size)
            np.dot(self._singles.take(nodes[batch], axis=0), query, out=cosines[batch])
        return nodes.compress(cosines >= min_score - (len(query) + 2) * 2.0**-23)


def _rank_candidates(
    graph: NeighbourGraph, queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    def top_n_per_group(
        df: DataFrame, n: int, partition_key: str, *order_by: Column | str
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(partition_key).orderBy(*order_by))
        return df.withColumn("rank", rank).filter(col("rank") <= n)

    pairs = lookup_join(candidates, graph.nodes, ["node"])
    pairs = pairs.join(queries.toDF("query_id", "query"), "query_id")
    scored = pairs.select(
        "query_id", "node", cosine_similarity("query", "embedding").alias("score")
    )
    # Among duplicate vectors, only those with the lowest ids can be in the top `k`.
    members = top_n_per_group(graph.members, k + 1, "node", "vec_id").drop("rank")
    neighbours = lookup_join(scored, members, ["node"]).filter("vec_id != query_id")
    nearest = top_n_per_group(neighbours, k, "query_id", desc("score"), "vec_id")
    return nearest.select("query_id", "rank", "vec_id", "score")
