"""Approximate k-nearest-neighbour graph over cosine distance, built with NN-descent.

NN-descent starts from random groups of nodes and assumes that a neighbour of a neighbour is likely
also a neighbour. Each iteration runs a local join over the vectors linked to a common node. Each
vector gets its closest group members as candidates and keeps the best seen so far. See Dong,
Charikar and Li, "Efficient k-nearest neighbor graph construction" (2011).

Nodes are partitioned into shards of bounded size, and edges never cross shards. Each vector is thus
shuffled once instead of once per edge per iteration, and larger tables need no extra iterations.

Cosine similarities between near duplicates differ by less than half or single precision can
resolve, so vectors are shuffled unrounded and compared in double precision. Edges store the cosine
distance, 1 - cosine, which keeps seven significant digits in float32 however close the vectors are.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.llm import batches
from tallyhouse.llm.tiles import assign_block
from tallyhouse.llm.vectors import normalize_rows, filter_valid_vectors, infer_dimension
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import write_scratch_table, write_scratch_table_with_count

# Padding value for empty slots in a neighbour matrix.
NO_NODE = -1

# Approximate upper bound on nodes per shard, with ample headroom for 16-bit node indices.
_MAX_SHARD_NODES = 1 << 15
_MAX_SHARD_COMPONENTS = 1 << 24

# Split medium-sized tables into up to this many smaller shards for parallelism.
_SMALL_SHARDS = 8
_SMALL_SHARD_NODES = 1 << 12

_VALUES_PER_BATCH = 1 << 17
_CANDIDATES_PER_BATCH = 1 << 21
_N_CANDIDATES = 4


@dataclass(frozen=True)
class NeighbourGraph:
    """Graph-based vector index. Identical vectors share a node, identified by their minimum id.

    `vectors` is `(vec_id, embedding)`, `nodes` is `(node, embedding)` and `members` is
    `(node, vec_id)`. `links` is `(node, neighbours)`: a node's `degree` nearest neighbours in its
    shard, `assign_block("node", n_shards)`, plus up to `degree` reverse neighbours.
    """

    vectors: DataFrame
    nodes: DataFrame
    members: DataFrame
    links: DataFrame
    dimension: int
    degree: int
    n_shards: int


def build_neighbour_graph(
    embeddings: DataFrame, degree: int = 32, min_gain: float = 0.03, max_steps: int = 30
) -> NeighbourGraph:
    """Index every row that has an id and a finite, non-zero vector of the inferred dimension.

    Rows are deduplicated by id, keeping the minimum vector. Iteration stops when the relative
    decrease in the nodes' cosine distances to their neighbours is below `min_gain`. This uses a
    geometric mean, so dense and sparse clusters carry equal weight. Edges are written to shared
    storage, so losing an executor only requires recomputing its in-progress shards.
    """
    dimension = infer_dimension(embeddings)
    vectors = write_scratch_table(
        deduplicate_embeddings(embeddings, dimension), "vectors"
    )
    distinct_vectors = vectors.groupBy("embedding").agg(F.min("vec_id").alias("node"))
    nodes, n_nodes = write_scratch_table_with_count(distinct_vectors, "nodes")
    members = lookup_join(vectors, nodes, ["embedding"]).select("node", "vec_id")

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        node_ids, unit_vectors = read_unit_vectors(shard)
        links = _run_nn_descent(unit_vectors, degree, min_gain, max_steps)
        is_edge = links != NO_NODE
        neighbours = batches.pack_lists(
            node_ids[links[is_edge]], batches.lengths_to_offsets(is_edge.sum(axis=1))
        )
        return pa.table([node_ids, neighbours], ["node", "neighbours"])

    min_shards = min(_SMALL_SHARDS, math.ceil(n_nodes / _SMALL_SHARD_NODES))
    n_shards = max(min_shards, compute_shard_count(n_nodes, dimension))
    sharded = nodes.withColumn("shard", assign_block("node", n_shards)).repartitionById(
        n_shards, "shard"
    )
    adjacency = sharded.groupBy("shard").applyInArrow(
        build_shard_graph, "node bigint, neighbours array<bigint>"
    )
    links = write_scratch_table(adjacency, "neighbours")
    return NeighbourGraph(vectors, nodes, members, links, dimension, degree, n_shards)


def deduplicate_embeddings(embeddings: DataFrame, dimension: int) -> DataFrame:
    """Return `(vec_id, embedding)` with the minimum valid vector for each id."""
    by_id = filter_valid_vectors(embeddings, dimension).groupBy(
        col("vec_id").cast("bigint")
    )
    return by_id.agg(F.min("embedding")).toDF("vec_id", "embedding")


def compute_shard_count(n_vectors: int, dimension: int) -> int:
    """Return the number of shards needed for each shard to fit in one task's memory."""
    shards_per_vector = max(1 / _MAX_SHARD_NODES, dimension / _MAX_SHARD_COMPONENTS)
    return max(1, math.ceil(n_vectors * shards_per_vector))


def read_unit_vectors(nodes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted node ids and their unit vectors from a `(node, embedding)` table."""
    nodes = nodes.sort_by("node")
    return nodes["node"].to_numpy(), normalize_rows(
        batches.lists_to_matrix(nodes["embedding"])
    )


class _NeighbourLists:
    """The top-k distinct neighbours found so far for each node in a shard, nearest first."""

    def __init__(self, n_nodes: int, k: int):
        self.others = np.full((n_nodes, k), NO_NODE, np.int32)
        self.distances = np.full((n_nodes, k), np.inf, np.float32)

    def listed(self) -> tuple[np.ndarray, ...]:
        """Return all edges as `(sources, targets, distances)` arrays."""
        is_edge = self.others != NO_NODE
        sources = np.arange(len(is_edge)).repeat(is_edge.sum(axis=1))
        return sources, self.others[is_edge], self.distances[is_edge]

    def offer(self, *candidates: tuple[np.ndarray, ...]) -> None:
        """Merge candidate edges, in the format returned by `listed`, keeping the top k per node."""
        # Non-negative floats sort like their bit patterns, so each edge packs into one sort key.
        keys = np.concatenate(
            [
                (sources.astype(np.int64) << 16 | targets) << 31
                | np.abs(distances).view(np.int32)
                for sources, targets, distances in (self.listed(), *candidates)
            ]
        )
        keys.sort()
        keys = keys[np.diff(keys >> 31, prepend=-1) != 0]
        keys = np.sort(
            keys >> 47 << 47 | (keys & 0x7FFFFFFF) << 16 | keys >> 31 & 0xFFFF
        )
        n_nodes, k = self.others.shape
        starts = np.searchsorted(keys, np.arange(n_nodes + 1) << 47)
        indices = starts[:-1, None] + np.arange(k)
        is_edge = indices < starts[1:, None]
        top_keys = keys[indices[is_edge]]
        self.others[is_edge] = top_keys & 0xFFFF
        self.distances[is_edge] = (
            (top_keys >> 16 & 0x7FFFFFFF).astype(np.int32).view(np.float32)
        )


def _run_nn_descent(
    unit_vectors: np.ndarray, degree: int, min_gain: float, max_steps: int
) -> np.ndarray:
    """Run NN-descent on one shard and return a row of neighbour indices per vector."""
    rng = np.random.default_rng(0)
    knn = _NeighbourLists(len(unit_vectors), degree)
    mean_distance = math.inf
    groups = _sample_random_groups(len(unit_vectors), 4 * degree, rng)
    n_candidates = degree
    for _ in range(max_steps):
        n_batches = math.ceil(groups.size * n_candidates / _CANDIDATES_PER_BATCH)
        for batch in np.array_split(groups, n_batches):
            knn.offer(
                *_propose_candidates(
                    batch, unit_vectors, n_candidates, knn.distances[:, -1].copy()
                )
            )
        groups = _sample_bidirectional_neighbours(knn, rng)
        n_candidates = _N_CANDIDATES
        distance_sums = knn.distances.sum(
            axis=1, dtype=float, where=knn.others != NO_NODE
        )
        prev_distance = mean_distance
        mean_distance = np.exp(np.log(distance_sums.clip(math.ulp(1.0))).mean())
        if mean_distance >= prev_distance * (1 - min_gain):
            break
    return groups


def _sample_random_groups(
    n_nodes: int, group_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return random groups of about `group_size` nodes, one per row. Each node is in two groups."""
    n_groups = max(1, n_nodes // group_size)
    padding = np.full(-n_nodes % n_groups, NO_NODE)
    permutations = [np.append(rng.permutation(n_nodes), padding) for _ in range(2)]
    return np.vstack(
        [permutation.reshape(-1, n_groups).T for permutation in permutations]
    )


def _propose_candidates(
    groups: np.ndarray,
    unit_vectors: np.ndarray,
    n_candidates: int,
    max_distances: np.ndarray,
) -> list[tuple[np.ndarray, ...]]:
    """Return edges to each node's `n_candidates` nearest group members, if below `max_distances`."""
    group_size, candidates = groups.shape[1], []
    batch_size = max(
        1, _VALUES_PER_BATCH // (group_size * max(group_size, unit_vectors.shape[1]))
    )
    for start in range(0, len(groups), batch_size):
        batch = groups[start : start + batch_size]
        vectors = unit_vectors.take(batch, axis=0)
        cosines = vectors @ vectors.transpose(0, 2, 1)
        group_idx, pad_idx = np.nonzero(batch == NO_NODE)
        cosines[group_idx, :, pad_idx] = cosines[
            :, np.arange(group_size), np.arange(group_size)
        ] = -np.inf
        members = batch.ravel()
        cosines = cosines.reshape(-1, group_size)
        row_idx = np.arange(batch.size)
        thresholds = np.where(members == NO_NODE, -1, max_distances[members])
        for _ in range(min(n_candidates, group_size - 1)):
            closest = cosines.argmax(axis=1)
            distances = (1 - cosines[row_idx, closest]).astype(np.float32)
            cosines[row_idx, closest] = -np.inf
            improved = np.flatnonzero(distances < thresholds)
            candidates.append(
                (
                    members[improved],
                    batch[improved // group_size, closest[improved]],
                    distances[improved],
                )
            )
    return candidates


def _sample_bidirectional_neighbours(
    knn: _NeighbourLists, rng: np.random.Generator
) -> np.ndarray:
    """Return each node's neighbours plus a random sample of reverse neighbours, up to 2k in total."""
    sources, targets, distances = knn.listed()
    priorities = 1 + rng.random(len(sources), np.float32)
    sampled = _NeighbourLists(len(knn.others), 2 * knn.others.shape[1])
    sampled.offer(
        (sources, targets, np.zeros_like(distances)), (targets, sources, priorities)
    )
    return sampled.others
