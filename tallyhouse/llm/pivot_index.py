"""Near-duplicate detection for embeddings using a pivot-permutation index.

A vector's signature is the ordered list of its nearest reference points, or pivots. Near duplicates
have almost the same pivots. Each vector is added to the posting lists of its first few pivots. Two
vectors in a list form a candidate pair if their signatures share enough pivots, and candidates are
verified by cosine similarity.
See Tellez, Chavez and Navarro, "Succinct nearest neighbor search" (2013).

Identical vectors are deduplicated first. Long posting lists are split into tiles, and each tile
emits a match count and one spanning edge per vector instead of every matching pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from tallyhouse.llm import batches, tiles
from tallyhouse.llm.components import connected_components, union_find
from tallyhouse.llm.vectors import normalize_rows, filter_valid_vectors, infer_dimension
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import (
    releases_scratch,
    write_scratch_table,
    write_scratch_table_with_count,
)

_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot index.

    Pivots are chosen from a sample of `8 * sqrt(n)` of the `n` distinct vectors, capped at
    `max_pivots`. A pivot is dropped if its cosine similarity to an earlier one exceeds
    `max_pivot_cosine`. Each vector has a signature of `n_nearest` pivots and is indexed under the
    first `n_listed`. Candidate pairs share at least `min_shared` pivots. `block_size` bounds the
    side length of a tile and does not affect results.
    """

    max_pivots: int = 32_768
    max_pivot_cosine: float = 0.8
    n_nearest: int = 16
    n_listed: int = 6
    min_shared: int = 6
    block_size: int = 512


@releases_scratch
def embedding_duplicate_groups(
    embeddings: DataFrame, min_cosine: float = 0.98, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return `(vec_id, n_links, component_id, kept)` for each `(vec_id, embedding, label)` row.

    Rows are linked if they have the same label and a cosine similarity of at least `min_cosine`.
    There are no false positives; false negatives are possible but rare at such a high threshold.
    `component_id` is the minimum id in the connected component, and `kept` flags the row with that
    id. Rows with a null label or id, or whose vector is null, zero, non-finite or of the wrong
    dimension, have no links and are kept. Repeated rows link to each other and are kept or dropped
    together.
    """
    rows = embeddings.select(
        col("vec_id").cast("bigint").alias("vec_id"), "embedding", "label"
    )
    dimension = infer_dimension(rows)
    valid_rows = filter_valid_vectors(rows, dimension).filter(col("label").isNotNull())
    distinct_vectors = valid_rows.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("least"), count("*").alias("weight")
    )
    with_node_ids = distinct_vectors.withColumn("node", monotonically_increasing_id())
    nodes, n_nodes = write_scratch_table_with_count(with_node_ids, "vectors")

    with_pivots = nodes.withColumn("pivots", _nearest_pivots(nodes, n_nodes, index))
    matches = write_scratch_table(
        _verify_candidates(
            write_scratch_table(with_pivots, "pivots"), min_cosine, index
        ),
        "links",
    )
    roots = connected_components(
        matches.selectExpr("node AS a", "root AS b").distinct()
    )
    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))

    with_roots = nodes.join(roots, "node", "left").join(degrees, "node", "left")
    with_roots = write_scratch_table(
        with_roots.withColumn("root", coalesce("root", "node")), "vectors"
    )
    component_ids = with_roots.groupBy("root").agg(F.min("least").alias("component_id"))
    joined = lookup_join(
        rows,
        lookup_join(with_roots, component_ids, ["root"]),
        ["label", "embedding"],
        "left",
    )
    is_indexed = col("node").isNotNull() & col("vec_id").isNotNull()
    n_links = when(is_indexed, coalesce("n_links", lit(0)) + col("weight") - 1)
    component = when(is_indexed, col("component_id")).otherwise(col("vec_id"))
    return joined.select(
        "vec_id",
        n_links.otherwise(0).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def select_diverse_pivots(sample: np.ndarray, max_cosine: float) -> np.ndarray:
    """Greedily select unit vectors whose similarity to every earlier pivot is at most `max_cosine`.

    Pivots within one cluster of near duplicates would be ranked by noise, differently per member.
    """
    pivots = sample[:0]
    for start in range(0, len(sample), _ROWS_PER_BATCH):
        batch = sample[start : start + _ROWS_PER_BATCH]
        is_selected = (batch @ pivots.T <= max_cosine).all(axis=1)
        for i, cosines in enumerate(batch @ batch.T):
            if is_selected[i]:
                is_selected[i + 1 :] &= cosines[i + 1 :] <= max_cosine
        pivots = np.concatenate([pivots, batch[is_selected]])
    return pivots


def _nearest_pivots(nodes: DataFrame, n_nodes: int, index: PivotIndex) -> Column:
    """Select pivots and return a column of each vector's nearest pivot indices, nearest first."""
    if not n_nodes:
        return array().cast("array<int>")
    sample_size = min(index.max_pivots, math.ceil(8 * math.sqrt(n_nodes)))
    sample_table = (
        nodes.orderBy(xxhash64("embedding"))
        .select("embedding")
        .limit(sample_size)
        .toArrow()
    )
    sample = normalize_rows(batches.lists_to_matrix(sample_table["embedding"])).astype(
        np.float32
    )
    pivots = nodes.sparkSession.sparkContext.broadcast(
        select_diverse_pivots(sample, index.max_pivot_cosine)
    )
    n_nearest = min(index.n_nearest, len(pivots.value))

    def compute_signatures(vectors: np.ndarray) -> np.ndarray:
        distances = -vectors.astype(np.float32) @ pivots.value.T
        nearest = np.argpartition(distances, n_nearest - 1, axis=1)[:, :n_nearest]
        order = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
        return np.take_along_axis(nearest, order, axis=1).astype(np.int32)

    @arrow_udf("array<int>")
    def nearest_pivots(embeddings: pa.Array) -> pa.Array:
        vectors = normalize_rows(batches.lists_to_matrix(embeddings))
        chunks = np.array_split(vectors, math.ceil(len(vectors) / _ROWS_PER_BATCH))
        return batches.matrix_to_lists(
            np.concatenate([compute_signatures(chunk) for chunk in chunks])
        )

    return nearest_pivots("embedding")


def _verify_candidates(
    nodes: DataFrame, min_cosine: float, index: PivotIndex
) -> DataFrame:
    """Return `(node, n_links, root)` for the matched nodes in each tile of each posting list."""

    def verify_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            pivot_tiles = zip(
                batch["pivot"].to_pylist(), tiles.iter_tiles(batch["members"])
            )
            matches = [
                _verify_tile(pivot, tile, min_cosine, index)
                for pivot, tile in pivot_tiles
            ]
            yield pa.record_batch(
                list(np.concatenate(matches, axis=1)), ["node", "n_links", "root"]
            )

    key_columns = ["label", "pivot"]
    postings = nodes.withColumn("pivot", explode(F.slice("pivots", 1, index.n_listed)))
    list_sizes = postings.groupBy(*key_columns).count().filter("count > 1")
    n_blocks = tiles.compute_block_count(col("count"), index.block_size)
    with_blocks = lookup_join(postings, list_sizes, key_columns).withColumns(
        {"block": tiles.assign_block("node", n_blocks), "reach": n_blocks}
    )
    tiled = tiles.group_into_tiles(
        with_blocks, key_columns, ["node", "weight", "embedding", "pivots"]
    )
    return tiled.mapInArrow(
        verify_partition, "node bigint, n_links bigint, root bigint"
    )


def _verify_tile(
    pivot: int, tile: tiles.Tile, min_cosine: float, index: PivotIndex
) -> np.ndarray:
    """Return a three-row array: matched nodes, their linked row counts and their tile-local roots."""
    nodes, low, high = (
        tile["node"],
        np.flatnonzero(tile["is_low"]),
        np.flatnonzero(tile["is_high"]),
    )
    unique_pivots, pivot_idx = np.unique(tile["pivots"], return_inverse=True)

    def count_shared_pivots(prefix_length: int, n_columns: int) -> np.ndarray:
        indicators = np.zeros((len(nodes), len(unique_pivots)), np.float32)
        np.put_along_axis(indicators, pivot_idx[:, :prefix_length], 1, axis=1)
        return indicators[low, :n_columns] @ indicators[high, :n_columns].T

    is_candidate = count_shared_pivots(index.n_nearest, len(unique_pivots)) >= min(
        index.min_shared, pivot_idx.shape[1]
    )
    # Deduplicate pairs: count each in one direction, and only in the first posting list with both.
    is_candidate &= (
        count_shared_pivots(index.n_listed, np.searchsorted(unique_pivots, pivot)) == 0
    )
    is_candidate &= ~tile["is_high"][low, None] | (nodes[low, None] < nodes[high])

    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    low, high = low[row_mask], high[col_mask]
    cosines = (
        normalize_rows(tile["embedding"][low])
        @ normalize_rows(tile["embedding"][high]).T
    )
    row_idx, col_idx = np.nonzero(
        is_candidate[row_mask][:, col_mask] & (cosines >= min_cosine)
    )
    a, b = low[row_idx], high[col_idx]
    n_links = np.bincount(np.append(a, b), tile["weight"][np.append(b, a)], len(nodes))
    result = np.stack(
        [nodes, n_links.astype(np.int64), nodes[union_find(a, b, len(nodes))]]
    )
    return result[:, n_links > 0]
