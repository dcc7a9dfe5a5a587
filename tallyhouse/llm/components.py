"""Connected components by iterative graph contraction.

Edges are partitioned into groups of bounded size, and union-find contracts each group. A node that
appears in several groups connects their roots, producing the next, smaller graph. Roots are chosen
by random priority, so even a long chain shrinks by a constant fraction per step. The edges of a
high-degree node are spread across all groups.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, struct, xxhash64

from tallyhouse.llm.tiles import assign_block
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import write_scratch_table, write_scratch_table_with_count


def union_find(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Map each node `0 .. n_nodes - 1` to the smallest node reachable via the edges `(a, b)`."""
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    return roots


def connected_components(
    edges: DataFrame, edges_per_task: int = 2_000_000
) -> DataFrame:
    """Return `(node, root)` for each node in the undirected edges `(a, b)`, which must be non-null.

    The root is an arbitrary node of the component. Two nodes share a root if and only if a path
    connects them.
    """
    return _contract(edges.select("a", "b"), edges_per_task, step=0)


def _contract(edges: DataFrame, edges_per_task: int, step: int) -> DataFrame:
    def find_local_roots(group: pa.Table) -> pa.Table:
        endpoints = np.concatenate([group["a"].to_numpy(), group["b"].to_numpy()])
        priorities = np.concatenate(
            [group["lot_a"].to_numpy(), group["lot_b"].to_numpy()]
        )
        nodes, first_idx, inverse = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        priority_order = np.argsort(priorities[first_idx], kind="stable")
        a, b = np.argsort(priority_order)[inverse].reshape(2, -1)
        nodes = nodes[priority_order]
        return pa.table({"node": nodes, "root": nodes[union_find(a, b, len(nodes))]})

    edges, n_edges = write_scratch_table_with_count(edges, "links")
    n_groups = max(1, math.ceil(n_edges / edges_per_task))
    priorities = {f"lot_{endpoint}": xxhash64(endpoint, lit(step)) for endpoint in "ab"}
    grouped = edges.withColumns(
        priorities | {"group": assign_block(struct("a", "b"), n_groups)}
    )
    roots = grouped.groupBy("group").applyInArrow(
        find_local_roots, "node bigint, root bigint"
    )
    roots = write_scratch_table(roots, "roots")
    if n_groups == 1:
        return roots

    min_hash_root = min_by("root", xxhash64("root", lit(step))).alias("a")
    leaders = write_scratch_table(roots.groupBy("node").agg(min_hash_root), "roots")
    root_edges = lookup_join(
        roots.withColumnRenamed("root", "b"), leaders, ["node"]
    ).filter("a != b")
    components = _contract(
        root_edges.select("a", "b").distinct(), edges_per_task, step + 1
    )
    joined = lookup_join(
        leaders, components.withColumnRenamed("node", "a"), ["a"], "left"
    )
    return write_scratch_table(
        joined.select("node", coalesce("root", "a").alias("root")), "roots"
    )
