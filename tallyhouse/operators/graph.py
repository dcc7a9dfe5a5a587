"""Algorithms for directed graphs, represented as `(src, dst)` edge lists without self-loops.

Each iteration is a join and an aggregation. State is checkpointed every few iterations to truncate
the query plan and limit recomputation after executor loss.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import (
    IterationCheckpointer,
    checkpoint,
    checkpoint_with_metrics,
    releases_scratch,
    write_scratch_table,
)

# Number of iterations between checkpoints.
_RANK_STEPS, _SPREAD_STEPS = 8, 4


@releases_scratch
def page_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute PageRank as `(node, score)` using edge `weight`. Dangling nodes teleport uniformly.

    Scores sum to 1, and each is within the relative `tolerance` of its converged value.
    """
    links = checkpoint(links)
    nodes = _get_nodes(links)
    out_weights = links.groupBy("src").agg(F.sum("weight").alias("total"))
    prob = damping * col("weight") / col("total")
    transitions = lookup_join(links, out_weights, ["src"]).select(
        "src", "dst", prob.alias("chance")
    )
    transitions = write_scratch_table(
        transitions.unionByName(_build_self_loops(nodes, chance=lit(0.0))), "moves"
    )

    # Rank lost at dangling nodes only rescales the solution, which is normalized at the end. The
    # previous scores would be exact if each node's teleport term were reduced by its delta, so the
    # relative error is bounded by the relative range of those adjusted terms.
    teleport = 1 - damping
    score = (teleport + F.sum(col("chance") * col("score"))).alias("score")
    prev_score = F.max(when(_is_self_loop(), col("score"))).alias("before")
    delta = col("score") - col("before")
    dst_as_src = col("dst").alias("src")
    exceeds_tolerance = F.max(delta) - F.min(delta) > tolerance * (
        teleport - F.max(delta)
    )
    state = nodes.select(col("node").alias("src"), lit(1.0).alias("score"))
    while True:
        for _ in range(_RANK_STEPS):
            state = (
                lookup_join(transitions, state, ["src"])
                .groupBy(dst_as_src)
                .agg(score, prev_score)
            )
        state, metrics = checkpoint_with_metrics(
            state, is_rough=exceeds_tolerance, total=F.sum("score")
        )
        if not metrics["is_rough"]:
            normalized_score = col("score") / lit(metrics["total"])
            return state.select(
                col("src").alias("node"), normalized_score.alias("score")
            )


@releases_scratch
def shortest_paths_to(links: DataFrame, target: str) -> DataFrame:
    """Return `(node, hops, next_node)` with each node's distance to `target`, null if unreachable.

    `next_node` is the next hop on a shortest path, with ties broken by the smallest node id.
    """
    links = write_scratch_table(links.select("src", "dst"), "links")
    initial_labels = _get_nodes(links).withColumn(
        "label", when(col("node") == target, 0)
    )
    reversed_links = _with_shortcuts(links).select(
        col("dst").alias("src"), col("src").alias("dst"), "length"
    )
    distances = _propagate_min_labels(
        initial_labels, reversed_links, col("label") + col("length")
    )

    reached = distances.filter(col("label").isNotNull()).withColumnRenamed(
        "node", "dst"
    )
    nearest = F.min(struct("label", "dst"))["dst"].alias("next_node")
    next_hops = (
        lookup_join(links, reached, ["dst"])
        .groupBy(col("src").alias("node"))
        .agg(nearest)
    )
    paths = distances.join(next_hops.filter(col("node") != target), "node", "left")
    return paths.withColumnRenamed("label", "hops")


@releases_scratch
def strong_components(links: DataFrame) -> DataFrame:
    """Find strongly connected components and return `(node, component, size)`.

    A component is identified by its smallest node id. Each pass ranks the nodes randomly and labels
    each with its lowest-ranked ancestor and descendant. Where the two labels are equal, they
    identify a complete component. Nodes that differ in either label cannot share a component, so
    edges between them are removed, and the next pass processes all remaining subgraphs at once.
    """
    links = write_scratch_table(links.select("src", "dst"), "links")
    assignments = _get_nodes(links).withColumn("root", lit(None))
    remaining = _with_shortcuts(links)
    checkpointer = IterationCheckpointer("links")
    for seed in count():
        labels = _find_min_ancestor_and_descendant(remaining, seed)
        is_resolved = col("ancestor") == col("descendant")
        assignments = assignments.union(
            labels.filter(is_resolved).select("node", "ancestor")
        )
        remaining = checkpointer.store(
            _prune_acyclic_links(remaining, labels.filter(~is_resolved))
        )
        if remaining.isEmpty():
            break

    roots = assignments.groupBy("node").agg(
        coalesce(F.max("root"), "node").alias("root")
    )
    sccs = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(roots, sccs, ["root"]).drop("root")


def _get_nodes(links: DataFrame) -> DataFrame:
    return links.select(explode(array("src", "dst")).alias("node")).distinct()


def _build_self_loops(nodes: DataFrame, **columns: Column) -> DataFrame:
    """Build a self-loop per node to carry its state through an iteration without a second join."""
    return nodes.withColumns({"src": col("node"), "dst": col("node"), **columns}).drop(
        "node"
    )


def _is_self_loop() -> Column:
    return col("src") == col("dst")


def _propagate_min_labels(
    labels: DataFrame, links: DataFrame, message: Column, layers: Sequence[str] = ()
) -> DataFrame:
    """Update each node's `label` to the minimum incoming `message` until convergence."""
    self_loops = _build_self_loops(labels.drop("label"), length=lit(0))
    links = write_scratch_table(links.unionByName(self_loops), "links")
    prev_label = F.min(when(_is_self_loop(), col("label")))
    aggs = F.min(message).alias("label"), (
        ~F.min(message).eqNullSafe(prev_label)
    ).alias("is_new")
    should_send = col("is_new") | _is_self_loop()
    dst_as_src = col("dst").alias("src")
    state = labels.withColumnRenamed("node", "src").withColumn(
        "is_new", col("label").isNotNull()
    )
    while True:
        for _ in range(_SPREAD_STEPS):
            messages = lookup_join(links, state, [*layers, "src"]).filter(should_send)
            state = messages.groupBy(*layers, dst_as_src).agg(*aggs)
        state, metrics = checkpoint_with_metrics(state, n_changed=count_if("is_new"))
        if not metrics["n_changed"]:
            return state.select(*layers, col("src").alias("node"), "label")


def _with_shortcuts(links: DataFrame) -> DataFrame:
    """Return edges with `length` 1, plus shortcuts of 2, 4, 8, ... hops along chains and cycles.

    A walk entering a node with exactly two neighbours can continue in only one way, so path
    doubling causes no fan-out. The shortcuts traverse an n-node chain in log n steps instead of n.
    """
    undirected_links = links.union(links.select("dst", "src")).distinct()
    degree_two_nodes = undirected_links.groupBy("src").count().filter(col("count") == 2)
    walks = checkpoint(
        lookup_join(links, degree_two_nodes, ["src"], "left").select(
            "src",
            "dst",
            lit(1).alias("length"),
            col("count").isNotNull().alias("from_passage"),
            col("dst").alias("second"),
            col("src").alias("last_but_one"),
            col("dst").alias("least"),
        )
    )
    all_links = walks.select("src", "dst", "length")
    while True:
        conditions = [
            col("head.dst") == col("tail.src"),
            col("head.last_but_one") != col("tail.second"),
            # If both halves have the same minimum node, the walk has wrapped around a cycle.
            col("head.least") != col("tail.least"),
        ]
        doubled = walks.alias("head").join(
            walks.filter("from_passage").alias("tail"), conditions
        )
        walks = write_scratch_table(
            doubled.select(
                "head.src",
                "tail.dst",
                (col("head.length") * 2).alias("length"),
                "head.from_passage",
                "head.second",
                "tail.last_but_one",
                least("head.least", "tail.least").alias("least"),
            ),
            "walks",
        )
        if walks.isEmpty():
            return all_links
        all_links = all_links.union(walks.select("src", "dst", "length"))


def _find_min_ancestor_and_descendant(links: DataFrame, seed: int) -> DataFrame:
    """Find each `node`'s minimum `ancestor` and `descendant` by random rank, including itself."""
    is_forward = col("forward")
    directions = explode(lit([True, False])).alias("forward")
    random_rank = struct(xxhash64("node", lit(seed)).alias("lot"), "node")
    labels = _get_nodes(links).select(directions, "node", random_rank.alias("label"))
    bidirectional_links = links.select(directions, "*").select(
        is_forward,
        when(is_forward, col("src")).otherwise(col("dst")).alias("src"),
        when(is_forward, col("dst")).otherwise(col("src")).alias("dst"),
        "length",
    )
    return (
        _propagate_min_labels(
            labels, bidirectional_links, col("label"), layers=["forward"]
        )
        .groupBy("node")
        .agg(
            F.max(when(is_forward, col("label.node"))).alias("ancestor"),
            F.max(when(~is_forward, col("label.node"))).alias("descendant"),
        )
    )


def _prune_acyclic_links(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep edges that may be on a cycle: within one subgraph, with a predecessor and successor."""
    label_cols = ["ancestor", "descendant"]
    labeled = lookup_join(links, labels.withColumnRenamed("node", "src"), ["src"])
    internal = lookup_join(
        labeled, labels.withColumnRenamed("node", "dst"), ["dst", *label_cols], "semi"
    )
    internal = checkpoint(internal.drop(*label_cols))
    trimmed = lookup_join(
        internal, internal.select("dst").distinct().toDF("src"), ["src"], "semi"
    )
    return lookup_join(
        trimmed, internal.select("src").distinct().toDF("dst"), ["dst"], "semi"
    )
