"""Graph analysis of the route network, with airports as vertices and operated routes as edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators.graph import page_rank, shortest_paths_to, strong_components
from tallyhouse.plans.flights.reports import HUB


def build_route_links(flights: DataFrame) -> DataFrame:
    """Count operated flights into `(src, dst, weight)` edges, excluding self-loops and nulls."""
    flown = flights.filter((col("cancelled") == 0) & (col("origin") != col("dest")))
    return flown.groupBy("origin", "dest").count().toDF("src", "dst", "weight")


def hub_scores(flights: DataFrame) -> DataFrame:
    """Compute each airport's PageRank, with edges weighted by flight count."""
    return page_rank(build_route_links(flights)).toDF("airport", "score")


def legs_to_hub(flights: DataFrame, hub: str = HUB) -> DataFrame:
    """Return the leg count and next stop of the shortest path from each airport to the hub."""
    return shortest_paths_to(build_route_links(flights), hub).toDF(
        "airport", "legs", "next_stop"
    )


def find_strongly_connected_airports(flights: DataFrame) -> DataFrame:
    """Assign each airport to its strongly connected component of mutually reachable airports."""
    return strong_components(build_route_links(flights)).toDF(
        "airport", "group_code", "group_size"
    )
