"""Count members that share a group without enumerating all pairs in large groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    col,
    collect_list,
    count,
    desc,
    explode,
    getbit,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import top_n
from tallyhouse.scratch import checkpoint_with_metrics


def count_group_peers(memberships: DataFrame, max_main_groups: int = 6) -> DataFrame:
    """Return `(member, n_mates, first_mate)` for each member that shares a group with another.

    `memberships` has `(member, group)` rows. Each peer counts once, however many groups are shared.
    Peers in each member's `max_main_groups` largest groups are counted by inclusion-exclusion,
    which only needs set sizes. Pairs are enumerated only for the remaining smaller groups of the
    few members that exceed this limit.
    """
    shared, shared_metrics = checkpoint_with_metrics(
        _get_shared_groups(memberships), n_rows=count("*")
    )
    members, main_metrics = checkpoint_with_metrics(
        top_n(shared, ["member"], [desc("size"), "group"], max_main_groups)
        .groupBy("member")
        .agg(sort_array(collect_list("group")).alias("main")),
        n_rows=zeroifnull(F.sum(size("main"))),
    )
    counts = _count_main_group_peers(members)
    if main_metrics["n_rows"] < shared_metrics["n_rows"]:
        counts = counts.unionByName(_count_other_peers(shared, members))
    return (
        counts.unionByName(
            shared.select("member", "first_mate"), allowMissingColumns=True
        )
        .groupBy("member")
        .agg(
            (F.sum("n_mates") - 1).alias("n_mates"),
            F.min("first_mate").alias("first_mate"),
        )
    )


def _get_shared_groups(memberships: DataFrame) -> DataFrame:
    """Return memberships in groups of two or more, with the group `size` and smallest peer id."""
    memberships = memberships.select("member", "group").distinct()
    member = col("member")
    min_member = col("least")
    groups = (
        top_n(memberships, ["group"], [member], 2)
        .groupBy("group")
        .agg(F.min(member).alias("least"), F.max(member).alias("second"))
        .join(memberships.groupBy("group").agg(count("*").alias("size")), "group")
        .filter(col("size") > 1)
    )
    min_peer = (
        when(member == min_member, col("second"))
        .otherwise(min_member)
        .alias("first_mate")
    )
    return lookup_join(memberships, groups, ["group"]).select(
        member, "group", "size", min_peer
    )


def _count_main_group_peers(members: DataFrame) -> DataFrame:
    """Return inclusion-exclusion terms that sum to each member's main-group peers plus itself."""
    groups = col("main")

    def get_subset(mask: Column) -> Column:
        return F.filter(groups, lambda _, index: getbit(mask, index) == 1)

    masks = sequence(lit(1), F.pow(2, size(groups)).cast("int") - 1)
    subsets = members.select(
        "member", explode(transform(masks, get_subset)).alias("subset")
    )
    sign = when(size("subset") % 2 == 1, 1).otherwise(-1)
    intersections = lookup_join(subsets, subsets.groupBy("subset").count(), ["subset"])
    return intersections.select("member", (sign * col("count")).alias("n_mates"))


def _count_other_peers(shared: DataFrame, members: DataFrame) -> DataFrame:
    """Emit a count of 1 for both members of each peer pair with no main group in common."""
    memberships = lookup_join(shared, members, ["member"]).select(
        "group", "member", "main"
    )
    pairs = (
        memberships.filter(~array_contains("main", col("group")))
        .join(memberships.toDF("group", "mate", "mates_main"), "group")
        .filter(~arrays_overlap("main", "mates_main"))
        .select(sort_array(array("member", "mate")).alias("pair"))
        .distinct()
    )
    return pairs.select(explode("pair").alias("member"), lit(1).alias("n_mates"))
