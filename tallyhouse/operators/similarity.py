"""Set similarity search using MinHash LSH to avoid comparing all pairs."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import (
    releases_scratch,
    write_scratch_table,
    write_scratch_table_with_count,
)

# Approximate fraction of bands that match for a pair at the threshold.
_BAND_MATCH_PROBABILITY = 1 / 16
_MAX_BAND_ROWS = 8
_BLOCK_SIZE = 256
# The members of a set above this size are not shuffled into a single partition.
_LARGE_SET_SIZE = 10_000
# Target number of (set, band) pairs per task.
_BANDS_PER_TASK = 500_000
# A bucket with more sets than this is considered hot.
_HOT_BUCKET_THRESHOLD = 16


@releases_scratch
def similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1, miss_chance: float = 0.01
) -> DataFrame:
    """Return `(set_a, set_b, n_shared, similarity)` for pairs at or above a Jaccard `threshold`.

    `members` has rows `(set_id, member)`; duplicates count once. Identical sets are deduplicated,
    MinHash banding generates candidate pairs, and each candidate is verified against all its
    members, so reported values are exact. A pair exactly at the threshold is missed with
    probability `miss_chance`; more similar pairs are missed far less often.
    """
    members = write_scratch_table(
        members.select("set_id", "member").distinct(), "members"
    )
    set_groups = write_scratch_table(_find_identical_sets(members, min_size), "sets")
    representatives = set_groups.filter("set_id = first").select("set_id", "size")
    members = members.join(representatives, "set_id")

    n_shared = count("*")
    similarity = n_shared / (col("both_sizes") - n_shared)
    verified_pairs = (
        find_candidate_pairs(members, threshold, miss_chance)
        .join(members.selectExpr("set_id AS small", "member"), "small")
        .join(members.selectExpr("set_id AS large", "member"), ["large", "member"])
        .groupBy("small", "large", "both_sizes")
        .agg(n_shared.alias("n_shared"), similarity.alias("similarity"))
        .filter(col("similarity") >= threshold)
        .drop("both_sizes")
    )
    pairs = verified_pairs.union(
        representatives.select("set_id", "set_id", "size", lit(1.0))
    )
    for side in ("small", "large"):
        pairs = pairs.join(
            set_groups.select("first", "set_id").toDF(side, f"{side}_id"), side
        )
    return pairs.filter("small != large OR small_id < large_id").select(
        least("small_id", "large_id").alias("set_a"),
        greatest("small_id", "large_id").alias("set_b"),
        "n_shared",
        "similarity",
    )


def find_candidate_pairs(
    members: DataFrame, threshold: float, miss_chance: float
) -> DataFrame:
    """Return `(small, large, both_sizes)` for sets in `(set_id, size, member)` that share a band.

    Hot buckets are split by rare members. Each bucket is then divided into blocks, which are joined
    to the whole bucket in separate tasks.
    """
    postings = _build_postings(members, threshold, miss_chance)
    collisions = _split_hot_buckets(
        _drop_singleton_buckets(postings), members, threshold
    )
    n_blocks = ceil(col("count") / _BLOCK_SIZE)
    salted = collisions.select("bucket", pmod(xxhash64("set"), n_blocks), "set")
    replicated = collisions.select(
        "bucket", explode(sequence(lit(0), n_blocks - 1)), "set"
    )
    small, large = col("small"), col("large")
    return (
        salted.toDF("bucket", "block", "small")
        .join(replicated.toDF("bucket", "block", "large"), ["bucket", "block"])
        .filter((small < large) & (small["size"] / large["size"] >= threshold))
        .select(small["set_id"], large["set_id"], small["size"] + large["size"])
        .toDF("small", "large", "both_sizes")
        .distinct()
    )


def _build_postings(
    members: DataFrame, threshold: float, miss_chance: float
) -> DataFrame:
    """Return a `(bucket, set)` posting for each band of each set.

    Members are shuffled before hashing. Otherwise, every task would shuffle all the bands of every
    set it holds a member of, which is only worthwhile for large sets.
    """
    band_size = next(
        (
            n
            for n in range(1, _MAX_BAND_ROWS)
            if threshold ** (n + 1) < _BAND_MATCH_PROBABILITY
        ),
        _MAX_BAND_ROWS,
    )
    n_bands = math.ceil(
        math.log(miss_chance) / math.log(max(1 - threshold**band_size, miss_chance))
    )
    min_hashes = [F.min(xxhash64("seeded", lit(seed))) for seed in range(band_size)]

    def hash_bands(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("band", explode(sequence(lit(1), lit(n_bands))))
            .withColumn("seeded", xxhash64("member", "band"))
            .groupBy("set_id", "size", "band")
            .agg(xxhash64(*min_hashes).alias("bucket"))
            .select("bucket", struct("size", "set_id").alias("set"))
        )

    n_sets = members.agg(F.sum(1 / col("size"))).first()[0] or 0
    n_cores = members.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, math.ceil(n_sets * n_bands / _BANDS_PER_TASK))
    is_large = col("size") > _LARGE_SET_SIZE
    colocated = members.filter(~is_large).repartition(n_partitions, "size", "set_id")
    return hash_bands(colocated.sortWithinPartitions("set_id")).union(
        hash_bands(members.filter(is_large))
    )


def _drop_singleton_buckets(postings: DataFrame) -> DataFrame:
    """Drop buckets with a single posting and add the bucket size as `count`."""
    postings = write_scratch_table(postings, "bands")
    buckets = write_scratch_table(
        postings.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    return write_scratch_table(lookup_join(postings, buckets, ["bucket"]), "bands")


def _split_hot_buckets(
    postings: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Split each hot bucket into one sub-bucket per rare member, if that yields fewer pairs.

    A very frequent member can supply every MinHash value of a band, grouping sets that have nothing
    else in common. Similar sets also share a rare member, so splitting loses no similar pairs.
    """
    # Splitting emits a row per rare member, which does not help if those outnumber the pairs.
    grouped = postings.filter(col("count") > _HOT_BUCKET_THRESHOLD).groupBy(
        "bucket", "count"
    )
    hot_buckets = (
        grouped.agg(avg("set.size").alias("size"))
        .filter("count > size")
        .select("bucket")
    )
    hot_postings, n_hot = write_scratch_table_with_count(
        lookup_join(postings, hot_buckets, ["bucket"]), "crowds"
    )
    if not n_hot:
        return postings
    hot_members = lookup_join(
        members, hot_postings.select("set.set_id").distinct(), ["set_id"]
    )
    with_prefix = hot_postings.join(
        _select_prefix_members(hot_members, threshold), "set"
    )
    rehashed = with_prefix.select(
        xxhash64("bucket", "member"), "set", "bucket", "count"
    )
    split_postings = _drop_singleton_buckets(
        rehashed.toDF("bucket", "set", "crowd", "crowd_size")
    )

    pair_counts = split_postings.groupBy("crowd", "crowd_size").agg(
        F.sum(col("count") - 1).alias("n_meetings")
    )
    unsplit_buckets = pair_counts.filter(
        "n_meetings >= crowd_size * (crowd_size - 1)"
    ).select("crowd")
    split_buckets = write_scratch_table(hot_buckets.subtract(unsplit_buckets), "crowds")
    replacements = lookup_join(
        split_postings, split_buckets.toDF("crowd"), ["crowd"]
    ).select("bucket", "set", "count")
    return postings.join(split_buckets, "bucket", "anti").unionByName(replacements)


def _select_prefix_members(members: DataFrame, threshold: float) -> DataFrame:
    """Return `(set, member)` for each set's rarest members (prefix filtering).

    The prefix is long enough that the remaining members alone cannot reach the threshold. All sets
    use the same member order, so the rarest member two similar sets share is in both prefixes.
    """
    with_counts = lookup_join(members, members.groupBy("member").count(), ["member"])
    n_rarer = (
        row_number().over(Window.partitionBy("set_id").orderBy("count", "member")) - 1
    )
    ranked = with_counts.withColumn("share_left", (col("size") - n_rarer) / col("size"))
    prefix_members = ranked.filter(col("share_left") >= threshold)
    return prefix_members.select(struct("size", "set_id").alias("set"), "member")


def _find_identical_sets(members: DataFrame, min_size: int) -> DataFrame:
    """Return `(set_id, size, first)`, where `first` is the smallest id with the same members."""
    digests = [
        bit_xor(xxhash64(lit(half), "member")).alias(half) for half in ("high", "low")
    ]
    sets = members.groupBy("set_id").agg(count("*").alias("size"), *digests)
    sets = sets.filter(col("size") >= min_size)
    fingerprint_cols = ["size", "high", "low"]
    representatives = sets.groupBy(*fingerprint_cols).agg(
        F.min("set_id").alias("first")
    )
    return lookup_join(sets, representatives, fingerprint_cols).select(
        "set_id", "size", "first"
    )
