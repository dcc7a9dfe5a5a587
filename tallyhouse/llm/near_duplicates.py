"""Near-duplicate detection using MinHash LSH, an odd sketch prefilter and exact verification.

Documents with identical shingle sets are first deduplicated to one representative. Representatives
that share a band are then linked in three passes, each skipping pairs that are already connected:

1. Compare each with its closest bucket leader. This connects a group of any size in linear time.
2. Compare each one outside a bucket's largest component with its closest candidate in that bucket.
3. Compare all remaining pairs that pass the prefilter, so that no edge is missed.

After the first pass, each document's shingles that also occur in another component are counted.
This gives an exact upper bound on its overlap, and prunes documents that only share boilerplate
from the large buckets that boilerplate creates. The rest of each bucket is compared in tiles of
bounded size, using only sketches. Only pairs that pass the prefilter are materialised as rows, and
only their texts are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    shiftleft,
    struct,
    when,
    zip_with,
)

from tallyhouse.llm import batches, tiles
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.odd_sketches import (
    SKETCH_SCHEMA,
    Sketcher,
    pairwise_hamming_distances,
)
from tallyhouse.operators.joins import lookup_join, filter_by_keys
from tallyhouse.scratch import (
    releases_scratch,
    write_scratch_table,
    write_scratch_table_with_count,
)


@releases_scratch
def near_duplicate_groups(
    docs: DataFrame, sketcher: Sketcher = Sketcher(), block_size: int = 1024
) -> DataFrame:
    """Group near duplicates, returning `(doc_id, n_shingles, component_id, kept)` for every row.

    `component_id` is the lowest id in the connected component of near duplicates, and `kept` marks
    the document with that id. Null, empty and blank texts have no shingles and never match. Rows
    that share an id count as one document, with the matches of all their texts. A row with a null
    id never matches, has no component and is kept. `block_size` does not affect the result.
    """
    sketches = write_scratch_table(
        batches.map_texts(docs, sketcher.describe, SKETCH_SCHEMA), "sketches"
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    canonical_ids = valid_sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("b")
    )
    duplicates = lookup_join(
        valid_sketches.selectExpr("fingerprint", "doc_id AS a"),
        canonical_ids,
        ["fingerprint"],
    )
    duplicates = write_scratch_table(duplicates.filter("a != b"), "copies")
    duplicate_keys = duplicates.select("fingerprint", col("a").alias("doc_id"))
    representatives = filter_by_keys(valid_sketches, duplicate_keys, "anti")

    members = write_scratch_table(_get_bucket_members(representatives), "members")
    member_ids = write_scratch_table(members.select("doc_id").distinct(), "ids")
    member_sketches = write_scratch_table(
        filter_by_keys(representatives, member_ids).distinct(), "sketches"
    )
    texts = write_scratch_table(
        filter_by_keys(select_texts(docs), member_ids).distinct(), "texts"
    )

    leader_pairs = write_scratch_table(
        _pair_with_leaders(members, member_sketches, sketcher), "pairs"
    )
    edges = _confirmed(leader_pairs, texts, sketcher)
    roots = connected_components(duplicates.select("a", "b").union(edges))

    members = write_scratch_table(
        _get_unresolved_bucket_members(members, roots, block_size), "members"
    )
    member_sketches = write_scratch_table(
        _with_overlap_bounds(member_sketches, members, texts, sketcher), "sketches"
    )
    members = _filter_by_overlap_bound(members, member_sketches, sketcher)
    for best_only in (True, False):
        members = write_scratch_table(
            _get_unresolved_bucket_members(members, roots, block_size), "members"
        )
        candidates = _screened_pairs(members, member_sketches, sketcher, best_only)
        pairs, n_pairs = write_scratch_table_with_count(candidates, "pairs")
        if not n_pairs:
            break
        roots = connected_components(
            roots.toDF("a", "b").union(_confirmed(pairs, texts, sketcher))
        )

    min_ids = roots.groupBy("root").agg(F.min("node").alias("least"))
    doc_components = lookup_join(
        roots.withColumnRenamed("node", "doc_id"), min_ids, ["root"]
    )
    component_id = coalesce("least", "doc_id")
    return lookup_join(
        sketches.select("doc_id", "n_shingles"), doc_components, ["doc_id"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """Keep the lowest-id row, with all its columns, from each of the `near_duplicate_groups`.

    If several rows share that id, keep the one whose text sorts first. All null-id rows are kept.
    """
    groups = near_duplicate_groups(docs, sketcher).filter("doc_id IS NOT NULL")
    duplicate_ids = (
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    duplicate_ids = write_scratch_table(duplicate_ids, "ids")
    unique_docs = filter_by_keys(docs, duplicate_ids.select("doc_id"), "anti")
    repeated_id_docs = filter_by_keys(
        docs, duplicate_ids.filter("kept").select("doc_id")
    )
    first_row = min_by(struct("*"), coalesce("text", lit(""))).alias("row")
    return unique_docs.unionByName(
        repeated_id_docs.groupBy("doc_id").agg(first_row).select("row.*")
    )


def _get_bucket_members(representatives: DataFrame) -> DataFrame:
    """Return `(bucket, doc_id, leaders)` for LSH buckets with more than one document.

    A bucket's leaders are its lowest-id document and its shortest document. The shortest is the
    most similar to all documents that share a passage.
    """
    size_key = (shiftleft("n_shingles", 32) + F.hash("doc_id")).alias("size")
    postings = representatives.select(
        explode("bands").alias("bucket"), "doc_id", size_key
    )
    leaders = array(F.min("doc_id"), min_by("doc_id", "size")).alias("leaders")
    is_shared = (F.min("doc_id") != F.max("doc_id")).alias("is_shared")
    shared_buckets = (
        postings.groupBy("bucket").agg(leaders, is_shared).filter("is_shared")
    )
    return lookup_join(postings, shared_buckets, ["bucket"]).select(
        "bucket", "doc_id", "leaders"
    )


def _pair_with_leaders(
    members: DataFrame, sketches: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Pair each document `a` with its closest leader `b` by sketch, if it passes the prefilter."""
    pairs = (
        members.select("doc_id", explode("leaders"))
        .toDF("a", "b")
        .filter("a != b")
        .distinct()
    )
    for side in "ab":
        pairs = lookup_join(
            pairs, sketches.select("doc_id", "sketch").toDF(side, f"of_{side}"), [side]
        )
    word_distances = zip_with("of_a", "of_b", lambda a, b: bit_count(a.bitwiseXOR(b)))
    distance = aggregate(word_distances, lit(0), lambda acc, x: acc + x)
    pairs = pairs.select("a", "b", distance.alias("distance"))
    return _select_closest_pairs(pairs.filter(col("distance") <= sketcher.max_odd_bits))


def _select_closest_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.min(struct("distance", "b"))["b"].alias("b"))


def _get_unresolved_bucket_members(
    members: DataFrame, roots: DataFrame, block_size: int
) -> DataFrame:
    """Return `(bucket, doc_id, root, block, reach)` for buckets that span multiple components.

    Each member must be compared with the first `reach` blocks of its bucket. The largest component
    occupies the last blocks, which do not need to be compared with each other.
    """
    with_roots = lookup_join(
        members.drop("root"), roots.toDF("doc_id", "root"), ["doc_id"], "left"
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "doc_id"))
    main_component = F.max(struct("count", "root"))
    block_layout = (
        with_roots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            main_component["root"].alias("main"),
            tiles.compute_block_count(main_component["count"], block_size).alias(
                "n_main"
            ),
            tiles.compute_block_count(
                F.sum("count") - main_component["count"], block_size
            ).alias("n_other"),
        )
    )
    is_main = col("root") == col("main")
    n_main = col("n_main")
    n_other = col("n_other")
    block = when(is_main, n_other + tiles.assign_block("doc_id", n_main))
    return lookup_join(with_roots, block_layout.filter(n_other > 0), ["bucket"]).select(
        "bucket",
        "doc_id",
        "root",
        block.otherwise(tiles.assign_block("doc_id", n_other)).alias("block"),
        when(is_main, n_other).otherwise(n_other + n_main).alias("reach"),
    )


def _with_overlap_bounds(
    sketches: DataFrame, members: DataFrame, texts: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Return member sketches with `n_shared`, the count of shingles also in another component."""
    doc_roots = write_scratch_table(members.select("doc_id", "root").distinct(), "ids")
    texts = filter_by_keys(texts, doc_roots.select("doc_id"))
    shingle_sets = batches.map_texts(
        texts, sketcher.list_hashes, "hashes array<bigint>"
    )
    shingle_sets = write_scratch_table(
        shingle_sets.join(doc_roots, "doc_id"), "shingles"
    )
    shingles = shingle_sets.select("doc_id", "root", explode("hashes").alias("shingle"))
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("root") != F.max("root")).alias("is_shared")
    )
    shared_shingles = lookup_join(
        shingles, shingle_flags.filter("is_shared"), ["shingle"], "semi"
    )
    return sketches.join(
        shared_shingles.groupBy("doc_id").agg(count("*").alias("n_shared")), "doc_id"
    )


def _filter_by_overlap_bound(
    members: DataFrame, sketches: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Keep members with enough shared shingles to possibly match another member of their bucket."""
    with_counts = lookup_join(
        members, sketches.select("doc_id", "n_shingles", "n_shared"), ["doc_id"]
    )
    min_sizes = with_counts.groupBy("bucket").agg(F.min("n_shingles").alias("smallest"))
    n_shared = least("n_shared", "n_shingles")
    can_match = sketcher.is_enough(
        n_shared, col("n_shingles"), greatest("smallest", n_shared)
    )
    return (
        lookup_join(with_counts, min_sizes, ["bucket"])
        .filter(can_match)
        .select("bucket", "doc_id")
    )


def _screened_pairs(
    members: DataFrame, sketches: DataFrame, sketcher: Sketcher, best_only: bool
) -> DataFrame:
    """Return the pairs `(a, b)` from different components of a bucket that pass the prefilter."""

    def prefilter_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            bucket_tiles = zip(
                batch["bucket"].to_pylist(), tiles.iter_tiles(batch["members"])
            )
            candidates = [
                _screen_tile(bucket, tile, sketcher, best_only)
                for bucket, tile in bucket_tiles
            ]
            yield pa.record_batch(
                list(np.concatenate(candidates, axis=1)), ["a", "b", "distance"]
            )

    columns = [
        "doc_id",
        "root",
        "n_shingles",
        "n_shared",
        "bands",
        "sketch",
        "parities",
    ]
    tiled_members = tiles.group_into_tiles(
        lookup_join(members, sketches, ["doc_id"]), ["bucket"], columns
    )
    pairs = tiled_members.mapInArrow(
        prefilter_batches, "a bigint, b bigint, distance bigint"
    )
    return _select_closest_pairs(pairs) if best_only else pairs.select("a", "b")


def _screen_tile(
    bucket: int, tile: tiles.Tile, sketcher: Sketcher, best_only: bool
) -> np.ndarray:
    """Return a `(3, n)` array with the two ids and Hamming distance of each candidate pair."""
    low = np.flatnonzero(tile["is_low"])
    high = np.flatnonzero(tile["is_high"])
    distances = pairwise_hamming_distances(tile["sketch"][low], tile["sketch"][high])
    is_cross_component = tile["root"][low, None] != tile["root"][high]
    row, column = np.nonzero(is_cross_component & (distances <= sketcher.max_odd_bits))
    a = low[row]
    b = high[column]
    distance = distances[row, column]

    selected = np.flatnonzero(_passes_overlap_bounds(tile, a, b, sketcher))
    if best_only:
        selected = selected[
            np.lexsort([tile["doc_id"][b[selected]], distance[selected]])
        ]
        selected = selected[np.unique(a[selected], return_index=True)[1]]
    else:
        # Emit each pair once: in one direction, and only for the first band the two share.
        is_canonical = ~tile["is_high"][a] | (tile["doc_id"][a] < tile["doc_id"][b])
        selected = selected[is_canonical[selected]]
        band_idx = (tile["bands"][a[selected[:1]]] == bucket).any(axis=0).argmax()
        for band in tile["bands"].T[:band_idx]:
            selected = selected[band[a[selected]] != band[b[selected]]]
    return np.stack(
        [tile["doc_id"][a[selected]], tile["doc_id"][b[selected]], distance[selected]]
    )


def _passes_overlap_bounds(
    tile: tiles.Tile, a: np.ndarray, b: np.ndarray, sketcher: Sketcher
) -> np.ndarray:
    """Check whether each pair can still match, given two exact upper bounds on its overlap."""
    size_a = tile["n_shingles"][a]
    size_b = tile["n_shingles"][b]
    n_differing = np.zeros(len(a), np.int64)
    for words in np.hsplit(tile["parities"].view(np.uint64), 8) if len(a) else ():
        n_differing += np.bitwise_count(words[a] ^ words[b]).sum(axis=1, dtype=np.int64)
    bounds = (
        tile["n_shared"][a],
        tile["n_shared"][b],
        (size_a + size_b - n_differing) // 2,
    )
    return sketcher.is_enough(np.min(bounds, axis=0), size_a, size_b)


def _confirmed(pairs: DataFrame, texts: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Return the candidate pairs `(a, b)` whose full texts are verified as near duplicates."""

    def verify_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            text_pairs = zip(batch["of_a"], batch["of_b"])
            is_near_duplicate = [
                sketcher.are_near(a.as_py(), b.as_py()) for a, b in text_pairs
            ]
            yield batch.select(["a", "b"]).filter(
                pa.array(is_near_duplicate, pa.bool_())
            )

    joined = pairs
    for side in "ab":
        side_texts = texts.select("doc_id", col("text").cast("binary")).toDF(
            side, f"of_{side}"
        )
        joined = lookup_join(
            joined, filter_by_keys(side_texts, pairs.select(side)), [side]
        )
    return joined.mapInArrow(verify_batches, "a bigint, b bigint")
