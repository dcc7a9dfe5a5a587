"""Pack related documents into the same training sequence using lexical retrieval.

The corpus is partitioned into shards of equal weight, each with a BM25 inverted index. Each context
window starts with a seed document and is filled with its unused neighbours in descending score
order. A document that overflows is split, and its remainder seeds the next window, so only the last
window of a shard needs padding.
See Zhao et al., "Analysing the impact of sequence composition on language model pre-training".

The routing key is a MinHash that weights terms by IDF, as BM25 does, so documents that share rare
terms tend to land in the same shard. Token ids are shuffled once; raw text is never shuffled.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm import batches
from tallyhouse.llm.bm25 import Bm25Index
from tallyhouse.llm.token_counts import encode_texts
from tallyhouse.llm.transducer import Transducer, read_tokenizer_definition
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import write_scratch_table

# Hash terms into buckets to bound the size of the corpus statistics and the number of routing keys.
_N_BUCKETS = 1 << 20
_BUCKETS_PER_ROW = 1 << 12

# Fixed overhead added to each document's token count, so documents per shard are bounded too.
_DOC_WEIGHT = 128

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, seed_score double, ids binary"
)


class Piece(NamedTuple):
    """A span of `length` tokens from position `start` in a document, at `offset` in a window."""

    doc: int
    start: int
    length: int
    window: int
    offset: int
    seed_score: float | None


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 2048,
    eos_id: int = 1,
    shard_tokens: int = 2_000_000,
) -> DataFrame:
    """Pack documents into training sequences and return one row per piece.

    The output is `(doc_id, start, length, doc_tokens, sequence_id, offset, seed_score, ids)`.

    Each document is tokenized and terminated with `eos_id`, and every token is in exactly one piece.
    `ids` stores the tokens as little-endian 32-bit integers. The pieces of a sequence are contiguous
    from offset 0 to at most `window`; `seed_score` is their BM25 score against the seed, which comes
    first. Sequence ids are unique but not consecutive. Ties are broken by the smaller document id.

    Every row counts as a document, including duplicates and rows with a null id, and any number of
    such rows is distributed across shards. Null or empty text encodes to `eos_id` alone, and long
    documents span multiple sequences.
    """
    spark = docs.sparkSession
    definition = vocabulary, _, word_suffix, _ = read_tokenizer_definition(
        tokenizer_path
    )
    is_word_end = np.zeros(max(eos_id, *vocabulary.values()) + 1, bool)
    is_word_end[
        [
            token_id
            for token, token_id in vocabulary.items()
            if token.endswith(word_suffix)
        ]
    ] = True
    hasher = _WordHasher(is_word_end)
    get_transducer = batches.cache_per_worker(spark, Transducer, *definition)

    def tokenize(texts: pa.Array) -> list:
        ids, offsets = encode_texts(get_transducer(), texts)
        ids = np.insert(ids.astype(hasher.id_type), offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        encoded = batches.pack_bytes(ids, offsets)
        return [
            encoded,
            np.diff(offsets) + _DOC_WEIGHT,
            np.diff(hasher.terms(encoded)[1]),
        ]

    token_schema = "ids binary, weight bigint, n_words bigint"
    # Materialize the row numbers so that a retried task routes each row to the same shard.
    row_no = monotonically_increasing_id().alias("row_no")
    tokenized = batches.map_texts(docs, tokenize, token_schema).select("*", row_no)
    tokenized = write_scratch_table(tokenized, "tokens")
    n_docs, mean_length = tokenized.agg(count("*"), avg("n_words")).first()
    idf = spark.sparkContext.broadcast(_compute_bucket_idf(tokenized, hasher, n_docs))
    schema = StructType.fromDDL(_PIECE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf("bigint")
    def route(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = _compute_routing_ranks(idf.value, n_docs)
        for encoded in id_batches:
            routing_keys = [
                hasher.routes(encoded[chunk], ranks)
                for chunk in batches.iter_slices(encoded)
            ]
            yield pa.array(np.concatenate(routing_keys))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        encoded = shard["ids"].combine_chunks()
        ids, offsets = batches.unpack_bytes(encoded, hasher.id_type)
        index = Bm25Index(*hasher.terms(encoded), idf.value, mean_length or 1.0)
        *placements, scores = zip(
            *fill_windows(np.diff(offsets).tolist(), index.scores, window)
        )
        doc_idx, start, length, window_idx, offset = np.array(placements)
        packed = ids[batches.concat_ranges(offsets[doc_idx] + start, length)].astype(
            "<u4"
        )
        sequence_id = shard["shard"][0].as_py() << 32 | window_idx
        metadata = [
            start,
            length,
            np.diff(offsets)[doc_idx],
            sequence_id,
            offset,
            scores,
        ]
        token_bytes = batches.pack_bytes(packed, batches.lengths_to_offsets(length))
        return pa.table(
            [shard["doc_id"].take(doc_idx), *metadata, token_bytes], schema=arrow_schema
        )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for the join's null filter.
    routed = tokenized.withColumn("route", route.asNondeterministic()("ids"))
    return (
        _assign_shards(routed, shard_tokens)
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def fill_windows(
    lengths: list[int], score_fn: Callable[[int], np.ndarray], window: int
) -> Iterator[Piece]:
    """Greedily pack documents into windows, following each seed with its top-scoring neighbours."""
    is_used = np.zeros(len(lengths), bool)
    position, seed, scores = 0, 0, None
    for _ in lengths:
        if position % window == 0:
            doc_idx = int(is_used.argmin())
        else:
            if scores is None:
                scores = np.where(is_used, -np.inf, score_fn(seed))
            doc_idx = int(scores.argmax())
            score, scores[doc_idx] = float(scores[doc_idx]), -np.inf
        is_used[doc_idx], start = True, 0
        while start < lengths[doc_idx]:
            window_idx, offset = divmod(position, window)
            if offset == 0:
                seed, scores, score = doc_idx, None, None
            length = min(lengths[doc_idx] - start, window - offset)
            yield Piece(doc_idx, start, length, window_idx, offset, score)
            start = start + length
            position = position + length


class _WordHasher:
    """Computes 31-bit word hashes directly from documents' serialized token ids."""

    def __init__(self, is_word_end: np.ndarray):
        self.id_type = "<u2" if len(is_word_end) <= 1 << 16 else "<u4"
        self._ends_word = is_word_end
        self._lots = np.random.default_rng(0).integers(
            0, 1 << 32, len(is_word_end), np.uint32
        )

    def terms(self, encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened term hashes of all documents and each document's start offset."""
        ids, offsets = batches.unpack_bytes(encoded, self.id_type)
        is_word_end = self._ends_word[ids]
        token_hashes = self._lots[ids]
        is_word_end[offsets[1:] - 1] = True
        # Combine each token with the previous one in its word to make the hash order-sensitive.
        token_hashes[1:] *= (token_hashes[:-1] * ~is_word_end[:-1]) << np.uint32(
            1
        ) | np.uint32(1)
        word_ends = np.flatnonzero(is_word_end)
        word_hashes = np.diff(
            np.cumsum(token_hashes, dtype=np.uint32)[word_ends], prepend=np.uint32(0)
        )
        doc_offsets = np.searchsorted(word_ends, offsets)
        terms_without_eos = np.delete(word_hashes >> np.uint32(1), doc_offsets[1:] - 1)
        return terms_without_eos, doc_offsets - np.arange(len(doc_offsets))

    def routes(self, encoded: pa.Array, ranks: np.ndarray) -> np.ndarray:
        """Return each document's routing key: the minimum rank among its term buckets."""
        terms, offsets = self.terms(encoded)
        n_words = np.diff(offsets)
        routing_keys = np.zeros(len(encoded), np.int64)
        term_ranks = ranks[terms % _N_BUCKETS]
        routing_keys[n_words > 0] = np.minimum.reduceat(
            term_ranks, offsets[:-1][n_words > 0]
        )
        return routing_keys


def _compute_bucket_idf(
    tokenized: DataFrame, hasher: _WordHasher, n_docs: int
) -> np.ndarray:
    """Compute the BM25 IDF of each term bucket, pre-aggregating document frequencies per task."""

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_N_BUCKETS, np.int64)
        for batch in record_batches:
            for chunk in batches.iter_slices(batch["ids"]):
                terms, offsets = hasher.terms(batch["ids"][chunk])
                _, buckets, _ = batches.count_per_list(terms % _N_BUCKETS, offsets)
                counts += np.bincount(buckets, minlength=_N_BUCKETS)
        parts = counts.reshape(-1, _BUCKETS_PER_ROW)
        yield pa.record_batch(
            {"part": np.arange(len(parts)), "counts": batches.matrix_to_lists(parts)}
        )

    def merge_counts(
        key: tuple, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            batches.lists_to_matrix(batch["counts"]).sum(axis=0)
            for batch in record_batches
        )
        yield pa.record_batch(
            {"part": [key[0].as_py()], "counts": batches.matrix_to_lists(total[None])}
        )

    schema = "part bigint, counts array<bigint>"
    partial_counts = tokenized.select("ids").mapInArrow(count_partition, schema)
    totals = (
        partial_counts.groupBy("part")
        .applyInArrow(merge_counts, schema)
        .toArrow()
        .sort_by("part")
    )
    doc_freqs = (
        batches.lists_to_matrix(totals["counts"]).ravel()
        if n_docs
        else np.zeros(_N_BUCKETS)
    )
    return _idf(doc_freqs, n_docs)


def _idf(doc_freqs: np.ndarray | int, n_docs: int) -> np.ndarray:
    return np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(np.float32)


def _compute_routing_ranks(idf: np.ndarray, n_docs: int) -> np.ndarray:
    """Rank buckets in a seeded random order, with the chance of ranking first proportional to IDF.

    Terms that occur in only one document cannot match a neighbour, so they rank last.
    """
    random_keys = np.random.default_rng(0).exponential(size=len(idf))
    shared = np.flatnonzero(idf < _idf(1, n_docs))
    ranks = np.full(len(idf), len(shared), np.int32)
    ranks[shared[np.argsort(random_keys[shared] / idf[shared])]] = np.arange(
        len(shared)
    )
    return ranks


def _assign_shards(tokenized: DataFrame, shard_tokens: int) -> DataFrame:
    """Return `(doc_id, ids, shard)`, range-partitioning on the routing keys' cumulative weight.

    Each document is hashed to a position within its key's range. Small keys thus share a shard,
    while a skewed key, such as a large duplicate group, spans as many shards as needed. There are at
    most `_N_BUCKETS` routing keys, so their totals are safe to collect and broadcast.
    """
    routes = tokenized.groupBy("route").agg(F.sum("weight").alias("width"))
    routes = routes.toArrow().sort_by("route")
    offsets = batches.lengths_to_offsets(routes["width"].to_numpy())
    routes = routes.append_column("begin", pa.array(offsets[:-1]))
    n_shards = max(1, round(offsets[-1] / shard_tokens))
    position = col("begin") + pmod(xxhash64("doc_id", "ids", "salt"), col("width"))
    shard = floor(position * (n_shards / max(1, int(offsets[-1])))).alias("shard")
    routes = broadcast(tokenized.sparkSession.createDataFrame(routes))
    return (
        _with_salt(tokenized, shard_tokens)
        .join(routes, "route")
        .select("doc_id", "ids", shard)
    )


def _with_salt(tokenized: DataFrame, shard_tokens: int) -> DataFrame:
    """Add a per-row `salt` for duplicated ids whose total weight exceeds half a shard.

    The salt is null for all other rows, so their shard does not depend on the input partitioning.
    """
    is_skewed = (count("*") > 1) & (2 * F.sum("weight") > shard_tokens)
    skewed_ids = (
        tokenized.groupBy("doc_id").agg(is_skewed.alias("is_heavy")).where("is_heavy")
    )
    if skewed_ids.count() == 0:
        return tokenized.withColumn("salt", lit(None))
    flagged = lookup_join(
        tokenized, write_scratch_table(skewed_ids, "ids"), ["doc_id"], "left"
    )
    return flagged.withColumn("salt", when(col("is_heavy"), col("row_no")))
