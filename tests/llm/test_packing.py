"""Tests for retrieval-based packing: token coverage, full windows and BM25 neighbour ranking."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.batches import lengths_to_offsets
from tallyhouse.llm.bm25 import Bm25Index
from tallyhouse.llm.packing import fill_windows, pack_by_retrieval
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.samples import words


def get_sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def test_bm25_scores_match_reference_formula(chance):
    docs = [
        [int(chance.paretovariate(0.5)) % 500 for _ in range(n % 30)]
        for n in range(200)
    ]
    idf = np.random.default_rng(0).uniform(size=500)
    index = Bm25Index(
        np.array(sum(docs, [])), lengths_to_offsets(list(map(len, docs))), idf, 12.0
    )

    def score_term(term, doc):
        tf = doc.count(term)
        return idf[term] * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(doc) / 12))

    for seed in range(30):
        expected = [
            sum(score_term(term, doc) for term in set(docs[seed])) for doc in docs
        ]
        assert index.scores(seed) == pytest.approx(expected, rel=1e-5)


def test_fill_windows_picks_top_unused_neighbours_and_seeds_next_window_with_overflow():
    scores = {0: [9, 1, 5, 7, 1], 2: [8, 3, 9, 8, 3]}
    assert list(
        fill_windows([12, 2, 6, 3, 4], lambda seed: np.array(scores[seed]), 10)
    ) == [
        (0, 0, 10, 0, 0, None),
        (0, 10, 2, 1, 0, None),
        (3, 0, 3, 1, 2, 7),
        (2, 0, 5, 1, 5, 5),
        (2, 5, 1, 2, 0, None),
        (1, 0, 2, 2, 1, 3),
        (4, 0, 4, 2, 3, 3),
    ]


def test_each_sample_token_is_packed_exactly_once(
    spark, sample_dir, sample_texts, token_ids
):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    covered = Counter()
    ids = {
        n: np.array([*token_ids(text), 1], "<u4") for n, text in sample_texts.items()
    }
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(pieces):
        assert (start, doc_tokens) == (covered[doc_id], len(ids[doc_id]))
        assert checksum == zlib.crc32(ids[doc_id][start : start + length])
        covered[doc_id] += length
    assert covered == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert set(sorted(get_sequence_lengths(pieces))[1:]) == {2048}


def test_sequences_rarely_mix_topics(documents, tokenizer_path, chance):
    common = words(chance, 10)
    topics = [words(chance, 20) for _ in range(5)]
    texts = [" ".join(chance.sample(topics[n % 5], 8) + common) for n in range(300)]
    sequence_topics = defaultdict(set)
    for piece in pack_by_retrieval(
        documents(texts), tokenizer_path, window=200
    ).collect():
        sequence_topics[piece.sequence_id].add(piece.doc_id % 5)
    assert sum(len(ids) > 1 for ids in sequence_topics.values()) <= 0.1 * len(
        sequence_topics
    )


def test_documents_with_rare_words_in_common_share_a_shard(
    documents, tokenizer_path, chance
):
    common = words(chance, 100)
    rare = [words(chance, 3) for _ in range(100)]
    docs = documents(
        [" ".join(common + rare[n // 2] + words(chance, 3)) for n in range(200)]
    )
    pieces = pack_by_retrieval(docs, tokenizer_path, shard_tokens=5000).collect()
    shards = {piece.doc_id: piece.sequence_id >> 32 for piece in pieces}
    assert len(set(shards.values())) >= 10
    assert sum(shards[n] == shards[n + 1] for n in range(0, 200, 2)) >= 80


def test_duplicate_texts_are_sharded_evenly_regardless_of_partitioning(
    documents, tokenizer_path
):
    docs = documents(["the very same text"] * 1000)
    baseline_df, repartitioned_df = (
        pack_by_retrieval(df, tokenizer_path, window=64, shard_tokens=13_000)
        for df in (docs, docs.repartition(3))
    )
    pieces = collect_sorted_rows(baseline_df)
    per_shard = Counter(piece[4] >> 32 for piece in pieces)
    assert len(per_shard) == 10 and max(per_shard.values()) < 150
    assert_rows(repartitioned_df, pieces)


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicate_rows_do_not_skew_shards(documents, tokenizer_path, doc_id):
    docs = documents([(doc_id, "the very same text")] * 1000)
    pieces = pack_by_retrieval(
        docs, tokenizer_path, window=64, shard_tokens=13_000
    ).collect()
    per_shard = Counter(piece.sequence_id >> 32 for piece in pieces)
    assert len(per_shard) == 10 and max(per_shard.values()) < 150
    assert sum(get_sequence_lengths(pieces)) == 5000


@pytest.mark.parametrize(
    "rows",
    [
        [
            (1, None),
            (2, ""),
            (None, "a <|endoftext|>"),
            (3, "b"),
            (3, "b"),
            (4, "é, " * 50_000),
        ],
        [(1, None)],
        [],
    ],
)
def test_handles_edge_case_rows(documents, tokenizer_path, token_ids, rows):
    pieces = pack_by_retrieval(documents(rows), tokenizer_path, window=1000).collect()
    packed_tokens = Counter(
        (piece.doc_id, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    expected = [
        (n, *entry) for n, text in rows for entry in enumerate([*token_ids(text), 1])
    ]
    assert packed_tokens == Counter(expected)
    assert all(length <= 1000 for length in get_sequence_lengths(pieces))
