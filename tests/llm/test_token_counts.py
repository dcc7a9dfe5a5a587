"""Tests for the transducer and its prefix scan against the tokenizers library."""

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries, token_counts, transducer
from tallyhouse.llm.corpus import get_tokenizer_path
from tallyhouse.llm.token_counts import (
    count_texts,
    count_tokens,
    encode_texts,
    prefix_scan,
)
from tallyhouse.llm.transducer import Transducer, read_tokenizer_definition
from tests.compare import assert_rows

TEXT_FRAGMENTS = [*"aeln'srvtdmL -=!1½ \n\0\x1c\x85\xa0éİΣß中😀̸́가", "tion", "the"]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>"]
REPETITIVE_TEXTS = ["a" * 20_001, "x" + "-" * 9000, "ha" * 5000 + "!", "'" * 999 + "s"]


@pytest.fixture(scope="module")
def machine(tokenizer_path):
    return Transducer(*read_tokenizer_definition(tokenizer_path))


@pytest.fixture
def texts(chance):
    fuzzed = [
        "".join(chance.choices(TEXT_FRAGMENTS, k=chance.randrange(60)))
        for _ in range(800)
    ]
    random_unicode = [
        "".join(map(chr, chance.choices(range(0xD000), k=40))) for _ in range(50)
    ]
    return fuzzed + random_unicode + REPETITIVE_TEXTS


@pytest.mark.parametrize("chunk_length", [19, 256])
def test_counts_are_independent_of_chunk_boundaries(
    machine, texts, token_ids, chunk_length
):
    counts = count_texts(machine, texts, chunk_length)
    assert counts.tolist() == [len(token_ids(text)) for text in texts]


def test_transitions_emit_correct_ids_after_state_eviction(
    machine, texts, token_ids, monkeypatch
):
    monkeypatch.setattr(transducer, "_MAX_STATES", 50)
    monkeypatch.setattr(token_counts, "_LANES", 40)
    ids, offsets = encode_texts(machine, pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(token_ids, texts)
    )


def test_prefix_scan_matches_sequential_composition():
    exit_states, counts = np.random.default_rng(0).integers(4, size=(2, 37, 4))
    states, totals = np.arange(4), np.zeros(4, int)
    for chunk, (scan_states, scan_totals) in enumerate(
        zip(*prefix_scan(exit_states, counts))
    ):
        states, totals = exit_states[chunk, states], totals + counts[chunk, states]
        assert (scan_states == states).all() and (scan_totals == totals).all()


def test_handles_edge_case_rows(documents, tokenizer_path, token_ids):
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (3, "It's"),
        (3, "It's"),
        (4, "so long, " * 300_000),
    ]
    expected = [
        (n, len((text or "").encode()), len(token_ids(text))) for n, text in rows
    ]
    assert_rows(count_tokens(documents(rows), tokenizer_path), expected)
    assert count_tokens(documents([]), tokenizer_path).isEmpty()


def test_counts_match_reference_on_sample_corpus(
    spark, sample_dir, sample_texts, token_ids
):
    counts = [
        (n, len(text.encode()), len(token_ids(text)))
        for n, text in sample_texts.items()
    ]
    assert_rows(
        queries.token_counts(spark, sample_dir),
        [(*row, row[2] > 2048) for row in counts],
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        read_tokenizer_definition(get_tokenizer_path("byte_bpe_50k.json"))
