"""Tests for unigram encoding against the sentencepiece library, and for round-trip decoding."""

import struct

import pyarrow as pa
import pytest
import sentencepiece

from tallyhouse.llm import queries
from tallyhouse.llm.batches import WordEncodingCache
from tallyhouse.llm.corpus import get_tokenizer_path
from tallyhouse.llm.double_array import NONE, ROOT, build_double_array
from tallyhouse.llm.sentence_pieces import (
    PieceCodec,
    PieceModel,
    decode_pieces,
    encode_pieces,
    load_piece_model,
)
from tests.compare import assert_rows

TEXT_FRAGMENTS = [
    *"aeinst  \n\t\0éß中😀𒀱",
    "the",
    "tion",
    "Hello",
    "    ",
    "<s>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def model():
    return load_piece_model(get_tokenizer_path(queries.PIECE_MODEL))


def write_unigram_model(model, path):
    """Write the model's pieces and scores as a unigram model, in protocol buffer wire format."""

    def encode_field(number, content):
        return bytes([number << 3 | 2, len(content)]) + content

    source = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL)
    )
    entries = []
    for n, score in enumerate(model.scores):
        kinds = {
            2: source.is_unknown(n),
            3: source.is_control(n),
            6: source.is_byte(n),
            1: True,
        }
        kind = next(kind for kind, applies in kinds.items() if applies)
        metadata = (
            b"\x15" + struct.pack("<f", score if kind == 1 else 0) + bytes([0x18, kind])
        )
        entries.append(
            encode_field(1, encode_field(1, source.id_to_piece(n).encode()) + metadata)
        )
    trainer_spec = b"\x18\x01\x98\x02\x01"
    normalizer_spec = b"\x20\x00"
    # The specs select a unigram model with byte fallback and preserve extra whitespace.
    path.write_bytes(
        b"".join(entries)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )
    return str(path)


def test_encoding_matches_sentencepiece_unigram(model, sample_texts, chance, tmp_path):
    path = write_unigram_model(model, tmp_path / "unigram.model")
    unigram = load_piece_model(path)
    reference = sentencepiece.SentencePieceProcessor(model_file=path)
    assert unigram.scores[3:] == pytest.approx(model.scores[3:])
    texts = [
        line for text in list(sample_texts.values())[:40] for line in text.split(". ")
    ]
    texts += [
        "".join(chance.choices(TEXT_FRAGMENTS, k=chance.randrange(12)))
        for _ in range(1000)
    ]
    actual = PieceCodec(*vars(unigram).values()).encode(pa.array(texts)).to_pylist()
    # Ignore order: permutations of the same pieces tie, and sentencepiece's rounding picks one.
    assert list(map(sorted, actual)) == list(map(sorted, reference.encode(texts)))


def test_viterbi_is_not_greedy_and_breaks_ties_by_the_last_piece():
    scores = {b"a": -1.0, b"aa": -1.0, b"ab": -1.0, b"bc": -1.0, b"c": -5.0}
    surfaces = [bytes([byte]) for byte in range(256)] + list(scores)
    model = PieceModel(
        surfaces, [-20.0] * 256 + list(scores.values()), list(range(256))
    )
    codec = PieceCodec(*vars(model).values())
    assert [surfaces[n] for n in codec.viterbi(b"abc")] == [b"a", b"bc"]
    assert [surfaces[n] for n in codec.viterbi(b"aaaz")] == [b"a", b"aa", b"z"]


def test_double_array_contains_exactly_the_inserted_keys(chance):
    def generate_key():
        return bytes(chance.choices(b"\0\1ab\xfe\xff", k=chance.randint(1, 6)))

    values = {generate_key(): number for number in range(3000)}
    base, check, value = build_double_array(values)

    def look_up(key):
        node = ROOT
        for byte in key:
            if check[base[node] + byte] != node:
                return NONE
            node = base[node] + byte
        return value[node]

    for key in [*values, *[generate_key() for _ in range(3000)]]:
        assert look_up(key) == values.get(key, NONE)


def test_full_cache_does_not_change_results(chance):
    cache = WordEncodingCache(
        lambda words: [list(word.encode()) for word in words], capacity=8
    )
    for _ in range(20):
        texts = [
            [str(chance.randrange(30)) for _ in range(chance.randrange(5))]
            for _ in range(4)
        ]
        encoded = cache(pa.array(texts, pa.list_(pa.string())))
        assert encoded.to_pylist() == [list("".join(words).encode()) for words in texts]


def test_arbitrary_text_round_trips(documents, model, chance):
    rows = list(
        enumerate(
            "".join(chance.choices([*TEXT_FRAGMENTS, "▁"], k=30)) for _ in range(200)
        )
    )
    rows += [
        (-1, None),
        (-2, ""),
        (None, " x"),
        (-3, "𒀱"),
        (-3, "𒀱"),
        (-4, "ab" * 100_000),
    ]
    encoded_df = encode_pieces(documents(rows), model).cache()
    assert_rows(
        decode_pieces(encoded_df, model),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert encoded_df.filter("NOT round_trip").isEmpty()
    edge_cases_df = encoded_df.filter("doc_id between -3 and -1").selectExpr(
        "size(ids)", "n_byte_pieces"
    )
    assert_rows(edge_cases_df, [(0, 0), (0, 0), (5, 4), (5, 4)])
    assert decode_pieces(encode_pieces(documents([]), model), model).isEmpty()


def test_decoding_handles_null_special_and_invalid_ids(frame, model):
    hello_id = model.surfaces.index(b" Hello")
    cases = [
        (None, ""),
        ([1, hello_id, hello_id, 2], "Hello Hello"),
        ([model.byte_ids[0xFF]], "�"),
    ]
    cases += [
        ([hello_id, unknown_id], "Hello ⁇ ") for unknown_id in (0, None, -1, 2**40)
    ]
    ids_df = frame(
        [(n, ids) for n, (ids, _) in enumerate(cases)], "doc_id int, ids array<bigint>"
    )
    assert_rows(
        decode_pieces(ids_df, model), [(n, text) for n, (_, text) in enumerate(cases)]
    )


def test_sample_corpus_round_trips(spark, sample_dir, sample_texts, model):
    decoded_df = decode_pieces(queries.piece_encodings(spark, sample_dir), model)
    assert_rows(decoded_df, sample_texts.items())
