"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018).

Each text is prefixed with a whitespace marker, and every space is treated as one. Viterbi search
over a double-array trie then finds the segmentation with the highest total log score.
Out-of-vocabulary characters and literal marker characters fall back to byte pieces. No
normalisation is applied, so decoding restores every text exactly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm import batches
from tallyhouse.llm.double_array import NONE, ROOT, build_double_array

SPACE_MARKER = "▁"

# A character encoded with byte fallback scores this much lower than the rarest piece.
_FALLBACK_PENALTY = 10.0
_UNKNOWN_TEXT = " ⁇ ".encode()


@dataclass(frozen=True)
class PieceModel:
    """Surface bytes and log scores indexed by piece id; `byte_ids[b]` is the id for byte `b`.

    Control pieces and the unknown piece have no score and are never emitted.
    """

    surfaces: list[bytes]
    scores: list[float | None]
    byte_ids: list[int]


def load_piece_model(path: str) -> PieceModel:
    """Load the vocabulary from a SentencePiece model file with byte fallback.

    Unigram scores are used as is. BPE scores are integers that only define the merge order, so BPE
    pieces are instead assigned log probabilities from their rank using Zipf's law.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(processor.get_piece_size())
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(processor.is_byte, byte_ids)):
        raise ValueError(f"{path} has no byte fallback.")
    special_piece_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    pieces = {
        i: processor.id_to_piece(i)
        for i in ids
        if not any(check(i) for check in special_piece_checks)
    }
    if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces.values()):
        raise ValueError(f"{path} has pieces that span several words.")

    scores = {i: processor.get_score(i) for i in pieces}
    if all(score.is_integer() for score in scores.values()):
        harmonic_sum = sum(1 / i for i in pieces)
        scores = {i: -math.log(i * harmonic_sum) for i in pieces}
    surfaces = {
        i: piece.replace(SPACE_MARKER, " ").encode() for i, piece in pieces.items()
    }
    surfaces[processor.unk_id()] = _UNKNOWN_TEXT
    fallback_score = min(scores.values()) - _FALLBACK_PENALTY
    for byte, piece_id in enumerate(byte_ids):
        is_continuation_byte = 0x80 <= byte < 0xC0
        surfaces[piece_id], scores[piece_id] = bytes([byte]), (
            0.0 if is_continuation_byte else fallback_score
        )
    return PieceModel(
        [surfaces.get(i, b"") for i in ids], [scores.get(i) for i in ids], byte_ids
    )


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode every row as `(doc_id, ids, n_byte_pieces, log_score, round_trip)` without a shuffle.

    `round_trip` is true if decoding the ids reproduces the text. Null and empty texts produce no
    ids. Duplicates and rows with a null `doc_id` are encoded like any other row. Ties between
    segmentations are broken in favour of the longer last piece.
    """
    get_codec = batches.cache_per_worker(
        docs.sparkSession, PieceCodec, *vars(model).values()
    )

    def encode(texts: pa.Array) -> list:
        ids = get_codec().encode(texts)
        return [
            ids,
            *get_codec().measure(ids),
            pc.equal(get_codec().decode(ids), texts),
        ]

    output_schema = (
        "ids array<int>, n_byte_pieces bigint, log_score double, round_trip boolean"
    )
    return batches.map_texts(docs, encode, output_schema)


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode every `(doc_id, ids)` row to `(doc_id, text)` without a shuffle.

    Null lists, empty lists and control pieces decode to the empty string. The unknown piece, null
    ids and out-of-range ids decode to ` ⁇ `. Byte pieces that form invalid UTF-8 decode to U+FFFD.
    """
    get_codec = batches.cache_per_worker(
        encoded.sparkSession, PieceCodec, *vars(model).values()
    )

    def decode(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": get_codec().decode(batch["ids"])}
            )

    typed = encoded.select(
        col("doc_id").cast("bigint"), col("ids").try_cast("array<int>")
    )
    return typed.toDF("doc_id", "ids").mapInArrow(decode, "doc_id bigint, text string")


class PieceCodec:
    """Encoder and decoder for Arrow arrays, built from the fields of a `PieceModel`."""

    def __init__(
        self, surfaces: list[bytes], scores: list[float | None], byte_ids: list[int]
    ):
        self._scores = [score or 0.0 for score in scores]
        self._is_byte = np.isin(np.arange(len(scores)), byte_ids)
        self._surfaces = pa.array([*surfaces, _UNKNOWN_TEXT], pa.binary())
        # In the trie, a normal piece takes precedence over a byte piece with the same surface.
        normal_ids = [
            i for i in np.flatnonzero(~self._is_byte).tolist() if scores[i] is not None
        ]
        self._trie = build_double_array(
            {surfaces[i]: i for i in [*byte_ids, *normal_ids]}
        )
        self._lengths = [len(surface) for surface in surfaces]
        self._memo = batches.WordEncodingCache(
            lambda words: [self.viterbi(word) for word in words]
        )

    def viterbi(self, word: bytes) -> list[int]:
        """Return the piece ids of the highest-scoring segmentation."""
        (base, check, value), scores, size = self._trie, self._scores, len(word)
        best_scores = [0.0] + [-math.inf] * size
        last_piece = [NONE] * (size + 1)
        for start in range(size):
            node = ROOT
            end = start
            prefix_score = best_scores[start]
            while end < size and check[child := base[node] + word[end]] == node:
                node, piece = child, value[child]
                end += 1
                if (
                    piece != NONE
                    and (score := prefix_score + scores[piece]) > best_scores[end]
                ):
                    best_scores[end], last_piece[end] = score, piece
        ids = []
        while size:
            ids.append(last_piece[size])
            size -= self._lengths[ids[-1]]
        return ids[::-1]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as piece ids. Pieces never span words, so each word is encoded separately."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        data, offsets = batches.unpack_bytes(prefixed)
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = batches.pack_bytes(data, word_offsets)
        return self._memo(
            batches.pack_lists(words, np.searchsorted(word_offsets, offsets))
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, stripping the leading space added during encoding."""
        values, offsets = batches.unpack_lists(ids)
        unknown_id = len(self._surfaces) - 1
        values = np.where(
            (values >= 0) & (values < unknown_id), values, unknown_id
        ).astype(np.int32)
        joined = pc.binary_join(
            batches.pack_lists(self._surfaces.take(values), offsets), b""
        )
        texts = [
            text.removeprefix(b" ").decode(errors="replace")
            for text in joined.to_pylist()
        ]
        return pa.array(texts, pa.string())

    def measure(self, ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte piece count and total log score for each list of ids."""
        values, offsets = batches.unpack_lists(ids)
        row_indices = np.repeat(np.arange(len(ids)), np.diff(offsets))
        n_byte_pieces = np.bincount(
            row_indices[self._is_byte[values]], minlength=len(ids)
        )
        log_scores = np.bincount(row_indices, np.array(self._scores)[values], len(ids))
        return n_byte_pieces, log_scores.astype(np.float64)
