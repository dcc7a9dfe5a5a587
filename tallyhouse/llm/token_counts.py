"""Compute exact token counts without materialising tokens.

Texts are split into fixed-length chunks, regardless of token boundaries. The counting transducer
processes the chunks in parallel, and each yields a state map from possible entry states to the exit
state and the number of tokens emitted. Maps compose associatively, so a parallel prefix scan gives
the cumulative count at every chunk. See Mytkowicz, Musuvathi and Schulte, "Data-parallel
finite-state machines" (2014).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import (
    map_texts,
    lengths_to_offsets,
    pack_lists,
    cache_per_worker,
)
from tallyhouse.llm.transducer import START, Transducer, read_tokenizer_definition

CHUNK_LENGTH = 128

# Number of chunks processed in parallel, and of preceding characters used to predict an entry state.
_LANES, _LOOKBACK = 6000, 16
_LOW_HALF = 0xFFFFFFFF


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_length: int = CHUNK_LENGTH
) -> DataFrame:
    """Return `(doc_id, n_bytes, n_tokens)` for every row, including duplicates and null ids.

    Counts match the `tokenizers` library without added special tokens; a special token that appears
    in the text counts as one. Null and empty texts count as 0, and texts are never truncated.
    `chunk_length` does not affect the result. No shuffle is required.
    """
    get_transducer = cache_per_worker(
        docs.sparkSession, Transducer, *read_tokenizer_definition(tokenizer_path)
    )

    def count_batch(texts: pa.Array) -> list:
        n_bytes = pc.binary_length(texts).cast(pa.int64())
        return [n_bytes, count_texts(get_transducer(), texts.to_pylist(), chunk_length)]

    return map_texts(docs, count_batch, "n_bytes bigint, n_tokens bigint")


def count_texts(
    transducer: Transducer, texts: list[str], chunk_length: int
) -> np.ndarray:
    """Return the token count of each text. The last chunk of each text is padded with spaces."""
    texts = [transducer.prepare(text) for text in texts]
    n_chunks = [len(text) // chunk_length + 1 for text in texts]
    stream = "".join(text.ljust(n * chunk_length) for text, n in zip(texts, n_chunks))
    totals = [batch.totals for batch in _scan(transducer, stream, chunk_length)]
    return np.diff(np.concatenate([[0], *totals])[lengths_to_offsets(n_chunks)])


def encode_texts(
    transducer: Transducer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and the offsets at which each text's ids start.

    Whitespace resets the transducer, so each distinct word is encoded only once.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    joined = pc.binary_join(
        pack_lists(words.dictionary, [0, len(words.dictionary)]), " "
    )
    stream = transducer.prepare(joined[0].as_py())
    stream += " " * (CHUNK_LENGTH - len(stream) % CHUNK_LENGTH)

    ids, word_ends, token_offset = [], [[0]], 0
    for batch in _scan(transducer, stream, CHUNK_LENGTH):
        path = batch.transitions[batch.true_runs].ravel()
        ids.append(transducer.ids(path))
        word_ends.append(
            token_offset + transducer.counts(path).cumsum()[batch.codes == ord(" ")]
        )
        token_offset = batch.totals[-1]
    ids_by_word = pack_lists(np.concatenate(ids), np.concatenate(word_ends)).take(
        words.indices
    )
    return ids_by_word.values.to_numpy(), ids_by_word.offsets.take(
        word_lists.offsets
    ).to_numpy().astype(int)


class ScannedChunks(NamedTuple):
    """A batch of scanned chunks, with each chunk's cumulative token count and transition path."""

    codes: np.ndarray
    totals: np.ndarray
    transitions: np.ndarray
    true_runs: np.ndarray


class StateMaps(NamedTuple):
    """State maps for consecutive chunks.

    From its `j`-th entry state, chunk `i` follows `transitions[runs[i, j]]` and emits `counts[i, j]`
    tokens. `exits[i, j]` is the index of the next chunk's entry state or, for the last chunk, an
    index into `last_states`.
    """

    exits: np.ndarray
    counts: np.ndarray
    runs: np.ndarray
    transitions: np.ndarray
    last_states: np.ndarray


def build_state_maps(
    transducer: Transducer, chunks: np.ndarray, initial_state: int
) -> StateMaps:
    """Run the transducer over each chunk from every candidate entry state.

    The candidates are the state predicted from the preceding characters and all exit states of the
    previous chunk's map, so they always include the actual entry state.
    """
    n_chunks = len(chunks)
    lookback = chunks[:-1, -_LOOKBACK:]
    predicted_states, _ = transducer.run(np.full(n_chunks - 1, START), lookback)
    context_hashes = np.append(-1, lookback @ 1_000_003 ** np.arange(lookback.shape[1]))

    # Each entry packs a chunk index into the high 32 bits and a state into the low 32 bits.
    pending = np.arange(n_chunks) << 32 | np.append(initial_state, predicted_states)
    entries, successors, transition_batches = (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        [],
    )
    while len(pending):
        states, transitions = transducer.run(pending & _LOW_HALF, chunks[pending >> 32])
        transition_batches.append(transitions)
        entries = np.append(entries, pending)
        successors = np.append(successors, ((pending >> 32) + 1) << 32 | states)
        missing = np.setdiff1d(successors[successors >> 32 < n_chunks], entries)
        pending = np.setdiff1d(
            _propagate_states_by_context(missing, context_hashes), entries
        )[:_LANES]

    sorted_entries = np.union1d(entries, successors)
    chunk_offsets = np.searchsorted(sorted_entries, np.arange(n_chunks + 1) << 32)

    def get_state_indices(packed_entries: np.ndarray) -> np.ndarray:
        return (
            np.searchsorted(sorted_entries, packed_entries)
            - chunk_offsets[packed_entries >> 32]
        )

    def build_table(values: np.ndarray) -> np.ndarray:
        table = np.zeros((n_chunks, np.diff(chunk_offsets).max()), np.int64)
        table[entries >> 32, get_state_indices(entries)] = values
        return table

    transitions = (
        np.concatenate(transition_batches)
        if len(transition_batches) > 1
        else transition_batches[0]
    )
    return StateMaps(
        exits=build_table(get_state_indices(successors)),
        counts=build_table(transducer.counts(transitions).sum(axis=1)),
        runs=build_table(np.arange(len(entries))),
        transitions=transitions,
        last_states=sorted_entries[chunk_offsets[n_chunks] :] & _LOW_HALF,
    )


def prefix_scan(exits: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compose the state maps with an inclusive prefix scan, in log2(n) parallel steps."""
    exits = exits.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(exits):
        left_exits = exits[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], left_exits, axis=1
        )
        exits[stride:] = np.take_along_axis(exits[stride:], left_exits, axis=1)
        stride *= 2
    return exits, counts


def _scan(
    transducer: Transducer, stream: str, chunk_length: int
) -> Iterator[ScannedChunks]:
    """Scan a stream of complete chunks in batches of at most `_LANES` chunks."""
    state = START
    total = 0
    batch_length = _LANES * chunk_length
    for start in range(0, len(stream), batch_length):
        encoded = stream[start : start + batch_length].encode(
            "utf-32-le", "surrogatepass"
        )
        code_points = np.frombuffer(encoded, "<u4")
        maps = build_state_maps(
            transducer, code_points.reshape(-1, chunk_length), transducer.trim(state)
        )
        exits, counts = prefix_scan(maps.exits, maps.counts)
        true_runs = maps.runs[np.arange(len(exits)), np.append(0, exits[:-1, 0])]
        yield ScannedChunks(
            code_points, total + counts[:, 0], maps.transitions, true_runs
        )
        state = maps.last_states[exits[-1, 0]]
        total = total + counts[-1, 0]


def _propagate_states_by_context(
    entries: np.ndarray, context_hashes: np.ndarray
) -> np.ndarray:
    """Propagate each entry's state to all chunks with the same lookback context.

    Without this, a mispredicted state in periodic text, such as a long line of dashes, would only
    propagate by one chunk per pass.
    """
    context_states = {
        (context_hashes[entry >> 32], entry & 0xFFFFFFFF) for entry in entries.tolist()
    }
    propagated = [
        np.flatnonzero(context_hashes[1:] == context) + 1 << 32 | state
        for context, state in context_states
    ]
    return np.concatenate([entries, *propagated])
