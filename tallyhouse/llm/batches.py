"""Helpers for processing Arrow batches in tasks, with memory use independent of partition size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.corpus import select_texts

Built = TypeVar("Built")

SLICE_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to `SLICE_BYTES`.

    The default limit is 64 MB, and both the JVM and the worker keep buffers of that size.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", SLICE_BYTES)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter that calls `factory(*args)` once per Python worker and caches the result.

    The arguments are broadcast, so their size must not depend on the data.
    """
    broadcast = spark.sparkContext.broadcast({"parts": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["parts"])
            del cache["parts"]
        return cache["built"]

    return get_or_create


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about `target_bytes` each, without splitting any text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    total_bytes = ends.max(initial=1)
    slice_ids = (ends - 1) * max(1, round(total_bytes / target_bytes)) // total_bytes
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return (
        slice(start, stop) for start, stop in zip(bounds, bounds[1:]) if start < stop
    )


def map_texts(
    docs: DataFrame, func: Callable[[pa.Array], Sequence], output_ddl: str
) -> DataFrame:
    """Apply `func` to each slice of texts without a shuffle.

    Returns `doc_id` followed by the columns `func` produces, as declared in `output_ddl`.
    """
    schema = StructType.fromDDL(f"doc_id bigint, {output_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                columns = func(batch["text"][row_slice].cast(pa.string()))
                yield pa.record_batch(
                    [batch["doc_id"][row_slice], *columns], schema=arrow_schema
                )
        # Workers are reused across tasks, so release unused memory before going idle.
        pa.default_memory_pool().release_unused()

    return select_texts(docs).mapInArrow(process_batches, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def unpack_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a list array's flattened values and offsets (see `lengths_to_offsets`)."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. Inverse of `unpack_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def count_per_list(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count the occurrences of each value in each list. Values must fit in 31 bits.

    Returns arrays of list indices, values and counts, sorted by list index and value.
    """
    pairs = np.sort(
        np.repeat(np.arange(len(offsets) - 1) << 32, np.diff(offsets)) | values
    )
    run_starts = np.flatnonzero(np.diff(pairs, prepend=-1) != 0)
    distinct = pairs[run_starts]
    return distinct >> 32, distinct & 0xFFFFFFFF, np.diff(run_starts, append=len(pairs))


def unpack_bytes(strings: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' bytes viewed as `dtype`, and their offsets (see `lengths_to_offsets`)."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32)[strings.offset :][: len(strings) + 1]
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]).astype(np.int64) // values.itemsize


def pack_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from values and offsets. Inverse of `unpack_bytes`."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to a list array. Inverse of `lists_to_matrix`."""
    return pack_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


class WordEncodingCache:
    """Encodes texts, given as lists of words, into lists of integers, caching each word's encoding.

    At most `capacity` words are cached between calls. Eviction retains the earliest words, as they
    tend to be the most frequent. The cache contents never affect the result.
    """

    def __init__(
        self, encode: Callable[[list], Iterable[Sequence[int]]], capacity: int = 1 << 19
    ):
        self._encode, self._capacity = encode, capacity
        self._words = pa.nulls(0)
        self._codes = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.ListArray) -> pa.ListArray:
        words = texts.flatten()
        n_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words.cast(words.type), words]
        ).dictionary_encode()
        new_codes = self._encode(dict_array.dictionary[n_cached:].to_pylist())
        codes = pa.concat_arrays([self._codes, pa.array(new_codes, self._codes.type)])
        n_retained = (
            len(codes) if len(codes) <= self._capacity else self._capacity * 3 // 4
        )
        self._words, self._codes = (
            dict_array.dictionary[:n_retained],
            codes[:n_retained],
        )

        word_codes = codes.take(dict_array.indices[n_cached:])
        text_offsets = lengths_to_offsets(texts.value_lengths().to_numpy())
        return pack_lists(
            word_codes.values, word_codes.offsets.to_numpy()[text_offsets]
        )
