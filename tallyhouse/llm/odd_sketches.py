"""Word shingling, MinHash signatures and odd sketches for near-duplicate detection.

An odd sketch flips one bit per MinHash sample. Samples shared by two sets cancel in the XOR of
their sketches, so its popcount measures only the symmetric difference. This gives precise estimates
of high similarities from two bits per sample. See Mitzenmacher, Pagh and Pham, "Efficient
estimation for high similarities using odd sketches" (2014).

The `parities` bitmap applies the same construction to all shingles of a text. The Hamming distance
between two such bitmaps is a lower bound on the number of differing shingles, so it can prune
borderline candidates without false negatives.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.batches import matrix_to_lists, lengths_to_offsets, pack_lists

SKETCH_SCHEMA = (
    "n_shingles bigint, fingerprint binary, bands array<bigint>, sketch array<bigint>, "
    "parities array<bigint>"
)

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 256
_PARITY_BITS = 2048


@dataclass(frozen=True)
class Sketcher:
    """Computes text sketches and holds the similarity, LSH and candidate filter settings.

    Texts are near duplicates if their shingle sets have a Jaccard similarity of at least
    `min_percent`. With the defaults, LSH banding misses 1 in 50,000 pairs at exactly 75%, and 1 in
    8 million at 80%. The sketch filter tolerates underestimates of up to `sigmas` standard
    deviations.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_samples: int = 512
    n_bits: int = 1024
    n_bands: int = 40
    band_rows: int = 5
    sigmas: float = 4.5

    def __post_init__(self):
        if self.n_bands * self.band_rows > self.n_samples or self.n_bits % 64:
            raise ValueError(
                "The bands must fit into the samples, and the bits into 64-bit words."
            )

    @cached_property
    def max_odd_bits(self) -> int:
        """Maximum Hamming distance allowed between the sketches of near duplicates."""
        similarity = self.min_percent / 100
        load = 2 * self.n_samples * (1 - similarity) / self.n_bits
        decay = math.exp(-2 * load)
        sampling_variance = (
            4 * self.n_samples * similarity * (1 - similarity) * decay**2
        )
        collision_variance = self.n_bits / 4 * (1 - decay**2 * (1 + 4 * load))
        mean = self.n_bits / 2 * (1 - decay)
        return math.ceil(
            mean + self.sigmas * math.sqrt(sampling_variance + collision_variance)
        )

    def estimate(self, hamming_distance: int) -> float:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = max(1 - 2 * hamming_distance / self.n_bits, 1e-9)
        return max(0.0, 1 + self.n_bits / (4 * self.n_samples) * math.log(parity_bias))

    def describe(self, texts: pa.Array) -> list:
        """Compute the `SKETCH_SCHEMA` columns per text. Equal shingle sets share a fingerprint."""
        shingle_sets = self._hashed_sets(texts)
        signatures = np.stack(
            [self._min_hashes(hashes) for hashes in shingle_sets]
        ).astype(np.uint64)
        signatures = _mix_bits(
            signatures << np.uint64(32) | np.arange(self.n_samples, dtype=np.uint64)
        )

        bands = signatures[:, : self.n_bands * self.band_rows].reshape(
            len(shingle_sets), self.n_bands, -1
        )
        return [
            np.array([len(hashes) for hashes in shingle_sets]),
            [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
            matrix_to_lists(bands.sum(axis=2).view(np.int64)),
            matrix_to_lists(
                np.stack(
                    [_build_parity_bitmap(hashes, self.n_bits) for hashes in signatures]
                )
            ),
            matrix_to_lists(
                np.stack(
                    [
                        _build_parity_bitmap(hashes, _PARITY_BITS)
                        for hashes in shingle_sets
                    ]
                )
            ),
        ]

    def are_near(self, a: bytes, b: bytes) -> bool:
        """Check the Jaccard threshold exactly, comparing shingles instead of their hashes."""
        set_a, set_b = self.shingles(a), self.shingles(b)
        return bool(set_a) and self.is_enough(
            len(set_a & set_b), len(set_a), len(set_b)
        )

    def is_enough(self, n_shared, size_a, size_b):
        """Check whether an overlap meets the Jaccard threshold, for scalars, arrays or columns."""
        return 100 * n_shared >= self.min_percent * (size_a + size_b - n_shared)

    def list_hashes(self, texts: pa.Array) -> list[pa.ListArray]:
        """Return a single list column with each text's distinct shingle hashes."""
        shingle_sets = self._hashed_sets(texts)
        return [
            pack_lists(
                np.concatenate(shingle_sets).view(np.int64),
                lengths_to_offsets(list(map(len, shingle_sets))),
            )
        ]

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return word n-grams after ASCII lowercasing and splitting on ASCII whitespace.

        A text with fewer than `shingle_words` words yields a single shingle.
        """
        words = text.lower().split()
        return set(
            zip(*[words[i:] for i in range(min(self.shingle_words, len(words)))])
        )

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit hashes of each text's `shingles`."""
        texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(texts, ""), None, texts)
        )
        words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
        vocabulary_hashes = map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist())
        all_word_hashes = np.fromiter(vocabulary_hashes, np.uint64)[
            words.indices.to_numpy()
        ]

        def hash_shingles(word_hashes: np.ndarray) -> np.ndarray:
            width = min(self.shingle_words, len(word_hashes))
            hashes = word_hashes[: len(word_hashes) - width + 1]
            for i in range(1, width):
                hashes = hashes * _GOLDEN_RATIO_64 + word_hashes[i : i + len(hashes)]
            hashes = np.sort(hashes)
            return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

        offsets = lengths_to_offsets(word_lists.value_lengths().fill_null(0).to_numpy())
        return [
            hash_shingles(word_hashes)
            for word_hashes in np.split(all_word_hashes, offsets[1:-1])
        ]

    def _min_hashes(self, hashes: np.ndarray) -> np.ndarray:
        values = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        signature = np.full(self.n_samples, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(values), _SHINGLES_PER_BATCH):
            permuted = (
                values[start : start + _SHINGLES_PER_BATCH, None] * self._multipliers
            )
            np.minimum(signature, permuted.min(axis=0), out=signature)
        return signature

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """One odd multiplier per MinHash sample; each permutes the odd 32-bit integers."""
        seeds = np.arange(1, self.n_samples + 1, dtype=np.uint64)
        return _mix_bits(seeds).astype(np.uint32) | np.uint32(1)


def pairwise_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between each sketch in `left` and each sketch in `right`."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for a, b in zip(
        left.view(np.uint64).T, np.ascontiguousarray(right.view(np.uint64).T)
    ):
        distances += np.bitwise_count(a[:, None] ^ b)
    return distances


def _build_parity_bitmap(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Build a bitmap by flipping one bit per hash, packed into 64-bit words."""
    flip_counts = np.bincount(
        (hashes % np.uint64(n_bits)).astype(np.int64), minlength=n_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).view(np.int64)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = values * _GOLDEN_RATIO_64
        values ^= values >> np.uint64(32)
    return values
