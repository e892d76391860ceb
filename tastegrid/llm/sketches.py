"""Shingle sets, MinHash signatures, and the LSH band keys and odd sketches derived from them.

An odd sketch (Mitzenmacher, Pagh and Pham, WWW 2014) flips one bit per MinHash sample. Samples
shared by two sets cancel out in the XOR of their sketches, so the result depends only on the few
samples that differ. This makes the estimate most precise at high similarity.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tastegrid.llm.texts import sizes_to_offsets, split_words

# In standard deviations. A pair exactly at the threshold exceeds it with probability 1 in 3 million.
_SKETCH_TOLERANCE = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    With the defaults, the probability that a pair shares no band is five in a million at exactly
    80% similarity and six in a billion at 85%. A lower `percent` needs more or narrower bands.

    Attributes:
        shingle_words: Words per shingle. A shorter text yields a single shingle.
        percent: Minimum Jaccard similarity of two shingle sets to count as near duplicates.
        bands: LSH band keys per text. Texts that share a key are candidates.
        band_samples: MinHash samples per band key.
        samples: MinHash samples per sketch.
        sketch_bits: Sketch size in bits. Must be a multiple of 64.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_samples: int = 6
    samples: int = 512
    sketch_bits: int = 1024

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingle_words must be positive and percent from 1 to 100")
        if (
            not 0 < self.bands * self.band_samples <= self.samples
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "the bands must fit in the samples, and sketch_bits divide by 64"
            )

    @property
    def max_sketch_distance(self) -> float:
        """Probabilistic upper bound on the Hamming distance between near duplicates' sketches."""
        threshold = self.percent / 100
        expected_flips = 2 * self.samples * (1 - threshold)
        slope = math.exp(-2 * expected_flips / self.sketch_bits)
        sampling_variance = slope**2 * 4 * self.samples * threshold * (1 - threshold)
        collision_variance = (
            self.sketch_bits / 4 * (1 - slope**2) - expected_flips * slope**2
        )
        stddev = math.sqrt(sampling_variance + collision_variance)
        return self.sketch_bits / 2 * (1 - slope) + _SKETCH_TOLERANCE * stddev

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two sorted, non-empty sets meet the Jaccard similarity threshold."""
        indices = np.searchsorted(left, right)
        n_shared = np.count_nonzero(left.take(indices, mode="clip") == right)
        return 100 * n_shared >= self.percent * (len(left) + len(right) - n_shared)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    words = split_words(texts)
    vocab, indices = words.distinct()
    vocab_bytes = vocab.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[indices]
    words_remaining = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(
        len(hashes)
    )
    shingles = hashes.copy()
    for shift in range(1, width):
        extended = _mix64(shingles[:-shift]) + hashes[shift:]
        np.copyto(shingles[:-shift], extended, where=words_remaining[:-shift] > shift)
    return [
        _sorted_unique(shingles[start : max(end - width + 1, min(start + 1, end))])
        for start, end in pairwise(words.bounds.tolist())
    ]


def minhash_signatures(sets: list[np.ndarray], n_samples: int) -> np.ndarray:
    """Return one MinHash signature per set, using fixed permutations. Empty sets get all zeros."""
    sizes = np.array([len(shingles) for shingles in sets])
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    shingles = np.concatenate(sets).astype(np.uint32) | 1
    multipliers = (
        _mix64(np.arange(1, n_samples + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = [
        np.minimum.reduceat(shingles * multiplier, starts) for multiplier in multipliers
    ]
    signatures = np.zeros((len(sets), n_samples), np.uint64)
    signatures[sizes > 0] = np.transpose(min_hashes)
    return signatures


def lsh_band_keys(signatures: np.ndarray, bands: int, band_samples: int) -> np.ndarray:
    """Return one row of LSH keys per set. Keys are seeded by band, so they can share one column."""
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for row in range(band_samples):
        keys = _mix64(keys) + signatures[:, row * bands : (row + 1) * bands]
    return keys.view(np.int64)


def odd_sketches(signatures: np.ndarray, n_bits: int) -> np.ndarray:
    """Return one row of 64-bit words per set. Each bit is the parity of the samples hashed to it."""
    n_sets, n_samples = signatures.shape
    indexed_samples = signatures | np.arange(n_samples, dtype=np.uint64) << 32
    bit_indices = (_mix64(indexed_samples) % n_bits).astype(
        np.int64
    ) + n_bits * np.arange(n_sets)[:, None]
    parity = np.bincount(bit_indices.ravel(), minlength=n_sets * n_bits) & 1
    return np.packbits(parity.astype(bool)).view(np.int64).reshape(n_sets, -1)


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise Hamming distance between two arrays of sketches."""
    return np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=1)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each input bit affects all output bits."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
