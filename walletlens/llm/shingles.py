"""Word shingle sets and their min-max hash signatures (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard similarity, and
the same holds for the maximum. Using both halves the number of permutations needed. The estimate remains unbiased, and
its variance is slightly lower because the two are negatively correlated.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from walletlens.llm.batches import sizes_to_offsets, span_indices
from walletlens.llm.words import (
    generate_odd_multipliers,
    splitmix64,
    split_on_whitespace,
)

SIGNATURE_TYPE = (
    "struct<n_shingles: long, digest: binary, bands: array<long>, sketch: array<long>>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match if their ``words``-word shingle sets have Jaccard similarity >= ``percent``.

    For a pair exactly at the threshold, LSH banding and the sketch filter each have a false negative rate of at most
    ``miss_rate``; the rate is far lower for more similar pairs. Increasing ``band_values`` reduces false positives per
    bucket but requires more bands.
    """

    words: int = 5
    percent: int = 80
    band_values: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            min(self.words, self.band_values) < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"impossible settings: {self}")

    @property
    def bands(self) -> int:
        """The number of LSH bands, split evenly between min hashes and max hashes."""
        band_mismatch_prob = 1 - (self.percent / 100) ** self.band_values
        return (
            2 * math.ceil(math.log(self.miss_rate, band_mismatch_prob) / 2)
            if band_mismatch_prob
            else 2
        )

    @property
    def sketch_tolerance(self) -> int:
        """The maximum Hamming distance between near-duplicate sketches. Unequal hashes share a bit half the time."""
        num_bits = self.bands * self.band_values
        flip_prob = (1 - self.percent / 100) / 2
        distance_pmf = np.ones(1)
        for _ in range(num_bits):
            distance_pmf = np.convolve(distance_pmf, [1 - flip_prob, flip_prob])
        return int(np.count_nonzero(np.cumsum(distance_pmf[::-1]) > self.miss_rate)) - 1


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated 64-bit shingle hashes as a flat array, with per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A non-empty text with fewer than ``width`` words produces
    a single shingle.
    """
    words = split_on_whitespace(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles never cross into the next one.
    starts = sizes_to_offsets(words.counts + width - 1)
    padded = np.zeros(starts[-1] + width - 1, np.uint64)
    padded[span_indices(starts[:-1], words.counts)] = words.hashes()
    window_sums = sum(
        padded[shift : shift + starts[-1]] * multiplier
        for shift, multiplier in enumerate(generate_odd_multipliers(width, seed=2))
    )

    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = splitmix64(window_sums[span_indices(starts[:-1], sizes)])
    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[:-1][sizes > 0]] = True
    return shingles[is_first_occurrence], sizes_to_offsets(is_first_occurrence)[offsets]


def compute_min_max_hashes(
    shingles: np.ndarray, offsets: np.ndarray, permutations: int
) -> np.ndarray:
    """Return one row per set: the min hash for each permutation, then the max hashes. Empty sets get all zeros."""
    non_empty_idx = np.flatnonzero(np.diff(offsets))
    hashes = np.zeros((2, permutations, len(offsets) - 1), np.uint64)
    elements = shingles.astype(np.uint32)
    starts = offsets[non_empty_idx]
    for perm_idx, multiplier in enumerate(
        generate_odd_multipliers(permutations, seed=3).astype(np.uint32)
    ):
        permuted = elements * multiplier
        hashes[0, perm_idx, non_empty_idx] = np.minimum.reduceat(permuted, starts)
        hashes[1, perm_idx, non_empty_idx] = np.maximum.reduceat(permuted, starts)
    return hashes.reshape(2 * permutations, -1).T


def signatures(texts: pa.Array, resemblance: SimilarityConfig) -> pa.Array:
    """Return each text's shingle count, 128-bit set digest (null if empty), band keys and one-bit-per-hash sketch."""
    shingles, offsets = compute_shingle_sets(texts, resemblance.words)
    digests = [
        xxh3_128_digest(shingles[start:end]) if end > start else None
        for start, end in pairwise(offsets)
    ]

    num_hashes = resemblance.bands * resemblance.band_values
    hashes = splitmix64(
        compute_min_max_hashes(shingles, offsets, num_hashes // 2)
        + generate_odd_multipliers(num_hashes, seed=4)
    )
    band_keys = hashes.reshape(len(texts), resemblance.bands, -1).sum(axis=2)
    sketch_bits = np.zeros((len(texts), math.ceil(num_hashes / 64) * 64), np.uint8)
    sketch_bits[:, :num_hashes] = hashes >> 63
    return pa.StructArray.from_arrays(
        [
            np.diff(offsets),
            pa.array(digests, pa.binary()),
            _to_long_list_array(band_keys),
            _to_long_list_array(np.packbits(sketch_bits, axis=1)),
        ],
        ["n_shingles", "digest", "bands", "sketch"],
    )


def _to_long_list_array(rows: np.ndarray) -> pa.Array:
    longs = np.ascontiguousarray(rows).view(np.int64)
    return pa.ListArray.from_arrays(
        np.arange(0, longs.size + 1, longs.shape[1]), longs.ravel()
    )
