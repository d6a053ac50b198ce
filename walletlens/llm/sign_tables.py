"""Random-hyperplane LSH (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002).

A vector's signature holds the sign bits of its projections for a few hundred random hyperplanes. Two vectors differ in
a given bit with probability angle / pi. Each hash table buckets vectors by a small random subset of these bits, and the
full signature filters the candidate pairs within a bucket. A signature takes a few 64-bit words at any dimension.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, lit, posexplode

from walletlens.functions.frames import add_columns
from walletlens.llm.tiles import lists_to_matrix

# Each table uses enough hyperplanes to keep the average bucket within this size. Comparing a signature with this many
# others costs about as much as shuffling it one more time.
VECTORS_PER_BUCKET = 1024
MIN_HYPERPLANES = 6


@dataclass(frozen=True)
class SignTables:
    """LSH parameters: each of the ``tables`` samples ``hyperplanes`` bits from a signature of ``words`` 64-bit words.

    Two vectors are a candidate pair if they share a bucket and their Hamming distance is at most ``tolerance``.
    """

    tables: int
    hyperplanes: int
    words: int
    tolerance: int

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, miss_rate: float
    ) -> "SignTables":
        """Choose the fewest tables that keep the false negative rate at ``threshold`` within ``miss_rate``.

        Up to a quarter of that error budget is allocated to the Hamming distance filter.
        """
        hyperplanes = max(
            MIN_HYPERPLANES, (num_vectors // VECTORS_PER_BUCKET).bit_length()
        )
        num_words = hyperplanes // 2
        flip_prob = math.acos(threshold) / math.pi
        num_bits = 64 * num_words
        # Indexed by Hamming distance: the probability of that distance, and of a single table then missing the pair.
        distance_pmf = np.polynomial.polynomial.polypow(
            [1 - flip_prob, flip_prob], num_bits
        )
        table_miss_probs = 1 - np.array(
            [
                math.comb(num_bits - n, hyperplanes) / math.comb(num_bits, hyperplanes)
                for n in range(num_bits)
            ]
        )
        tolerance = next(
            n for n in range(num_bits) if distance_pmf[n + 1 :].sum() <= miss_rate / 4
        )
        accepted_pmf, rejected_pmf = np.split(distance_pmf, [tolerance + 1])

        def meets_miss_rate(num_tables: int) -> bool:
            return (
                accepted_pmf @ table_miss_probs[: len(accepted_pmf)] ** num_tables
                + rejected_pmf.sum()
                <= miss_rate
            )

        return cls(
            bisect_left(range(1 << 32), True, key=meets_miss_rate),
            hyperplanes,
            num_words,
            tolerance,
        )

    @cached_property
    def masks(self) -> np.ndarray:
        """One bitmask per table, selecting the signature bits that the table samples."""
        ranks = (
            np.random.RandomState(0)
            .random_sample((self.tables, 64 * self.words))
            .argsort(axis=1)
        )
        return _pack_sign_bits(ranks < self.hyperplanes)

    def signatures(self, vectors: pa.Array) -> pa.Array:
        """Compute each vector's signature, with hyperplanes seeded by length. Vectors must be finite and non-empty."""
        lengths = vectors.value_lengths().to_numpy()
        signatures = np.empty((len(vectors), self.words), np.int64)
        for length in np.unique(lengths).tolist():
            row_idx = np.flatnonzero(lengths == length)
            normals = np.random.RandomState(length).standard_normal(
                (length, 64 * self.words)
            )
            signatures[row_idx] = _pack_sign_bits(
                rescale_vectors(lists_to_matrix(vectors.take(row_idx))) @ normals > 0
            )
        return pa.ListArray.from_arrays(
            np.arange(0, signatures.size + 1, self.words), signatures.ravel()
        )

    def entries(self, signatures_df: DataFrame) -> DataFrame:
        """Explode each row by ``table_no`` and add its ``bucket``, a hash of the masked ``signature``.

        The hash includes ``dimensions``, so that only vectors of the same length are bucketed together.
        """
        masks = from_json(lit(str(self.masks.tolist())), "array<array<long>>")
        masked_words_sql = ", ".join(
            f"signature[{word}] & mask[{word}]" for word in range(self.words)
        )
        exploded_df = signatures_df.select(
            "*", posexplode(masks).alias("table_no", "mask")
        )
        return add_columns(
            exploded_df, bucket=f"xxhash64(table_no, dimensions, {masked_words_sql})"
        ).drop("mask")

    def within_tolerance(self, left_col: str, right_col: str) -> str:
        """Return a SQL predicate that checks that two signatures have a Hamming distance of at most ``tolerance``."""
        distance_sql = " + ".join(
            f"bit_count({left_col}[{word}] ^ {right_col}[{word}])"
            for word in range(self.words)
        )
        return f"{distance_sql} <= {self.tolerance}"


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to doubles of magnitude near 1 to avoid overflow in products. Power-of-two scaling is exact."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _pack_sign_bits(signs: np.ndarray) -> np.ndarray:
    return np.packbits(signs, axis=1).view("<i8")
