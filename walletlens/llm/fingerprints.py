"""Text fingerprints using weighted MinHash (Ioffe, "Improved Consistent Sampling, Weighted Minhash ...", 2010).

Each text is a bag of lowercase words with weights 1 + ln(count). Each sample selects a word and a quantized weight,
using gamma variates seeded only by the word. Two texts produce the same sample with a probability equal to their
generalized Jaccard similarity: the sum of the minimum weights divided by the sum of the maximum weights.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, sequence, size, substring, when

from walletlens.llm.batches import (
    apply_in_slices,
    unflatten_bytes,
    sizes_to_offsets,
    sanitize_text,
)
from walletlens.llm.words import (
    Words,
    generate_odd_multipliers,
    tokenize_alphanumeric,
    splitmix64,
    split_on_whitespace,
    count_pairs,
)

# Samples are stored as 16-bit hashes, so different samples collide with probability 1/65,536.
_SAMPLE_DTYPE = np.dtype("<u2")

# Uniform variates per draw: two for each of the two gamma variates, plus one for the offset.
_NUM_VARIATES = 5


def fingerprint(text: Column | str, samples: int = 128) -> Column:
    """Return a binary fingerprint of the full text, two bytes per sample. Null or blank text yields all zeros.

    Text with no letters or digits is tokenized on whitespace instead. This is a row-wise transformation with no
    shuffle, so duplicate rows and other columns do not affect the result, and empty input yields empty output.
    """
    return apply_in_slices(
        partial(_compute_fingerprints, samples=samples), sanitize_text(text), "binary"
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two equal-length fingerprints, or null if either is null."""

    def samples_match(start: Column) -> Column:
        return substring(left, start, _SAMPLE_DTYPE.itemsize) == substring(
            right, start, _SAMPLE_DTYPE.itemsize
        )

    starts = sequence(lit(1), octet_length(left), lit(_SAMPLE_DTYPE.itemsize))
    return when(
        left.isNotNull() & right.isNotNull(),
        size(F.filter(starts, samples_match)) / size(starts),
    )


def _compute_fingerprints(texts: pa.Array, samples: int) -> pa.Array:
    words = tokenize_alphanumeric(texts)
    signatures = _weighted_minhash(words, samples)
    if len(empty_rows := np.flatnonzero(words.counts == 0)):
        signatures[empty_rows] = _weighted_minhash(
            split_on_whitespace(texts.take(empty_rows)), samples
        )
    return unflatten_bytes(
        signatures,
        sizes_to_offsets(np.full(len(texts), samples * _SAMPLE_DTYPE.itemsize)),
    )


def _weighted_minhash(words: Words, samples: int) -> np.ndarray:
    row_indices, terms, term_counts = count_pairs(words.owners, words.codes)
    nonempty_rows, starts = np.unique(row_indices, return_index=True)
    # Many texts share the same (term, count) pair, so deduplicate the pairs and draw once for each.
    weighted_terms, inverse_indices = np.unique(
        terms << 32 | term_counts, return_inverse=True
    )
    hashes = words.spelling_hashes()[weighted_terms >> 32]
    seeds = (
        splitmix64(
            hashes + generate_odd_multipliers(_NUM_VARIATES, seed=5)[:, None]
        ).astype(np.int32)
        | 1
    )
    log_weights = np.log1p(np.log(weighted_terms & 0xFFFFFFFF)).astype(np.float32)

    signatures = np.zeros((len(words.counts), samples), _SAMPLE_DTYPE)
    for sample, factors in enumerate(
        generate_odd_multipliers(samples * _NUM_VARIATES, seed=6)
        .astype(np.int32)
        .reshape(samples, -1)
    ):
        keys = _compute_sample_keys(seeds * factors[:, None], log_weights)
        signatures[nonempty_rows, sample] = np.minimum.reduceat(
            keys.take(inverse_indices), starts
        )
    return signatures


def _compute_sample_keys(
    random_ints: np.ndarray, log_weights: np.ndarray
) -> np.ndarray:
    """Return a sort key for each weighted term. The term with the minimum key is sampled.

    The low 16 bits of a key are a hash of the term and its quantized weight.
    """
    step_width = _gamma_variates(random_ints[0], random_ints[1])
    scale = _gamma_variates(random_ints[2], random_ints[3])
    offset = np.abs(random_ints[4].astype(np.float32)) * 2.0**-31
    steps = np.floor(log_weights / step_width + offset)

    # Positive floats sort in the same order as their bit patterns.
    keys = (
        (scale * np.exp(step_width * (offset - steps - 1)))
        .view(np.uint32)
        .astype(np.uint64)
    )
    keys <<= 32
    keys |= ((random_ints[0] >> 8) + steps.astype(np.int32)).view(np.uint32)
    return keys


def _gamma_variates(random_a: np.ndarray, random_b: np.ndarray) -> np.ndarray:
    """Generate Gamma(2, 1) variates from random 32-bit integers as -ln(u1 * u2), where u1 and u2 are uniform."""
    product = random_a.astype(np.float32) * random_b.astype(np.float32)
    return -np.log(np.abs(product, out=product) * 2.0**-62)
