"""Feature hashing of words, stems, bigrams and skip-grams, counted per text or per overlapping passage.

A skip-gram is a pair of words separated by one or two other words. Each word is also counted under its stems, so what
is learned from some of its forms generalises to the others in any language that inflects with suffixes.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from walletlens.llm.batches import sizes_to_offsets, span_indices
from walletlens.llm.words import (
    Words,
    generate_odd_multipliers,
    tokenize_alphanumeric,
    count_pairs,
)

# Each feature type has its own 2**HASH_BITS slots, so the far more numerous pairs cannot collide with words.
HASH_BITS = 21
WORD, STEM, PAIR = range(3)
NUM_FEATURE_SLOTS = 3 << HASH_BITS
STEM_LENGTHS = (4, 5, 6, 7, 8)
PAIR_DISTANCES = (1, 2, 3)

# Words between passage starts. Passages are twice this long, so any span of this length is fully contained in one.
PASSAGE_STRIDE = 100

# A feature's value saturates at 1 at this many occurrences, so a single mention weighs less than repeated use.
MAX_TERM_FREQUENCY = 5


@dataclass(frozen=True)
class PassageFeatures:
    """Sparse features sorted by passage index. The passages of text ``i`` are numbered from ``offsets[i]``."""

    passages: np.ndarray
    slots: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, feature_mask: np.ndarray) -> "PassageFeatures":
        """Extract the features selected by ``feature_mask``. A text with no words has one empty passage."""
        words = tokenize_alphanumeric(texts)
        passage_counts = np.maximum(-(-words.counts // PASSAGE_STRIDE), 1)
        index_in_text = span_indices(np.zeros_like(passage_counts), passage_counts)
        starts = (
            np.repeat(words.offsets[:-1], passage_counts)
            + index_in_text * PASSAGE_STRIDE
        )
        strides, slots = _find_feature_occurrences(
            words, np.append(starts, words.offsets[-1]), feature_mask
        )
        overlaps = index_in_text[strides] > 0
        passages, slots, counts = count_pairs(
            np.append(strides, strides[overlaps] - 1), np.append(slots, slots[overlaps])
        )
        return cls(
            passages,
            slots,
            np.minimum(counts / MAX_TERM_FREQUENCY, 1),
            sizes_to_offsets(passage_counts),
        )

    def strongest(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and score of each text's highest-scoring passage, taking the first on ties.

        A passage's score is the weighted sum of its feature values, given one weight per feature.
        """
        scores = np.bincount(self.passages, self.values * weights, self.offsets[-1])
        max_scores = np.maximum.reduceat(scores, self.offsets[:-1])
        max_indices = np.flatnonzero(
            scores == np.repeat(max_scores, np.diff(self.offsets))
        )
        return max_indices[np.searchsorted(max_indices, self.offsets[:-1])], max_scores


def extract_text_features(
    texts: pa.Array, feature_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot and count of each selected feature in each text, with counts capped at ``MAX_TERM_FREQUENCY``."""
    words = tokenize_alphanumeric(texts)
    _, slots, counts = count_pairs(
        *_find_feature_occurrences(words, words.offsets, feature_mask)
    )
    return slots, np.minimum(counts, MAX_TERM_FREQUENCY)


def slot_mask(slots: np.ndarray | slice) -> np.ndarray:
    """Return a boolean mask over all feature slots that is true at ``slots``."""
    mask = np.zeros(NUM_FEATURE_SLOTS, bool)
    mask[slots] = True
    return mask


def _find_feature_occurrences(
    words: Words, boundaries: np.ndarray, feature_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the span index and slot of every occurrence of a feature selected by ``feature_mask``.

    Spans lie between consecutive ``boundaries``. An occurrence belongs to the span that contains its last word.
    """
    occurrences = []
    for feature_type, span_ids, hashes in _iter_hashed_terms(
        replace(words, offsets=boundaries), words.owners
    ):
        slots = hashes >> 32 - HASH_BITS | feature_type << HASH_BITS
        is_selected = feature_mask.take(slots)
        occurrences.append((span_ids[is_selected], slots[is_selected]))
    return tuple(map(np.concatenate, zip(*occurrences)))


def _iter_hashed_terms(
    spans: Words, text_ids: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (feature type, span indices, 32-bit hashes) for words, stems of each length and pairs at each distance."""
    span_ids = spans.owners
    hashes = spans.hashes().astype(np.uint32)
    yield WORD, span_ids, hashes
    for stems in map(spans.stems, STEM_LENGTHS):
        yield STEM, stems.owners, stems.hashes().astype(np.uint32)
    mixer, *multipliers = generate_odd_multipliers(
        1 + len(PAIR_DISTANCES), seed=1
    ).astype(np.uint32)
    for distance, multiplier in zip(PAIR_DISTANCES, multipliers):
        in_same_text = text_ids[distance:] == text_ids[:-distance]
        pair_hashes = (hashes[:-distance] * multiplier + hashes[distance:]) * mixer
        yield PAIR, span_ids[distance:][in_same_text], pair_hashes[in_same_text]
