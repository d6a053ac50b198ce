"""A trie that indexes words by letter counts to find pairs at edit distance 1.

The alphabet is partitioned into groups, and a word's *frequency vector* holds its letter count for each group. A single
edit increments at most one count and decrements at most one, so a search deviates from the query vector at no more than
two levels. The method is surveyed in Boytsov, "Indexing Methods for Approximate Dictionary Searching" (2011).
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from walletlens.llm.batches import flatten_bytes, sizes_to_offsets, span_indices

# Each vector is packed into one long, with the first group's count in the most significant digit. Counts are clipped
# to the maximum digit, which can only reduce the distance between two vectors.
NUM_LETTER_GROUPS = 21
DIGIT_BITS = 3
_MAX_DIGIT = (1 << DIGIT_BITS) - 1
_SHIFTS = DIGIT_BITS * np.arange(NUM_LETTER_GROUPS)[::-1]

_PAIR_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class Spellings:
    """Words stored as a flat array of code points. Word ``i`` is ``letters[offsets[i]:offsets[i + 1]]``."""

    letters: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "Spellings":
        """Decode a string array into code points. The array must not contain nulls."""
        letters = np.frombuffer(
            flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        return cls(letters, sizes_to_offsets(pc.utf8_length(words).to_numpy()))

    def one_edit_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of word indices, check for a difference of exactly one insertion, deletion or substitution."""
        starts = (self.offsets[left], self.offsets[right])
        ends = (self.offsets[left + 1], self.offsets[right + 1])
        lengths = ends[0] - starts[0], ends[1] - starts[1]
        min_length = np.minimum(*lengths)
        max_length = np.maximum(*lengths)
        prefix_length = self._agreement(*starts, 1, min_length)
        suffix_length = self._agreement(
            ends[0] - 1, ends[1] - 1, -1, min_length - prefix_length
        )
        return prefix_length + suffix_length == max_length - 1

    def _agreement(
        self, left: np.ndarray, right: np.ndarray, step: int, limit: np.ndarray
    ) -> np.ndarray:
        """Count consecutive matching letters from each pair of positions in direction ``step``, up to ``limit``."""
        match_lengths = np.zeros_like(limit)
        active = np.flatnonzero(limit)
        num_compared = 0
        while len(active):
            offset = num_compared * step
            active = active[
                self.letters[left[active] + offset]
                == self.letters[right[active] + offset]
            ]
            num_compared += 1
            match_lengths[active] = num_compared
            active = active[limit[active] > num_compared]
        return match_lengths


def assign_letter_groups(frequencies: Mapping[str, int]) -> dict[int, int]:
    """Map each code point to a group, greedily adding letters to the least loaded group, most frequent first."""
    weights = np.zeros(NUM_LETTER_GROUPS, np.int64)
    groups = {}
    for letter, frequency in sorted(
        frequencies.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        groups[ord(letter)] = min_group = int(weights.argmin())
        weights[min_group] += frequency
    return groups


def frequency_vectors(words: pa.Array, groups: Mapping[int, int]) -> pa.Array:
    """Return each word's packed frequency vector. Letters missing from ``groups`` are bucketed by code point."""
    spellings = Spellings.of(words)
    alphabet, letter_indices = np.unique(spellings.letters, return_inverse=True)
    group_ids = np.array(
        [
            groups.get(letter, letter % NUM_LETTER_GROUPS)
            for letter in alphabet.tolist()
        ],
        np.int64,
    )
    word_indices = np.repeat(np.arange(len(words)), np.diff(spellings.offsets))
    counts = np.bincount(
        word_indices * NUM_LETTER_GROUPS + group_ids[letter_indices],
        minlength=len(words) * NUM_LETTER_GROUPS,
    ).reshape(-1, NUM_LETTER_GROUPS)
    return pa.array((np.minimum(counts, _MAX_DIGIT) << _SHIFTS).sum(axis=1))


class FrequencyTrie:
    """A trie of packed vectors with one level per letter group. Each leaf lists the entries that share its vector."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._entries = np.argsort(vectors)
        leaves, sizes = np.unique(vectors, return_counts=True)
        self._leaf_offsets = sizes_to_offsets(sizes)
        # One table per level maps (node, count) to a child index, or -1 if there is none. An extra sentinel column
        # handles the out-of-range counts -1 and 8.
        self._children: list[np.ndarray] = []
        parents = np.zeros(1, np.int64)
        for shift in _SHIFTS:
            nodes = np.unique(leaves >> shift)
            children = np.full((len(parents), _MAX_DIGIT + 2), -1, np.int32)
            children[
                np.searchsorted(parents, nodes >> DIGIT_BITS), nodes & _MAX_DIGIT
            ] = np.arange(len(nodes))
            self._children.append(children)
            parents = nodes

    def candidates(
        self, vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs as (query indices, entry indices), in batches of bounded size."""
        query_indices, leaves = self._search(vectors)
        starts = self._leaf_offsets[leaves]
        sizes = np.diff(self._leaf_offsets)[leaves]
        batch_starts = np.searchsorted(
            sizes_to_offsets(sizes), np.arange(0, sizes.sum(), _PAIR_BATCH_SIZE)
        )
        for batch in (
            slice(*bounds) for bounds in pairwise([*batch_starts, len(sizes)])
        ):
            yield np.repeat(query_indices[batch], sizes[batch]), self._entries[
                span_indices(starts[batch], sizes[batch])
            ]

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Search depth-first for matching leaves, batching the queries that deviated at the same levels.

        The edit budget is one increment followed by one decrement. A path that starts with the decrement would find
        the same pair in reverse, so each pair of distinct vectors is visited only once.
        """
        digits = [(vectors >> shift & _MAX_DIGIT).astype(np.int8) for shift in _SHIFTS]
        all_indices = np.arange(len(vectors))
        stack = [(0, (1, -1), all_indices, np.zeros_like(all_indices))]
        matches = [(all_indices[:0], all_indices[:0])]
        while stack:
            level, budget, query_indices, nodes = stack.pop()
            if level == NUM_LETTER_GROUPS:
                matches.append((query_indices, nodes))
                continue
            query_counts = digits[level][query_indices]
            for cost, delta in enumerate((0, *budget[:1])):
                children = self._children[level][nodes, query_counts + delta]
                if len(found := np.flatnonzero(children >= 0)):
                    stack.append(
                        (
                            level + 1,
                            budget[cost:],
                            query_indices[found],
                            children[found],
                        )
                    )
        query_indices, leaves = zip(*matches)
        return np.concatenate(query_indices), np.concatenate(leaves)
