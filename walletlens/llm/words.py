"""Vectorized word tokenization and 64-bit hashing for batches of texts, using flat arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``, indexing the distinct ``spellings``."""

    spellings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def spelling_hashes(self) -> np.ndarray:
        """Return a hash of each distinct word that is stable across batches."""
        word_bytes = self.spellings.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each word occurrence."""
        return self.spelling_hashes()[self.codes]

    def stems(self, prefix_length: int) -> "Words":
        """Truncate words to ``prefix_length`` code points so that inflected forms match. Shorter words are dropped."""
        length_mask = (pc.utf8_length(self.spellings).to_numpy() >= prefix_length)[
            self.codes
        ]
        encoded = pc.utf8_slice_codeunits(
            self.spellings, 0, prefix_length
        ).dictionary_encode()
        codes = encoded.indices.to_numpy()[self.codes[length_mask]]
        return Words(
            encoded.dictionary,
            codes,
            np.searchsorted(np.flatnonzero(length_mask), self.offsets),
        )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalizing the tokens."""
    return _drop_empty_words(pc.ascii_split_whitespace(texts))


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of Unicode letters and digits. Each distinct token is split only once."""
    tokens = split_on_whitespace(texts)
    subtokens = _drop_empty_words(
        pc.split_pattern_regex(pc.utf8_lower(tokens.spellings), r"[^\pL\pM\pN]+")
    )
    codes_per_token = pa.LargeListArray.from_arrays(
        subtokens.offsets, subtokens.codes
    ).take(tokens.codes)
    return Words(
        subtokens.spellings,
        codes_per_token.values.to_numpy(),
        codes_per_token.offsets.to_numpy()[tokens.offsets],
    )


def split_lines(texts: pa.Array) -> Words:
    """Split texts into non-empty lines, treating each line as one word."""
    return _drop_empty_words(pc.split_pattern(texts, "\n"))


def count_pairs(
    group_ids: np.ndarray, item_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (group id, item id) pairs and their counts. Item ids must be below 2**32."""
    pairs, counts = np.unique(
        group_ids.astype(np.int64) << 32 | item_ids.astype(np.int64), return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit values with full avalanche."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def generate_odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate deterministic odd 64-bit multipliers; each defines a permutation of the integers of its bit width."""
    return splitmix64(
        np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)
    ) | np.uint64(1)


def _drop_empty_words(word_lists: pa.ListArray) -> Words:
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    encoded = words.filter(non_empty).dictionary_encode()
    offset_shifts = np.searchsorted(np.flatnonzero(~non_empty), offsets)
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), offsets - offset_shifts
    )
