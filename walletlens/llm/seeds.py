"""Compute a seed (minimizer) for each sliding window of words.

The seed is the minimum hash of the shorter word n-grams in the window (Schleimer et al., "Winnowing", 2003). Identical
windows always have the same seed, and adjacent windows usually do.
"""

import numpy as np
import pyarrow as pa

from walletlens.llm.batches import sizes_to_offsets, span_indices
from walletlens.llm.words import (
    generate_odd_multipliers,
    splitmix64,
    split_on_whitespace,
)

SEEDS_TYPE = "array<struct<seed: long, first: int, windows: int>>"


def window_seeds(texts: pa.Array, window: int, seed_words: int) -> pa.Array:
    """Return each text's run-length encoded window seeds, hashed from n-grams of ``seed_words`` words.

    An entry holds the ``seed``, the index of the ``first`` window and the number of consecutive ``windows`` in the run.
    Every window belongs to exactly one entry. Windows share an entry only if their seed is at the same text position.
    """
    words = split_on_whitespace(texts)
    window_counts = np.maximum(words.counts - window + 1, 0)
    starts = span_indices(words.offsets[:-1], window_counts)
    offsets = sizes_to_offsets(window_counts)
    ngram_hashes = _window_hashes(words.hashes(), seed_words)
    seeds = _sliding_minimum(ngram_hashes, window - seed_words + 1)[starts]

    # A run ends when a smaller hash enters the window or the current seed leaves it.
    is_run_start = np.ones(len(seeds), bool)
    is_run_start[1:] = (seeds[1:] != seeds[:-1]) | (
        ngram_hashes[starts[:-1]] == seeds[:-1]
    )
    is_run_start[offsets[:-1][window_counts > 0]] = True
    run_starts = np.flatnonzero(is_run_start)
    entry_offsets = np.searchsorted(run_starts, offsets)
    index_in_text = run_starts - np.repeat(offsets[:-1], np.diff(entry_offsets))
    run_lengths = np.diff(run_starts, append=len(seeds))
    entries = pa.StructArray.from_arrays(
        [
            seeds[run_starts].view(np.int64),
            index_in_text.astype(np.int32),
            run_lengths.astype(np.int32),
        ],
        ["seed", "first", "windows"],
    )
    return pa.ListArray.from_arrays(entry_offsets, entries)


def _window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of every full window of ``width`` consecutive words."""
    sums = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset, multiplier in enumerate(generate_odd_multipliers(width, seed=12)):
        sums += word_hashes[offset : offset + len(sums)] * multiplier
    return splitmix64(sums)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
