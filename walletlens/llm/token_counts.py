"""Exact token counts from a tokenizer compiled to finite-state transducers; no token ids are ever produced.

Two deterministic transducers run in cascade, each on chunks whose state maps are composed by a parallel prefix scan.
The first, in ``segmenter``, finds the pre-tokenization boundaries. The second, defined here, models the BPE merges:
each transition reads a byte and emits the change in token count, so its state maps yield both a state and a count. It
resets to its start state at every boundary, so a repeated segment is composed only once.
"""

from array import array
from functools import cached_property, lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from walletlens.llm.batches import (
    apply_in_slices,
    map_in_chunks,
    sizes_to_offsets,
    sanitize_text,
)
from walletlens.llm.segmenter import find_safe_split_points, segment_texts
from walletlens.llm.state_maps import sum_emitted_counts
from walletlens.llm.vocabulary import PairTable, Vocabulary

# Each worker compiles transitions lazily and clears its cache once it holds this many.
COMPILED_TRANSITIONS = 1_000_000

# Maximum chunk size in bytes. It does not affect the token counts.
CHUNK_BYTES = 12

_NO_TOKEN = -1


def count_tokens(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return the number of tokens in the full text, or 0 if it is null or empty. A special token counts as one.

    Runs row by row without a shuffle, so duplicate rows and other columns do not affect the result, and empty input
    returns an empty result.
    """
    broadcast_counter = SparkSession.active().sparkContext.broadcast(
        TokenCounter(vocabulary)
    )
    return apply_in_slices(
        lambda texts: broadcast_counter.value.count(texts), sanitize_text(text), "long"
    )


class TokenCounter:
    """Counts tokens in Arrow arrays. It is broadcast uncompiled, and each worker builds the transducer on first use."""

    def __init__(self, vocabulary: Vocabulary, chunk_bytes: int = CHUNK_BYTES) -> None:
        self._vocabulary = vocabulary
        self._chunk_bytes = chunk_bytes

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        counts, chunk_offsets = map_in_chunks(
            self._count, texts, find_safe_split_points(texts, self._vocabulary.specials)
        )
        return pa.array(np.diff(sizes_to_offsets(counts.to_numpy())[chunk_offsets]))

    def _count(self, texts: pa.Array) -> pa.Array:
        special_tokens = self._vocabulary.specials
        segments = segment_texts(texts, special_tokens)
        counts = sum_emitted_counts(
            self._transducer, segments.distinct, self._chunk_bytes
        )
        counts[[text in special_tokens for text in segments.distinct]] = 1
        return pa.array(
            np.diff(sizes_to_offsets(counts[segments.codes])[segments.offsets])
        )

    @cached_property
    def _transducer(self) -> "CountingTransducer":
        return _get_cached_transducer(self._vocabulary)


class CountingTransducer:
    """A deterministic transducer whose outputs, summed over any prefix of the input, equal that prefix's token count.

    The last token of an encoding is the unique token that matches a suffix of the text and is compatible with the last
    token of the preceding text's encoding. The state therefore only needs the *partial matches*: suffixes of the input
    that are prefixes of a token. Each is stored as (token trie node, previous token, count at its start minus the
    current count). The state space is finite but far too large to precompute, so states are built lazily. A transition
    may emit a negative number, because one more byte can merge several tokens into one.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._compatible = PairTable(vocabulary)
        self._children: dict[int, int] = {}
        self._token_at: dict[int, int] = {}
        for text, token in self._compatible.reachable.items():
            node = 0
            for byte in text:
                node = self._children.setdefault(
                    node << 8 | byte, len(self._children) + 1
                )
            self._token_at[node] = token
        self._reset()

    def step(
        self, rows: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and the change in token count for each (state, byte) pair."""
        keys, inverse = np.unique(rows | symbols, return_inverse=True)
        get_cached = self._transitions.get
        transitions = np.array(
            [get_cached(key) or self._compile(key) for key in keys.tolist()], np.int64
        )[inverse]
        return transitions & 0xFFFFFFFF, transitions >> 32

    def make_room(self, row: int) -> int:
        """Clear the transition cache if it is full, and return the given state's row, which may have changed."""
        state = self._states[row >> 8]
        if len(self._transitions) >= COMPILED_TRANSITIONS:
            self._reset()
        return self._row_of(state)

    def _reset(self) -> None:
        # A state's row is its index times 256. Transitions map row | byte to count_delta << 32 | next_row.
        self._transitions: dict[int, int] = {}
        self._rows: dict[bytes, int] = {}
        self._states: list[bytes] = []
        self._row_of(array("i", (0, _NO_TOKEN, 0)).tobytes())

    def _row_of(self, state: bytes) -> int:
        if state not in self._rows:
            self._rows[state] = len(self._states) << 8
            self._states.append(state)
        return self._rows[state]

    def _compile(self, key: int) -> int:
        state, byte, partial_matches = self._states[key >> 8], key & 0xFF, []
        for node, prev_token, count in batched(array("i", state), 3):
            if child := self._children.get(node << 8 | byte):
                partial_matches += child, prev_token, count
                token = self._token_at.get(child)
                if token is not None and (
                    prev_token == _NO_TOKEN or self._compatible[prev_token, token]
                ):
                    last_token, count_delta = token, count + 1
        partial_matches[2::3] = [count - count_delta for count in partial_matches[2::3]]
        partial_matches += 0, last_token, 0

        transition = self._transitions[key] = count_delta << 32 | self._row_of(
            array("i", partial_matches).tobytes()
        )
        return transition


# Share one transition table across all jobs that run on the same worker.
_get_cached_transducer = lru_cache(maxsize=1)(CountingTransducer)
