"""Run a counting transducer over input chunks in parallel and compose the chunks' state maps.

Each chunk defines a *state map* from an entry state to an exit state and an emitted count. A tokenizer has too many
states to enumerate, so a map has entries only for the start state and the possible exit states of the previous chunk.
The state almost always depends on just the last few bytes, so there is usually one such state or a handful. Map
composition is associative, so a pointer-jumping scan computes the map of a whole input in a logarithmic number of
vectorised steps (Mytkowicz et al., "Data-Parallel Finite-State Machines", 2014).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count
from typing import Protocol

import numpy as np

from walletlens.llm.batches import sizes_to_offsets, span_indices

START_STATE = 0

# Number of chunks per batch. Limits the size of intermediate arrays and the number of transitions compiled at once.
CHUNKS_AT_ONCE = 1 << 13

_END = -1

type Step = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class Transducer(Protocol):
    """A deterministic transducer over bytes, with integer state ids below 2**32."""

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and the emitted count for each (state, byte) pair."""

    def make_room(self, state: int) -> int:
        """Free memory if needed and return the new id of ``state``. Only that id and ``START_STATE`` remain valid."""


@dataclass(frozen=True)
class StateMaps:
    """State map entries in columnar form: exit state, emitted count, and index of the next chunk's matching entry.

    Entry ``i`` belongs to chunk ``i`` in its initial state. Entries for additional states are appended after those.
    """

    exits: np.ndarray
    counts: np.ndarray
    onward: np.ndarray

    @classmethod
    def of(
        cls,
        step: Step,
        data: np.ndarray,
        boundaries: np.ndarray,
        has_next: np.ndarray,
        state: int,
    ) -> "StateMaps":
        """Build maps for the chunks of ``data`` delimited by ``boundaries``. The first chunk starts in ``state``."""
        chunk_ids = np.arange(len(has_next))
        states = np.append(state, np.full(len(has_next) - 1, START_STATE))
        entry_idx_by_key, entries = {}, []
        while len(chunk_ids):
            exit_states, counts = _run_chunks(
                step, data, boundaries[chunk_ids], boundaries[chunk_ids + 1], states
            )
            successor_keys = (chunk_ids + 1 << 32 | exit_states)[
                has_next[chunk_ids]
            ].tolist()
            new_keys = [
                key
                for key in dict.fromkeys(successor_keys)
                if key not in entry_idx_by_key
            ]
            entry_idx_by_key.update(
                zip(new_keys, count(len(has_next) + len(entry_idx_by_key)))
            )
            next_entries = np.full(len(chunk_ids), _END)
            next_entries[has_next[chunk_ids]] = [
                entry_idx_by_key[key] for key in successor_keys
            ]
            entries.append((exit_states, counts, next_entries))
            chunk_ids, states = np.divmod(np.array(new_keys, np.int64), 1 << 32)
        return cls(*map(np.concatenate, zip(*entries)))

    def scanned(self) -> "StateMaps":
        """Compose each entry with all later maps of its input. Each iteration doubles the number of chunks spanned."""
        exit_states = self.exits.copy()
        counts = self.counts.copy()
        next_entries = self.onward.copy()
        while len(pending := np.flatnonzero(next_entries != _END)):
            successors = next_entries[pending]
            counts[pending] += counts[successors]
            exit_states[pending], next_entries[pending] = (
                exit_states[successors],
                next_entries[successors],
            )
        return StateMaps(exit_states, counts, next_entries)


def sum_emitted_counts(
    transducer: Transducer, inputs: Sequence[bytes], chunk_bytes: int
) -> np.ndarray:
    """Return the total count emitted for each input from the start state. Results do not depend on ``chunk_bytes``."""
    data = np.frombuffer(b"".join(inputs), np.uint8)
    lengths = np.fromiter(map(len, inputs), np.int64, len(inputs))
    chunk_counts = -(-lengths // chunk_bytes)
    input_idx = np.repeat(np.arange(len(inputs)), chunk_counts)
    chunk_positions = span_indices(np.zeros_like(lengths), chunk_counts)
    boundaries = np.append(
        sizes_to_offsets(lengths)[input_idx] + chunk_positions * chunk_bytes, len(data)
    )

    totals = np.zeros_like(lengths)
    state = START_STATE
    for batch_start in range(0, len(input_idx), CHUNKS_AT_ONCE):
        state = transducer.make_room(
            state if chunk_positions[batch_start] else START_STATE
        )
        has_next = np.append(
            chunk_positions[batch_start + 1 : batch_start + CHUNKS_AT_ONCE] > 0, False
        )
        maps = StateMaps.of(
            transducer.step, data, boundaries[batch_start:], has_next, state
        ).scanned()
        first_chunks = np.flatnonzero(~np.roll(has_next, 1))
        totals[input_idx[batch_start + first_chunks]] += maps.counts[first_chunks]
        state = int(maps.exits[first_chunks[-1]])
    return totals


def _run_chunks(
    step: Step,
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run all chunks byte by byte in lockstep and return their exit states and emitted counts."""
    sizes = ends - starts
    active_chunks = np.arange(len(starts))
    states = states.copy()
    counts = np.zeros_like(sizes)
    for offset in range(sizes.max()):
        active_chunks = active_chunks[sizes[active_chunks] > offset]
        states[active_chunks], emitted = step(
            states[active_chunks], data[starts[active_chunks] + offset]
        )
        counts[active_chunks] += emitted
    return states, counts
