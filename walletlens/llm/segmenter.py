r"""Byte-level BPE pre-tokenization, implemented as a deterministic transducer that runs as a parallel prefix scan.

The following pattern splits a text into *segments*, and merges never cross segment boundaries::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each chunk of text defines a *state map* from the transducer's entry state to its exit state. Map composition is
associative, so the maps for chunks of 2, 4, 8, ... characters are built in parallel, giving the state at every
character in a logarithmic number of vectorised steps (Ladner and Fischer, "Parallel Prefix Computation", 1980).
"""

import re
import sys
from collections.abc import Collection
from dataclasses import dataclass
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from walletlens.llm.batches import SLICE_BYTES, unflatten_bytes, flatten_bytes

# Character classes used by the pattern. LETTER and later kinds are letters; those after it occur in contractions.
Kind = IntEnum(
    "Kind", "SPACE BLANK APOSTROPHE SYMBOL DIGIT LETTER S_T_M_D R_V L E", start=0
)
_KIND_BY_CHARS = {
    " ": Kind.SPACE,
    "'": Kind.APOSTROPHE,
    "stmd": Kind.S_T_M_D,
    "rv": Kind.R_V,
    "l": Kind.L,
    "e": Kind.E,
}

# States describe the current segment's contents. In the last three, the segment may still become a contraction.
State = IntEnum(
    "State",
    "CLOSED LETTERS DIGITS SYMBOLS SPACE BLANK APOSTROPHE NEEDS_E NEEDS_L",
    start=0,
)
_START_STATE_BY_KIND = {
    Kind.SPACE: State.SPACE,
    Kind.BLANK: State.BLANK,
    Kind.APOSTROPHE: State.APOSTROPHE,
    Kind.SYMBOL: State.SYMBOLS,
    Kind.DIGIT: State.DIGITS,
}

# Transition output flags: a segment starts at the current character, at the previous one, or at both.
_CUT_HERE, _CUT_BEHIND = 1, 2

# Added to a character's kind to force a new segment: at the start of a text or special token, or right after one.
_FRESH = len(Kind)
_UNCLASSIFIED = 255

# Longer texts are processed in parts of about this size to limit the size of intermediate arrays.
PART_BYTES = SLICE_BYTES // 2

# Matches a UTF-8 character known to be non-whitespace before a space or line feed, which is always a segment boundary.
_SEGMENT_END = re.compile(
    rb"(?:[!-~]|[\xc3-\xdf].|(?!\xe3\x80\x80)[\xe0\xe3-\xef]..)(?=[ \n])"
)


@dataclass(frozen=True)
class Segments:
    """Dictionary-encoded segments: for text ``i``, ``codes[offsets[i]:offsets[i + 1]]`` indexes into ``distinct``."""

    distinct: list[bytes]
    codes: np.ndarray
    offsets: np.ndarray


def segment_texts(texts: pa.Array, specials: Collection[bytes] = ()) -> Segments:
    """Split texts into segments. A special token always forms a single segment, wherever it occurs."""
    data, text_offsets = flatten_bytes(texts)
    raw_bytes = data.tobytes()
    # Append a sentinel character to terminate the last segment.
    char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    symbols = _classify_code_points(
        np.frombuffer(f"{raw_bytes.decode()} ".encode("utf-32-le"), np.uint32)
    )

    special_spans = np.searchsorted(
        char_offsets, _find_special_token_spans(raw_bytes, text_offsets, specials)
    )
    for start, end in special_spans:
        symbols[start:end] = Kind.SYMBOL
    symbols[
        np.union1d(np.searchsorted(char_offsets, text_offsets), special_spans)
    ] += _FRESH

    split_flags = _transducer().run(symbols)
    starts_segment = split_flags & _CUT_HERE
    starts_segment[:-1] |= split_flags[1:] & _CUT_BEHIND
    boundaries = char_offsets[starts_segment > 0]
    encoded = unflatten_bytes(data, boundaries).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return Segments(
        distinct, encoded.indices.to_numpy(), np.searchsorted(boundaries, text_offsets)
    )


def find_safe_split_points(texts: pa.Array, specials: Collection[bytes]) -> np.ndarray:
    """Return ``flatten_bytes(texts)`` offsets, at least ``PART_BYTES`` apart, where a split changes no segment."""
    (data, offsets), split_points = flatten_bytes(texts), []
    if not any(b" " in special or b"\n" in special for special in specials):
        for text_idx in np.flatnonzero(np.diff(offsets) > PART_BYTES):
            position, end = offsets[text_idx : text_idx + 2]
            while match := _SEGMENT_END.search(data, position + PART_BYTES, end):
                split_points.append(position := match.end())
    return np.array(split_points, np.int64)


class ScanTransducer:
    """A deterministic transducer with initial state 0, defined by tables indexed by ``[state, symbol]``.

    All possible state maps are enumerated up front, so composing two of them is a single table lookup.
    """

    def __init__(self, next_states: np.ndarray, outputs: np.ndarray) -> None:
        symbol_maps = [tuple(column) for column in next_states.T.tolist()]
        maps = list(dict.fromkeys([tuple(range(len(next_states))), *symbol_maps]))
        for known_map in maps:
            maps.extend(
                {
                    _compose(known_map, symbol_map) for symbol_map in symbol_maps
                }.difference(maps)
            )
        if len(maps) > 256:
            raise ValueError("the transducer has more than 256 distinct state maps")

        map_ids = {state_map: map_id for map_id, state_map in enumerate(maps)}
        self._map_of_symbol = np.array(
            [map_ids[state_map] for state_map in symbol_maps], np.uint8
        )
        self._composed = np.array(
            [[map_ids[_compose(first, second)] for second in maps] for first in maps],
            np.uint8,
        )
        self._output_after = outputs[[state_map[0] for state_map in maps]]

    def run(self, symbols: np.ndarray) -> np.ndarray:
        """Return the output emitted for each input symbol."""
        return _table_lookup(
            self._output_after,
            self._maps_before(self._map_of_symbol.take(symbols)),
            symbols,
        )

    def _maps_before(self, chunk_maps: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix scan of the chunks' state maps under composition. Map 0 is the identity."""
        if len(chunk_maps) <= 1:
            return np.zeros_like(chunk_maps)
        padded = np.append(chunk_maps, np.zeros(len(chunk_maps) % 2, np.uint8))
        left_maps, right_maps = padded[0::2], padded[1::2]
        prefixes = np.empty_like(padded)
        prefixes[0::2] = pair_prefixes = self._maps_before(
            _table_lookup(self._composed, left_maps, right_maps)
        )
        prefixes[1::2] = _table_lookup(self._composed, pair_prefixes, left_maps)
        return prefixes[: len(chunk_maps)]


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _table_lookup(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    return table.take(rows * np.uint16(table.shape[1]) + columns)


@cache
def _transducer() -> ScanTransducer:
    transitions = [
        [
            _transition(state, kind, force_split)
            for force_split in (False, True)
            for kind in Kind
        ]
        for state in State
    ]
    table = np.array(transitions, np.uint8)
    return ScanTransducer(table[..., 0], table[..., 1])


def _transition(state: State, kind: Kind, force_split: bool) -> tuple[State, int]:
    """Return the next state and the split flags emitted for one character."""
    start_state = _START_STATE_BY_KIND.get(kind, State.LETTERS)
    continuation_state = State.SYMBOLS if kind == Kind.APOSTROPHE else start_state
    match state, kind:
        case (
            (State.NEEDS_E, Kind.E)
            | (State.NEEDS_L, Kind.L)
            | (State.APOSTROPHE, Kind.S_T_M_D)
        ) if not force_split:
            return State.CLOSED, 0
        case State.NEEDS_E | State.NEEDS_L, _:
            next_state, split_flags = _transition(State.LETTERS, kind, force_split)
            return next_state, split_flags | _CUT_BEHIND
        case _ if force_split:
            return start_state, _CUT_HERE
        case State.APOSTROPHE, Kind.R_V:
            return State.NEEDS_E, 0
        case State.APOSTROPHE, Kind.L:
            return State.NEEDS_L, 0
        case State.APOSTROPHE, _:
            return _transition(State.SYMBOLS, kind, force_split)
        case State.SPACE | State.BLANK, Kind.SPACE | Kind.BLANK:
            return start_state, 0
        case State.SPACE, _:
            return continuation_state, _CUT_BEHIND
        case State.BLANK, _:
            return start_state, _CUT_BEHIND | _CUT_HERE
        case _:
            return (
                (state, 0) if continuation_state == state else (start_state, _CUT_HERE)
            )


@cache
def _kind_table() -> np.ndarray:
    return np.full(sys.maxunicode + 1, _UNCLASSIFIED, np.uint8)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    table = _kind_table()
    kinds = table.take(code_points)
    is_unclassified = kinds == _UNCLASSIFIED
    for code_point in np.unique(code_points[is_unclassified]):
        table[code_point] = _classify_character(chr(code_point))
    kinds[is_unclassified] = table[code_points[is_unclassified]]
    return kinds


def _classify_character(character: str) -> Kind:
    for characters, kind in _KIND_BY_CHARS.items():
        if character in characters:
            return kind
    for pattern, kind in (
        (r"\p{L}", Kind.LETTER),
        (r"\p{N}", Kind.DIGIT),
        (r"\s", Kind.BLANK),
    ):
        if not _make_char_remover(pattern).normalize_str(character):
            return kind
    return Kind.SYMBOL


@cache
def _make_char_remover(pattern: str) -> normalizers.Replace:
    """Build a normalizer that removes a character class, using the Unicode version of ``tokenizers``, not Python's."""
    return normalizers.Replace(Regex(pattern), "")


def _find_special_token_spans(
    raw_bytes: bytes, text_offsets: np.ndarray, specials: Collection[bytes]
) -> np.ndarray:
    """Return the byte ranges of special tokens, preferring the longest match at each position."""
    present_specials = sorted(
        (special for special in specials if special in raw_bytes), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, present_specials)))
    text_spans = zip(text_offsets, text_offsets[1:]) if present_specials else ()
    spans = [
        match.span()
        for start, end in text_spans
        for match in pattern.finditer(raw_bytes, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)
