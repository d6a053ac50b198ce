"""Language-agnostic, document-level statistics for distinguishing prose from low-quality text."""

import unicodedata
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from walletlens.llm.batches import apply_in_slices, flatten_bytes, sanitize_text
from walletlens.llm.words import Words, split_lines, split_on_whitespace, count_pairs

STATISTICS = (
    "word_count",
    "mean_word_length",
    "short_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "words_per_line",
    "repeated_line_share",
    "ended_line_share",
    "letter_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
)

# Function words are this short in most languages, and keyword lists have few of them.
_MAX_SHORT_WORD_LENGTH = 3
_PROSE_PUNCTUATION = ".,;:?'\"()-’‘“”«»–—。、，"

_CharacterClass = IntEnum(
    "_Character", "LETTER CAPITAL DIGIT SPACE PUNCTUATION SYMBOL", start=0
)
# Higher code points are nearly all ideographs, so they are clipped to this one for classification.
_MAX_CLASSIFIED_CODE_POINT = 0x20000


def text_statistics(text: Column | str) -> Column:
    """Return a struct with a double field for each of ``STATISTICS``. All fields are 0 for null or empty text."""
    fields = ", ".join(f"{name}: double" for name in STATISTICS)
    return apply_in_slices(
        _compute_statistics, sanitize_text(text), f"struct<{fields}>"
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = split_on_whitespace(texts)
    stats = (
        _compute_word_statistics(words)
        | _compute_line_statistics(split_lines(texts), words.counts)
        | _compute_character_statistics(texts)
    )
    return pa.StructArray.from_arrays(
        [stats[name].astype(np.float64) for name in STATISTICS], STATISTICS
    )


def _compute_word_statistics(words: Words) -> dict[str, np.ndarray]:
    counts, row_indices = words.counts, words.owners
    lengths = pc.utf8_length(words.spellings).to_numpy()
    has_letter = pc.match_substring_regex(words.spellings, r"\pL").to_numpy(
        zero_copy_only=False
    )
    repeats_previous = (words.codes[1:] == words.codes[:-1]) & (
        row_indices[1:] == row_indices[:-1]
    )
    pair_rows, codes, frequencies = count_pairs(row_indices, words.codes)
    max_frequencies = np.zeros(len(counts), np.int64)
    np.maximum.at(max_frequencies, pair_rows, frequencies)

    def mean_per_text(values_by_code: np.ndarray) -> np.ndarray:
        return _safe_ratio(
            np.bincount(pair_rows, values_by_code[codes] * frequencies, len(counts)),
            counts,
        )

    return {
        "word_count": counts,
        "mean_word_length": mean_per_text(lengths),
        "short_word_share": mean_per_text(
            has_letter & (lengths <= _MAX_SHORT_WORD_LENGTH)
        ),
        "letterless_word_share": mean_per_text(~has_letter),
        "distinct_word_share": _safe_ratio(
            np.bincount(pair_rows, minlength=len(counts)), counts
        ),
        "top_word_share": _safe_ratio(max_frequencies, counts),
        "doubled_word_share": _safe_ratio(
            np.bincount(row_indices[1:][repeats_previous], minlength=len(counts)),
            counts,
        ),
    }


def _compute_line_statistics(
    text_lines: Words, word_counts: np.ndarray
) -> dict[str, np.ndarray]:
    counts = text_lines.counts
    ends_sentence = pc.match_substring_regex(
        text_lines.spellings, r"""[.!?。]["'”’)]?\s*$"""
    ).to_numpy(zero_copy_only=False)
    pair_rows, codes, frequencies = count_pairs(text_lines.owners, text_lines.codes)
    return {
        "words_per_line": _safe_ratio(word_counts, counts),
        "repeated_line_share": _safe_ratio(
            np.bincount(pair_rows, frequencies - 1, len(counts)), counts
        ),
        "ended_line_share": _safe_ratio(
            np.bincount(pair_rows, ends_sentence[codes] * frequencies, len(counts)),
            counts,
        ),
    }


def _compute_character_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lengths = pc.utf8_length(texts).to_numpy()
    num_classes = len(_CharacterClass)
    code_points = np.frombuffer(
        flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    bin_indices = np.repeat(np.arange(len(texts)) * num_classes, lengths)
    bin_indices += _build_character_class_table().take(code_points, mode="clip")
    counts = (
        np.bincount(bin_indices, minlength=len(texts) * num_classes)
        .reshape(-1, num_classes)
        .T
    )
    letter_counts = counts[_CharacterClass.LETTER] + counts[_CharacterClass.CAPITAL]
    return {
        "letter_share": _safe_ratio(letter_counts, lengths),
        "capital_share": _safe_ratio(counts[_CharacterClass.CAPITAL], letter_counts),
        "digit_share": _safe_ratio(counts[_CharacterClass.DIGIT], lengths),
        "punctuation_share": _safe_ratio(counts[_CharacterClass.PUNCTUATION], lengths),
        "symbol_share": _safe_ratio(counts[_CharacterClass.SYMBOL], lengths),
    }


@cache
def _build_character_class_table() -> np.ndarray:
    return np.array(
        [
            _classify_character(chr(code_point))
            for code_point in range(_MAX_CLASSIFIED_CODE_POINT + 1)
        ],
        np.uint8,
    )


def _classify_character(character: str) -> _CharacterClass:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CharacterClass.CAPITAL if category == "Lu" else _CharacterClass.LETTER
    if category[0] == "N":
        return _CharacterClass.DIGIT
    if character.isspace():
        return _CharacterClass.SPACE
    return (
        _CharacterClass.PUNCTUATION
        if character in _PROSE_PUNCTUATION
        else _CharacterClass.SYMBOL
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
