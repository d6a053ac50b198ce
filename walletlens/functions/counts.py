"""Parse whole numbers in English text, in digits or in words: ``1,000``, ``twenty-five``, ``a hundred and six``."""

from walletlens.functions.sql import case_when, double_literal, quote, struct
from walletlens.functions.text import regex_literal

_BELOW_TWENTY = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen"
    " eighteen nineteen"
).split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
_SCALES = {
    "hundred": 100,
    "thousand": 10**3,
    "million": 10**6,
    "billion": 10**9,
    "trillion": 10**12,
}

NUMBER_WORDS = {
    **dict(zip(_BELOW_TWENTY, range(20))),
    **dict(zip(_TENS, range(20, 100, 10))),
    **_SCALES,
}

_SEPARATOR_PATTERN = r"[\s-]+"
_SCALE_PATTERN = rf"(?:{_SEPARATOR_PATTERN}(?:{'|'.join(_SCALES)})\b)+"
_BELOW_HUNDRED_PATTERN = rf"(?:(?:{'|'.join(_TENS)})(?:{_SEPARATOR_PATTERN}(?:{'|'.join(_BELOW_TWENTY[1:10])}))?|{'|'.join(_BELOW_TWENTY)})\b"
_DIGITS_PATTERN = r"(?:[0-9]{1,3}(?:[,\h][0-9]{3})+|[0-9]+)(?![0-9])"

# Matches a single lowercase number. Contains no capturing groups.
WHOLE_NUMBER_PATTERN = (
    rf"(?:{_DIGITS_PATTERN}|{_BELOW_HUNDRED_PATTERN}|a(?={_SCALE_PATTERN})|{'|'.join(_SCALES)})"
    rf"(?:(?:{_SCALE_PATTERN}|(?<=hundred|thousand)){_SEPARATOR_PATTERN}(?:and{_SEPARATOR_PATTERN})?{_BELOW_HUNDRED_PATTERN})*(?:{_SCALE_PATTERN})?"
)


def parse_number(phrase: str) -> str:
    """Parse a ``phrase`` matching ``WHOLE_NUMBER_PATTERN`` into a double. Null input returns null."""
    word_map = f"map({', '.join(f'{quote(word)}, {double_literal(value)}' for word, value in NUMBER_WORDS.items())})"
    normalized = (
        f"regexp_replace({phrase}, {regex_literal(r'(?<=[0-9])[,\h](?=[0-9])')}, '')"
    )
    value = f"coalesce(try_cast(word AS double), try_element_at({word_map}, word))"
    # Negate scale words to distinguish the multiplier "hundred" from the digits 100.
    signed_value = f"IF(word IN ({', '.join(map(quote, _SCALES))}), -1, 1) * {value}"
    token_values = f"array_compact(transform(split({normalized}, {regex_literal(_SEPARATOR_PATTERN)}), word -> {signed_value}))"
    branches = {
        "part >= 0": struct(closed="so_far.closed", open="so_far.open + part"),
        "part = -100": struct(
            closed="so_far.closed", open="greatest(so_far.open, 1) * 100"
        ),
    }
    merge_expr = case_when(
        branches,
        otherwise=struct(
            closed="so_far.closed - greatest(so_far.open, 1) * part", open="0D"
        ),
    )
    initial_state = struct(closed="0D", open="0D")
    return f"aggregate({token_values}, {initial_state}, (so_far, part) -> {merge_expr}, so_far -> so_far.closed + so_far.open)"
