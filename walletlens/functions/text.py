"""SQL expressions for Unicode-aware text processing and number formatting."""

from string import Formatter

from walletlens.functions.numbers import round_half_even
from walletlens.functions.sql import case_when, quote

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def regex_literal(pattern: str) -> str:
    """Quote ``pattern`` with Unicode character classes and word boundaries, and LF as the only line terminator."""
    return quote(f"(?Ud){pattern}")


def matches_any(text: str, *patterns: str) -> str:
    """Check whether ``text`` contains a match for any of the regexes. Plain words use a faster substring check."""

    def build_predicate(pattern: str) -> str:
        is_literal = pattern.replace(" ", "").isalpha()
        return (
            f"contains({text}, {quote(pattern)})"
            if is_literal
            else f"{text} RLIKE {regex_literal(pattern)}"
        )

    return f"({' OR '.join(map(build_predicate, patterns))})"


def extract_first_group(text: str, pattern: str) -> str:
    """Extract the first capture group of the first match in ``text``, or an empty string if there is no match."""
    return f"regexp_extract({text}, {regex_literal(pattern)}, 1)"


def strip(text: str) -> str:
    """Trim leading and trailing whitespace, including non-breaking spaces."""
    return f"btrim({text}, {quote(WHITE_SPACE)})"


def is_blank(text: str) -> str:
    """Check whether ``text`` is empty or all whitespace. A cheap comparison first rules out printable ASCII prefixes."""
    return f"(({text} < '!' OR {text} > '~') AND {strip(text)} = '')"


def case_fold(text: str) -> str:
    """Build a comparison key that is equal for two strings if and only if their full Unicode case foldings are equal.

    Lowercasing and then uppercasing achieves this for every letter except the dotless i, which is left unchanged.
    """
    return f"array_join(transform(split(lower({text}), 'ı'), part -> upper(part)), 'ı')"


def normalize_name(name: str) -> str:
    """Normalize case and whitespace to build a name matching key. Accents remain significant."""
    return case_fold(f"regexp_replace({strip(name)}, {regex_literal(r'\s+')}, ' ')")


def sentence(template: str, **values: str) -> str:
    """Fill each ``{name}`` placeholder with the given expression, falling back to the column of that name.

    The result is null if any value is null, so generated text never refers to a missing value.
    """
    parts = []
    for literal_text, name, _, _ in Formatter().parse(template):
        parts.append(quote(literal_text))
        if name:
            parts.append(f"string({values.get(name, name)})")
    return f"concat({', '.join(parts)})"


def concat_non_null(separator: str, *texts: str) -> str:
    """Concatenate the non-null strings or string arrays with ``separator``. An empty result becomes null."""
    return f"nullif(concat_ws({quote(separator)}, {', '.join(texts)}), '')"


def format_fixed(value: str, decimals: int, prefix: str = "", suffix: str = "") -> str:
    """Format a number with fixed decimal places, never in scientific notation. Null input returns null."""
    format_spec = f"{prefix}%.{decimals}f{suffix.replace('%', '%%')}"
    return f"if(({value}) IS NULL, NULL, format_string({quote(format_spec)}, {round_half_even(value, decimals)}))"


def format_percent(percentage: str) -> str:
    """Format a percentage, e.g. ``4.2%``."""
    return format_fixed(percentage, 1, suffix="%")


def format_rand(millions: str) -> str:
    """Format an amount in millions of rand as ``R12.3m``, or as ``R1.2bn`` from one billion upward."""
    billions_branch = {
        f"abs({millions}) >= 1e3": format_fixed(f"{millions} / 1e3", 1, "R", "bn")
    }
    return case_when(billions_branch, otherwise=format_fixed(millions, 1, "R", "m"))


def format_large_rand(millions: str) -> str:
    """Format like ``format_rand``, but as ``R1.23 trillion`` from one trillion upward."""
    trillions_branch = {
        f"abs({millions}) >= 1e6": format_fixed(
            f"{millions} / 1e6", 2, "R", " trillion"
        )
    }
    return case_when(trillions_branch, otherwise=format_rand(millions))


def format_precise_rand(millions: str) -> str:
    """Format millions of rand as ``R12.3m``, ``R1.23bn`` or ``R1.23 trillion``, always within audit tolerance."""
    unit_branches = {
        f"abs({millions}) >= 1e6": format_fixed(
            f"{millions} / 1e6", 2, "R", " trillion"
        ),
        f"abs({millions}) >= 1e3": format_fixed(f"{millions} / 1e3", 2, "R", "bn"),
    }
    return case_when(unit_branches, otherwise=format_fixed(millions, 1, "R", "m"))
