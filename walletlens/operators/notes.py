"""Parse analysts' Markdown notes into sections and extract the numeric claims they contain."""

from pyspark.sql import DataFrame

from walletlens.functions.frames import add_columns, top_n_per_group, select_exprs
from walletlens.functions.sql import case_when, double_literal, quote, struct
from walletlens.functions.text import regex_literal, strip

SECTION_KEY = ("note_id", "heading")
CLAIM_KEY = (*SECTION_KEY, "claim_type", "claim_no")

# Heading line prefix for each kind of note.
HEADING_PREFIXES = {"briefing": "## ", "answers": "### Q: "}

# Patterns for percentages and rand amounts in free text, and the multipliers that convert each unit to millions.
PERCENT_CLAIM_PATTERN = r"(-?[0-9]+(?:\.[0-9]+)?)\s*%"
AMOUNT_CLAIM_PATTERN = (
    r"(?i)R\s?(-?[0-9]+(?:[.,][0-9]+)?)\s*(trillion|bn|billion|million|m)\b"
)
MILLIONS_PER_UNIT = {"trillion": 1_000_000, "bn": 1_000, "billion": 1_000}


def extract_client_name(title: str) -> str:
    """Extract the client name from an unnumbered briefing title: the text before the first em dash, if any."""
    return strip(f"substring_index({title}, '—', 1)")


def split_sections(notes: DataFrame) -> DataFrame:
    """Split notes into one row per note and heading, with its body. For duplicate headings in a note, keep the last.

    Briefing headings are reduced to the client name by stripping the numbering and any remark after an em dash.
    """
    normalized_text = "concat('\n', replace(replace(text, '\r\n', '\n'), '\r', '\n'))"
    split_expr = case_when(
        {
            f"kind = {quote(kind)}": f"split({normalized_text}, {regex_literal(rf'\n{prefix}(?=.)')})"
            for kind, prefix in HEADING_PREFIXES.items()
        }
    )
    # Skip position 0, which holds the text before the first heading.
    sections = select_exprs(
        notes, "note_id", "kind", f"posexplode({split_expr}) AS (section_no, piece)"
    ).filter("section_no > 0")
    title = strip("heading_line")
    client_name = extract_client_name(
        f"regexp_replace({title}, {regex_literal(r'\A[0-9]+\.')}, '')"
    )
    parsed = select_exprs(
        add_columns(sections, heading_line="substring_index(piece, '\n', 1)"),
        "note_id",
        f"if(kind = 'briefing', {client_name}, {title}) AS heading",
        "kind",
        "section_no",
        body=strip("substring(piece, length(heading_line) + 1)"),
    )
    return top_n_per_group(parsed, SECTION_KEY, "section_no DESC")


def extract_claims(
    sections: DataFrame,
    percent_pattern: str = PERCENT_CLAIM_PATTERN,
    amount_pattern: str = AMOUNT_CLAIM_PATTERN,
) -> DataFrame:
    """Return one row per percentage or rand amount (in millions) in a section's body, numbered within each type.

    Group 1 of each pattern captures the number, from which commas are removed. Group 2 of ``amount_pattern``
    captures the unit.
    """
    with_matches = add_columns(
        sections,
        percentages=f"regexp_extract_all(body, {regex_literal(percent_pattern)}, 1)",
        amounts=f"regexp_extract_all(body, {regex_literal(amount_pattern)}, 1)",
        units=f"regexp_extract_all(body, {regex_literal(amount_pattern)}, 2)",
    )
    scale = case_when(
        {
            f"lower(units[i]) = {quote(unit)}": double_literal(factor)
            for unit, factor in MILLIONS_PER_UNIT.items()
        },
        "1D",
    )
    percent_claim = struct(
        claim_type="'percent'", claim_no="i + 1", stated_value="double(digits)"
    )
    amount_claim = struct(
        claim_type="'rand_zar_m'",
        claim_no="i + 1",
        stated_value=f"double(replace(digits, ',')) * {scale}",
    )
    claims = f"concat(transform(percentages, (digits, i) -> {percent_claim}), transform(amounts, (digits, i) -> {amount_claim}))"
    return select_exprs(
        select_exprs(with_matches, *SECTION_KEY, "kind", f"inline({claims})"),
        *CLAIM_KEY,
        "kind",
        "stated_value",
    )
