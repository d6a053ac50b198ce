"""Extract the line items of consolidated statements from report pages.

Pages are parsed in the partition that reads them, so only line items are shuffled, never page text.
"""

from pyspark.sql import DataFrame

from walletlens.functions.frames import add_columns, select_exprs
from walletlens.functions.sql import case_when, struct
from walletlens.functions.text import extract_first_group, matches_any, regex_literal
from walletlens.operators.fiscal import WRITTEN_DATE_PATTERN, parse_written_date

# Statement layout patterns. They expect normalized text: lower case, single spaces and no thousands separators.
UNIT_PATTERN = r"amounts in (r|[a-z]{3})( million| thousand|['’]000)"
YEAR_HEADING_PATTERN = r"\A(?:notes? )?(20[0-9]{2}(?: 20[0-9]{2})*+)\z"
PERIOD_END_PATTERN = rf"ended ({WRITTEN_DATE_PATTERN})"
_NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
_CELL_PATTERN = rf"\A(?:-?{_NUMBER_PATTERN}|\({_NUMBER_PATTERN}\)|[-–]|n/a)\z"
_CAPTION_AND_NOTE_PATTERN = rf"\A([^0-9]+?)(?: {_NUMBER_PATTERN})?\z"

# Matches pages that only restate the accounts, rounded or in another currency.
RESTATEMENT_PATTERN = (
    r"year (?:review|summary|record)|translated for convenience|convenience translation"
)

# Page-level metadata added to each line item: the period end date and whether the page is a restatement.
PAGE_CONTEXT_COLUMNS = ("period_end", "is_restatement")


def extract_line_items(pages: DataFrame) -> DataFrame:
    """Return one row per statement line and year, with the value in millions and the ``PAGE_CONTEXT_COLUMNS``.

    Only pages that contain "consolidated" and state their unit are parsed. A line item is a line below a year heading
    with a digit-free caption, an optional note number, and one cell per year. A dash parses as 0 and "n/a" as null.
    """
    lines = add_columns(
        _explode_lines_with_years(_filter_statement_pages(pages)),
        parts="split(line, ' ')",
    )
    items = add_columns(
        lines,
        caption_parts="greatest(size(parts) - size(years), 0)",
        cells="slice(parts, caption_parts + 1, size(years))",
        caption=extract_first_group(
            "array_join(slice(parts, 1, caption_parts), ' ')", _CAPTION_AND_NOTE_PATTERN
        ),
    )
    is_item = (
        f"caption != '' AND forall(cells, cell -> {matches_any('cell', _CELL_PATTERN)})"
    )
    cells = items.selectExpr(
        "*", f"inline(if({is_item}, arrays_zip(years, cells), NULL)) AS (year, cell)"
    )

    magnitude = "double(translate(cell, '()-', '')) / if(in_millions, 1, 1000)"
    value_cases = {
        "cell = 'n/a'": "NULL",
        "cell IN ('-', '–')": "0D",
        "left(cell, 1) IN ('(', '-')": f"0D - {magnitude}",
    }
    return select_exprs(
        cells,
        "doc_path",
        "page_no",
        "line_no",
        "int(year) AS fiscal_year",
        "caption",
        "currency",
        f"{case_when(value_cases, otherwise=magnitude)} AS value_m",
        *PAGE_CONTEXT_COLUMNS,
    ).distinct()


def _filter_statement_pages(pages: DataFrame) -> DataFrame:
    """Return the consolidated statement pages with their normalized ``lines``, unit and page context."""
    without_separators = f"regexp_replace(lower(text), {regex_literal('(?<=[0-9])[,\xa0](?=[0-9])')}, '')"
    single_spaced = (
        f"regexp_replace({without_separators}, {regex_literal(r'[^\S\n]+')}, ' ')"
    )
    normalized_text = f"trim(regexp_replace({single_spaced}, ' ?\n ?', '\n'))"
    # The generator blocks predicate pushdown, so the text is normalized once rather than again for the filter.
    normalized_pages = add_columns(
        pages.filter("contains(lower(text), 'consolidated')"),
        tidy=f"explode(array({normalized_text}))",
    )
    currency_code = extract_first_group("tidy", UNIT_PATTERN)
    return select_exprs(
        normalized_pages.filter(matches_any("tidy", UNIT_PATTERN)),
        "doc_path",
        "page_no",
        lines="split(tidy, '\n')",
        currency=f"if({currency_code} = 'r', 'ZAR', upper({currency_code}))",
        in_millions=f"regexp_extract(tidy, {regex_literal(UNIT_PATTERN)}, 2) = ' million'",
        period_end=parse_written_date(
            extract_first_group("regexp_replace(tidy, '\n+', ' ')", PERIOD_END_PATTERN)
        ),
        is_restatement=matches_any("tidy", RESTATEMENT_PATTERN),
    )


def _explode_lines_with_years(pages: DataFrame) -> DataFrame:
    """Explode pages to one row per ``line``, with its ``line_no`` and the ``years`` of the closest heading above."""
    heading_struct = struct(
        heading_no="place + 1",
        years=f"split({extract_first_group('line', YEAR_HEADING_PATTERN)}, ' ')",
    )
    is_heading = (
        "mark.years[0] != '' AND size(array_distinct(mark.years)) = size(mark.years)"
    )
    with_headings = add_columns(
        pages,
        headings=f"filter(transform(lines, (line, place) -> {heading_struct}), mark -> {is_heading})",
    )

    tables = with_headings.selectExpr(
        "*", "posexplode(headings) AS (table_no, heading)"
    )
    last_line = "coalesce(get(headings, table_no + 1).heading_no - 1, size(lines))"
    table_lines = (
        f"slice(lines, heading.heading_no + 1, {last_line} - heading.heading_no)"
    )
    lines = tables.selectExpr("*", f"posexplode({table_lines}) AS (place, line)")
    return add_columns(
        lines, line_no="heading.heading_no + 1 + place", years="heading.years"
    )
