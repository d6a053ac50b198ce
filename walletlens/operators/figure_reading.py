"""Extract the wallet model's figures from reports and reconcile them with analyst-entered records.

Figures are only taken from line items of a consolidated statement, in the column for the report's own fiscal year.
Nothing is imputed: a figure without such a line item stays null.
"""

from functools import partial

from pyspark.sql import DataFrame

from walletlens.functions.frames import (
    aggregate,
    add_columns,
    top_n_per_group,
    prefilter,
    select_exprs,
    salted_join,
    union_all,
    explode_variants,
)
from walletlens.functions.numbers import percent
from walletlens.functions.sql import case_when, quote, struct
from walletlens.functions.text import concat_non_null, matches_any
from walletlens.operators.ordering import with_row_number
from walletlens.operators.report_pages import FULL_DUMP_THRESHOLD, filter_relevant_pages
from walletlens.operators.statements import extract_line_items
from walletlens.operators.verification import within_tolerance_expr
from walletlens.session import materialize, run_concurrently
from walletlens.sources.schemas import YEARLY_FIGURES

# Regex matching each figure's lower-cased line item caption.
CAPTION_PATTERNS = {
    "revenue": r"revenue|turnover",
    "cost_of_sales": r"cost of (sales|revenue)",
    "operating_expenses": r"operating (expenses|costs)",
    "trade_receivables": r"trade.*receivables",
    "trade_payables": r"trade.*payables",
    "inventory": r"inventory|inventories",
    "fx_gains_losses": r"(net )?foreign exchange.*",
    "foreign_revenue": r"(foreign|international) revenue",
}
EXTRACTED_FIGURES = (*YEARLY_FIGURES, "foreign_revenue_pct")

# Costs may be printed with either sign. A balance's current and non-current lines on the same page are summed.
COST_FIGURES = ("cost_of_sales", "operating_expenses")
BALANCE_FIGURES = ("trade_receivables", "trade_payables", "inventory")

# Reasons to reject an extraction, in priority order; the first match applies.
REJECTION_RULES = {
    "no_statement": "fiscal_year IS NULL",
    "other_year": "fiscal_year != target_year",
    "no_year_end": "fiscal_year_end IS NULL",
    "second_report": (
        "doc_path != min(IF(fiscal_year = target_year AND fiscal_year_end IS NOT NULL, doc_path, NULL))"
        " OVER (PARTITION BY entity_name, target_year)"
    ),
}


def extract_excerpt_figures(
    documents: DataFrame, pages: DataFrame, skip_restatements: bool = False
) -> DataFrame:
    """Like ``extract_figures``, but limited to each document's excerpt pages. Current reports have a null ``target_year``.

    Pages are filtered and parsed in the scan stage, so no text is shuffled. ``documents`` is scanned several times.
    """

    def select_excerpt_pages(condition: str, full_dump_threshold: int) -> DataFrame:
        matching_docs = documents.filter(condition)
        return filter_relevant_pages(
            prefilter(pages, matching_docs, "doc_path"), full_dump_threshold
        ).join(matching_docs, "doc_path", "semi")

    thresholds_by_condition = {
        "target_year IS NULL": 0,
        "target_year IS NOT NULL": FULL_DUMP_THRESHOLD,
    }
    page_figures, *excerpt_pages = run_concurrently(
        pages.sparkSession,
        lambda: materialize(
            _extract_page_figures(
                prefilter(pages, documents, "doc_path"), skip_restatements
            )
        ),
        *(
            partial(select_excerpt_pages, *args)
            for args in thresholds_by_condition.items()
        ),
    )
    return _select_first_stated_figures(
        documents,
        page_figures.join(union_all(excerpt_pages), ["doc_path", "page_no"], "semi"),
    )


def extract_figures(
    documents: DataFrame, pages: DataFrame, skip_restatements: bool = False
) -> DataFrame:
    """Add the fiscal year, currency, figures (in millions) and year end extracted from each document's statements.

    The latest reported year is used, with the currency and year end of the first page that shows it. Each figure comes
    from its first matching line, even if the value is undisclosed, and ``page_ref`` cites the page. With
    ``skip_restatements``, rounded reviews and translations are ignored.
    """
    return _select_first_stated_figures(
        documents, _extract_page_figures(pages, skip_restatements)
    )


def _extract_page_figures(pages: DataFrame, skip_restatements: bool) -> DataFrame:
    """Return one row per page and year, with a ``page`` and ``value`` struct for each figure found on the page."""
    line_items = extract_line_items(pages).filter(
        "NOT is_restatement" if skip_restatements else "true"
    )
    caption_cases = {
        matches_any("caption", rf"\A(?:{pattern})\z"): quote(name)
        for name, pattern in CAPTION_PATTERNS.items()
    }

    def figure_expr(name: str) -> str:
        filter_clause = f"FILTER (WHERE amount_name = {quote(name)})"
        value = f"min_by(value_m, line_no) {filter_clause}"
        if name in BALANCE_FIGURES:
            value = f"IF(bool_or(value_m IS NULL) {filter_clause}, NULL, sum(value_m) {filter_clause})"
        figure_struct = struct(
            page="page_no", value=f"abs({value})" if name in COST_FIGURES else value
        )
        return f"IF(count(*) {filter_clause} > 0, {figure_struct}, NULL)"

    group_keys = ["doc_path", "page_no", "fiscal_year", "currency", "period_end"]
    return aggregate(
        add_columns(line_items, amount_name=case_when(caption_cases)),
        group_keys,
        **{name: figure_expr(name) for name in CAPTION_PATTERNS},
    )


def _select_first_stated_figures(
    documents: DataFrame, page_figures: DataFrame
) -> DataFrame:
    extractions = aggregate(
        page_figures,
        ["doc_path", "fiscal_year", "currency"],
        first_page="min(page_no)",
        year_end="min_by(period_end, page_no)",
        **{f"stated_{name}": f"min({name})" for name in CAPTION_PATTERNS},
    )
    figure_exprs = {figure: f"stated_{figure}.value" for figure in YEARLY_FIGURES}
    fx_gains_losses_expr = figure_exprs.pop("fx_gains_losses")
    return select_exprs(
        documents.join(
            top_n_per_group(extractions, ["doc_path"], "fiscal_year DESC, first_page"),
            "doc_path",
            "left",
        ),
        *documents.columns,
        "fiscal_year",
        "currency",
        **figure_exprs,
        foreign_revenue_pct=percent(
            "stated_foreign_revenue.value", "stated_revenue.value"
        ),
        fx_gains_losses=fx_gains_losses_expr,
        fiscal_year_end="date_format(year_end, 'd MMMM yyyy')",
        page_ref=concat_non_null(
            "; ", *(f"'{name}: ' || stated_{name}.page" for name in CAPTION_PATTERNS)
        ),
    )


def validate_extractions(extractions: DataFrame) -> DataFrame:
    """Add a ``rejection`` reason to yearly extractions with entity names; null for at most one per company-year."""
    return add_columns(
        extractions,
        rejection=case_when(
            {condition: quote(reason) for reason, condition in REJECTION_RULES.items()}
        ),
    )


def append_accepted_extractions(accepted: DataFrame, records: DataFrame) -> DataFrame:
    """Append a record per accepted extraction, numbered after all existing records so it supersedes its company-year's."""
    max_record_no = (
        aggregate(records, last_no="coalesce(max(record_no), 0)").first().last_no
    )
    new_records = add_columns(
        with_row_number(accepted, ["doc_path"], "place"),
        record_no=f"{max_record_no}L + place",
        source_file="chosen_file",
        notes="'read from ' || doc_path",
    )
    return union_all([records, new_records.select(*records.columns)])


def reconcile(extractions: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per yearly extraction and figure, with the latest recorded value and a comparison ``status``."""
    latest_records = select_exprs(
        top_n_per_group(records, ["canonical", "fiscal_year"], "record_no DESC"),
        "canonical",
        "record_no",
        target_year="fiscal_year",
        recorded_currency="upper(currency)",
        **{f"recorded_{figure}": figure for figure in EXTRACTED_FIGURES},
    )
    yearly_extractions = extractions.filter("target_year IS NOT NULL")
    joined = salted_join(
        yearly_extractions,
        latest_records,
        ["canonical", "target_year"],
        spread_by="doc_path",
        how="left",
    )
    figure_variants = (
        {
            "figure": quote(name),
            "read_value": name,
            "recorded_value": f"recorded_{name}",
        }
        for name in EXTRACTED_FIGURES
    )
    status_cases = {
        "record_no IS NULL": "'no_record'",
        "read_value IS NULL AND recorded_value IS NULL": "'undisclosed'",
        "recorded_value IS NULL": "'read_only'",
        "read_value IS NULL": "'recorded_only'",
        "fiscal_year != target_year": "'other_year'",
        "NOT recorded_currency <=> currency": "'other_currency'",
        within_tolerance_expr("read_value", "recorded_value"): "'agrees'",
    }
    return select_exprs(
        explode_variants(joined, ["*"], figure_variants),
        "doc_path",
        "figure",
        "canonical",
        "target_year",
        "record_no",
        "read_value",
        "recorded_value",
        f"{case_when(status_cases, otherwise=quote('differs'))} AS status",
        "page_ref",
    )
