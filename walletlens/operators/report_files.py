"""Classify the report library's PDFs by file name and select one source document per company and year."""

from pyspark.sql import DataFrame

from walletlens.functions.frames import (
    aggregate,
    add_columns,
    top_n_per_group,
    select_exprs,
)
from walletlens.functions.sql import case_when
from walletlens.functions.text import concat_non_null, matches_any, regex_literal

# Current reports are stored under "reports" and all others under "reports-<year>", with one folder per company.
LIBRARY_PATH_PATTERN = r"\Areports(?:-([0-9]{4}))?/(?!_extracted/)[^/]+/[^/]*\.pdf\z"

# Patterns for classifying a document by its file name.
STATEMENT_NAME_PATTERN = r"(?i)\bafs\b|\bafr\b|annual financial statement"
REPORT_NAME_PATTERN = r"(?i)annual report|integrated report|\biar\b"
EXCLUDED_NAME_PATTERN = r"(?i)circular|1h[a-z]*[0-9]|interim|half.?year"
COPY_SUFFIX_PATTERN = r"\([0-9]+\)"
FILENAME_YEAR_PATTERN = r"20[12][0-9]"

_WORD_BOUNDARY_PATTERN = r"[-_]+|(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"


def classify_report_files(documents: DataFrame) -> DataFrame:
    """Filter to the library's PDFs and add metadata parsed from their paths. Expects one row per ``doc_path``."""
    # Exploding the match drops non-matching paths. A filter would be pushed down and evaluated once per page.
    library_files = add_columns(
        documents,
        root_year=f"explode(regexp_extract_all(doc_path, {regex_literal(LIBRARY_PATH_PATTERN)}))",
    )
    parsed_paths = select_exprs(
        library_files,
        "doc_path",
        "try_cast(root_year AS int) AS target_year",
        "split_part(doc_path, '/', 2) AS folder",
        "split_part(doc_path, '/', 3) AS file_name",
        *(column for column in documents.columns if column != "doc_path"),
    )
    return add_columns(
        parsed_paths,
        spaced_name=f"regexp_replace(file_name, {regex_literal(_WORD_BOUNDARY_PATTERN)}, ' ')",
        is_statement=matches_any("spaced_name", STATEMENT_NAME_PATTERN),
        is_report=matches_any("spaced_name", REPORT_NAME_PATTERN),
        is_excluded=f"{matches_any('spaced_name', EXCLUDED_NAME_PATTERN)} OR {matches_any('file_name', EXCLUDED_NAME_PATTERN)}",
        is_copy=matches_any("file_name", COPY_SUFFIX_PATTERN),
        year_detected=f"int(array_max(regexp_extract_all(file_name, {regex_literal(FILENAME_YEAR_PATTERN)}, 0)))",
    ).drop("spaced_name")


def build_report_catalog(pages: DataFrame) -> DataFrame:
    """Return every PDF in the library with its page count and classification."""
    return classify_report_files(
        aggregate(pages, ["doc_path"], page_count="count(DISTINCT page_no)")
    )


def select_reports(pages: DataFrame, registry: DataFrame) -> DataFrame:
    """Select the best source document for each company folder. ``pages`` only needs a ``doc_path`` column.

    Financial statements rank first, then annual reports, then other documents; interims and circulars are used only
    as a last resort. Ties are broken by latest year, then by preferring originals over copies.
    """
    files = classify_report_files(pages.selectExpr("doc_path").distinct())
    type_priority = case_when({"is_statement": "1", "is_report": "2"}, otherwise="3")
    order_by = f"is_excluded, {type_priority}, year_detected DESC NULLS LAST, is_copy, file_name"
    selected = add_columns(
        top_n_per_group(files, ["target_year", "folder"], order_by),
        canonical="lower(folder)",
    )
    flag_exprs = (
        "if(is_excluded, 'exclusion_relaxed', NULL)",
        "if(is_statement, NULL, 'no_afs_label')",
        "nullif(known_flag, '')",
    )
    return select_exprs(
        selected.join(
            select_exprs(registry, "canonical", "known_flag"), "canonical", "left"
        ),
        "doc_path",
        "target_year",
        "folder",
        "file_name AS chosen_file",
        "if(is_statement, 'afs_match', 'fallback_no_afs_label') AS method",
        "year_detected",
        flag=concat_non_null("; ", *flag_exprs),
    )


def canonicalize_folders(selection: DataFrame, registry: DataFrame) -> DataFrame:
    """Map the selection's yearly folders to their ``canonical`` company key by alias, or null if none matches."""
    aliases = select_exprs(registry, "canonical", alias="explode(folder_aliases)")
    alias_lookup = aggregate(aliases, ["alias"], canonical="min(canonical)")
    yearly_folders = add_columns(
        selection.filter("target_year IS NOT NULL"), alias="lower(folder)"
    )
    return yearly_folders.join(alias_lookup, "alias", "left").drop("alias")


def extraction_backlog(
    folders: DataFrame, records: DataFrame, *extra_columns: str
) -> DataFrame:
    """Report whether each canonicalized yearly folder's latest record was extracted from its selected file."""
    latest_records = select_exprs(
        top_n_per_group(records, ["canonical", "fiscal_year"], "record_no DESC"),
        "canonical",
        "record_no",
        target_year="fiscal_year",
        recorded_file="source_file",
    )
    status_cases = {
        "canonical IS NULL": "'unmapped'",
        "record_no IS NULL": "'unread'",
        "recorded_file = chosen_file": "'up_to_date'",
    }
    return select_exprs(
        folders.join(latest_records, ["canonical", "target_year"], "left"),
        "target_year",
        "folder",
        "chosen_file",
        "canonical",
        "recorded_file",
        *extra_columns,
        status=case_when(status_cases, otherwise="'other_source'"),
    )
