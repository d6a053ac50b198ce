"""Tests for report selection, excerpt generation and figure extraction. All page texts are synthetic."""

from tests.builders import (
    write_inputs,
    create_df,
    make_figure_record,
    table,
    read_part_files,
    values,
)
from walletlens.operators import report_files, report_pages
from walletlens.operators.figure_reading import EXTRACTED_FIGURES, extract_figures
from walletlens.operators.statements import extract_line_items
from walletlens.plans import reports
from walletlens.sources.store import Store

MATCH = "Note 4: Inventories"


def create_report_pages_df(spark, *paths):
    return table(spark, "report_pages", [(path, 1, None) for path in paths])


def test_catalog_includes_only_pdfs_in_company_folders(spark):
    invalid_paths = [
        "inbox/a/x.pdf",
        "reports/x.pdf",
        "reports/a/b/x.pdf",
        "reports/_extracted/x.pdf",
        "reports//x.pdf",
    ]
    invalid_paths += ["reports/a/x.PDF", "reports-25/a/x.pdf"]
    pages_df = create_report_pages_df(
        spark, *invalid_paths, "reports-2024/a/x.pdf", "reports-2024/a/x.pdf"
    )
    assert values(
        report_files.build_report_catalog(pages_df),
        "target_year",
        "folder",
        "page_count",
    ) == [(2024, "a", 1)]


def test_file_names_are_classified(spark):
    names = [
        "AFR2025.pdf",
        "Results 1H25.pdf",
        "annual__report-2019-2024 (2).pdf",
        "staffsafety.pdf",
        "éafs.pdf",
    ]
    catalog_df = report_files.build_report_catalog(
        create_report_pages_df(spark, *(f"reports/a/{name}" for name in names))
    )
    assert values(
        catalog_df.drop("doc_path", "target_year", "folder", "page_count")
    ) == [
        (names[0], True, False, False, False, 2025),
        (names[1], False, False, True, False, None),
        (names[2], False, True, False, True, 2024),
        (names[3], False, False, False, False, None),
        (names[4], False, False, False, False, None),
    ]


def test_selects_top_ranked_report_per_folder(spark):
    files_by_folder = {
        "a": ["AFS 2023.pdf", "Annual Report 2025.pdf", "Interim AFS 2026.pdf"],
        "b": ["AFS.pdf", "AFS 2025 (1).pdf", "AFS 2025.pdf"],
        "C": ["Interim 2024.pdf", "Circular 2025.pdf"],
    }
    pages_df = create_report_pages_df(
        spark,
        *(
            f"reports/{folder}/{name}"
            for folder, names in files_by_folder.items()
            for name in names
        ),
    )
    registry_df = table(
        spark,
        "company_registry",
        [
            {"canonical": "c", "known_flag": "check"},
            {"canonical": "b", "known_flag": ""},
        ],
    )
    assert values(
        report_files.select_reports(pages_df, registry_df), "chosen_file", "flag"
    ) == [
        ("AFS 2023.pdf", None),
        ("AFS 2025.pdf", None),
        ("Circular 2025.pdf", "exclusion_relaxed; no_afs_label; check"),
    ]


def test_page_tagging_requires_marker_and_topic(spark):
    texts = [
        "R’000 COST OF SALES, inventories",
        "inventories",
        "Rm",
        "Rmé inventories",
        "Rm cost\xa0of sales",
        None,
    ]
    tagged_df = report_pages.tag_pages(
        table(
            spark,
            "report_pages",
            [("d", page_no, text) for page_no, text in enumerate(texts)] * 2,
        )
    )
    assert values(tagged_df) == [
        ("d", 0, "inventory_working_capital, revenue_cos_opex")
    ]


def test_keeps_adjacent_pages_as_context_but_not_across_page_gaps(spark):
    pages_df = table(
        spark,
        "report_pages",
        [
            ("d", page_no, MATCH if page_no in (1, 5) else None)
            for page_no in (1, 2, 3, 4, 5, 7)
        ],
    )
    assert values(
        report_pages.filter_relevant_pages(pages_df, full_dump_below=4),
        "page_no",
        "page_role",
    ) == [
        (1, "matched"),
        (2, "context"),
        (4, "context"),
        (5, "matched"),
    ]
    assert (
        values(
            report_pages.filter_relevant_pages(pages_df, full_dump_below=5),
            "page_role",
            "relevant_pages",
        )
        == [("full_dump", 4)] * 6
    )


def test_excerpts_are_stored_and_retrieved_by_file_name(spark, tmp_path):
    pages = [
        ("reports/acme sa/AFS.pdf", 10, f"\xa0{MATCH}\n"),
        ("reports/acme sa/AFS.pdf", 9, None),
    ]
    pages += [
        ("reports/idle/x.pdf", 1, "-"),
        ("reports-2024/ACME/deck.pdf", 1, "é"),
        ("reports-2024/other/x.pdf", 1, "-"),
    ]
    registry = [{"canonical": "acme", "folder_aliases": ["acme"]}]
    source = write_inputs(
        tmp_path / "in", report_pages=pages * 2, company_registry=registry
    )
    output = str(tmp_path / "out")

    current_df = reports.current_report_extraction(
        spark, source, output, text_files=True
    )
    reports.yearly_report_extraction(spark, source, output)

    expected_excerpt = (
        f"Source: AFS.pdf\nTotal relevant pages extracted: 2\n{'=' * 80}\n\n--- PAGE 9 (matched: context) ---\n\n\n"
        f"--- PAGE 10 (matched: inventory_working_capital) ---\n{MATCH}\n\n"
    )
    assert values(current_df, "folder", "excerpt_pages") == [
        ("acme sa", 2),
        ("idle", 0),
    ]
    assert values(
        reports.find_excerpt(spark, output, "acme_sa_excerpt.txt"), "excerpt"
    ) == [expected_excerpt]
    assert (
        read_part_files(next(tmp_path.rglob("excerpt_file=acme_sa_excerpt.txt")))
        == expected_excerpt + "\n"
    )
    assert values(
        reports.find_excerpt(spark, output, "acme_2024_excerpt.txt"), "excerpt"
    ) == [
        f"Source: deck.pdf\nTarget fiscal year: 2024\nTotal relevant pages extracted: 0\n{'=' * 80}\n\n"
        "--- PAGE 1 (full dump) ---\né\n\n"
    ]
    assert values(
        Store(spark, output).read(reports.UNMAPPED_FOLDERS_TABLE), "folder"
    ) == ["other"]


STATEMENT_HEADER = "Consolidated income statement\nfor the year ended\n30 June 2025\nAmounts in R million\n"


def run_figure_extraction(spark, skip_restatements=False, **documents):
    """Return the non-null fields extracted from each document, passed as a list of page texts."""
    pages = [
        (name, page_no, text)
        for name, texts in documents.items()
        for page_no, text in enumerate(texts, start=1)
    ]
    paths_df = create_df(spark, "doc_path string", zip(documents))
    figures_df = extract_figures(
        paths_df, table(spark, "filing_pages", pages * 2), skip_restatements
    )
    return {
        name: {k: v for k, v in zip(figures_df.columns[1:], row) if v is not None}
        for name, *row in figures_df.collect()
    }


def test_extracts_line_items_with_irregular_cells_and_headers(spark):
    page = (
        "CONSOLIDATED\r\n(All amounts in\xa0USD’000)\r\nEarly 1 2\r\nNotes\t2024  2025\r\n"
        "Cost  of sales 5.1 (1,500) -2\xa0000\r\n"
        "Other – n/a\r\nTop 10 sites 1 2\r\nShort 1\r\n2023 2023\r\n2022\r\nRevenue 7 500"
    )
    pages = [
        ("d", 1, page),
        ("d", 1, page),
        ("d", 2, page.replace("CONSOLIDATED", "Company")),
        ("d", 3, None),
    ]
    line_items_df = extract_line_items(table(spark, "filing_pages", pages))
    assert values(
        line_items_df, "line_no", "fiscal_year", "caption", "currency", "value_m"
    ) == [
        (5, 2024, "cost of sales", "USD", -1.5),
        (5, 2025, "cost of sales", "USD", -2.0),
        (6, 2024, "other", "USD", 0.0),
        (6, 2025, "other", "USD", None),
        (11, 2022, "revenue", "USD", 0.5),
    ]


def test_extracts_figures_only_from_line_items_for_the_reporting_year(spark):
    figures = run_figure_extraction(
        spark,
        skip_restatements=True,
        prose=[
            f"{STATEMENT_HEADER}Revenue grew strongly this year.\nEmployee benefits\nTotal  77"
        ],
        contents=[
            "Contents\nConsolidated statements  6\nRevenue  42",
            f"{STATEMENT_HEADER}2025\nRevenue  9,000",
        ],
        note_number=[f"{STATEMENT_HEADER}Note  2025\nRevenue  5  12,345"],
        older_first=[
            f"{STATEMENT_HEADER}2024  2025\nDeferred revenue  1  2\nRevenue  11,000  12,345"
        ],
        single_spaced=[f"{STATEMENT_HEADER}2025 2024\nRevenue 12,345 11,000"],
        undisclosed=[f"{STATEMENT_HEADER}2025 2024\nRevenue n/a 11,000"],
        restated=[
            f"Five-year review\n{STATEMENT_HEADER}2025\nRevenue 12,000",
            f"{STATEMENT_HEADER}2025\nRevenue 12,345",
        ],
        blank=[None],
    )
    assert [
        figures[name].get("revenue")
        for name in ("prose", "undisclosed", "blank", "contents")
    ] == [None] * 3 + [9000]
    assert {
        figures[name]["revenue"]
        for name in ("note_number", "older_first", "single_spaced", "restated")
    } == {12345}


def test_extracts_figures_in_millions_with_page_references(spark):
    header = STATEMENT_HEADER.replace("R million", "R'000") + "2025 2024\n"
    pages = [
        f"{header}Turnover 1,250,000 990,000\nCost of sales (800,500) (1)\nNet foreign exchange losses (1,200) 300",
        f"{header}Non-current\nInventories 500 1\nCurrent\nInventories 2,000 1\nTrade payables - 5",
        f"{header}Foreign revenue 500,000 1\nTurnover 1,250,000 990,000",
    ]
    assert run_figure_extraction(spark, report=pages)["report"] == {
        "fiscal_year": 2025,
        "currency": "ZAR",
        "fiscal_year_end": "30 June 2025",
        "revenue": 1250.0,
        "cost_of_sales": 800.5,
        "trade_payables": 0.0,
        "inventory": 2.5,
        "fx_gains_losses": -1.2,
        "foreign_revenue_pct": 40.0,
        "page_ref": "revenue: 1; cost_of_sales: 1; trade_payables: 2; inventory: 2; fx_gains_losses: 1; "
        "foreign_revenue: 3",
    }


def test_pages_without_statements_yield_null_figures(spark, small_tables):
    figures_df = reports.read_figures_from_excerpts(
        spark, small_tables, library="report_pages"
    )
    assert set(values(figures_df, f"coalesce({', '.join(EXTRACTED_FIGURES)})")) == {
        None
    }


def test_reconciles_extracted_figures_with_latest_record(spark, tmp_path):
    recorded_figures = {
        "agrees": {"revenue": 101.0, "currency": "zar"},
        "differs": {"revenue": 102.0},
        "other_currency": {"revenue": 100.0, "currency": None},
        "other_year": {"revenue": 100.0},
        "read_only": {},
        "recorded_only": {"revenue": 100.0},
        "undisclosed": {},
    }
    page_overrides = {
        "other_year": "2024\nRevenue 100",
        "recorded_only": "",
        "undisclosed": "",
    }
    names = sorted([*recorded_figures, "no_record"])
    records = [
        make_figure_record(
            n, canonical=name, fiscal_year=2025, **recorded_figures[name]
        )
        for n, name in enumerate(recorded_figures)
    ]
    source = write_inputs(
        tmp_path / "in",
        filing_pages=[
            (
                f"reports-2025/{n}/afs.pdf",
                1,
                STATEMENT_HEADER + page_overrides.get(n, "2025\nRevenue 100"),
            )
            for n in names
        ],
        company_registry=[
            {"canonical": name, "folder_aliases": [name]} for name in names
        ],
        figure_records=[
            make_figure_record(-1, canonical="agrees", fiscal_year=2025, revenue=5.0),
            *records,
        ],
    )
    reconciled_df = reports.reconcile_read_figures(spark, source, str(tmp_path / "out"))

    assert reconciled_df.count() == len(names) * len(EXTRACTED_FIGURES)
    assert values(
        reconciled_df.filter("figure = 'revenue'"), "canonical", "status"
    ) == list(zip(names, names))
    review_df = Store(spark, str(tmp_path / "out")).read(reports.FIGURE_REVIEW_TABLE)
    review_rows = values(
        review_df.filter("canonical IN ('agrees', 'differs')"), "status", "page_ref"
    )
    assert review_rows == [("differs", "revenue: 1")]
    assert "| revenue | differs | 1 |" in read_part_files(tmp_path / "out" / "reports")
