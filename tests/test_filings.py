"""Tests for the pipeline from company filings to the wallet model. The inline report pages are synthetic."""

from tests.builders import RATES, write_inputs, make_payment, make_figure_record, values
from tests.comparison import assert_matches_sql
from tests.test_restarts import stopped_before
from walletlens.plans import filings, reports
from walletlens.plans.benchmark import MULTIYEAR_MODEL_TABLE
from walletlens.plans.sql import load_statement
from walletlens.sources.store import Store


def make_statement_text(revenue, year=2026, ended="30 June\n2026"):
    return f"Consolidated statement for the year ENDED {ended}\nAmounts in R million\n{year}\nRevenue {revenue}"


def test_excerpt_figures_match_reference_sql(spark, tables):
    figures = reports.read_figures_from_excerpts(spark, tables).drop("page_ref")
    assert_matches_sql(
        figures,
        tables,
        load_statement("excerpt_figures"),
        report_pages=f"{tables}/filing_pages.parquet",
    )


def test_model_matches_reference_sql_on_stored_records(spark, tables, tmp_path):
    model = filings.filings_to_wallet(spark, tables, str(tmp_path))
    records_glob = f"{Store(spark, tmp_path).versions(filings.FIGURE_RECORDS_TABLE)[0].path}/*.parquet"
    reference_sql = load_statement("wallet_model_multiyear")
    assert_matches_sql(
        model.drop("change_kind", "doc_path"),
        tables,
        reference_sql,
        figure_records=records_glob,
    )
    assert set(values(model, "change_kind")) == {"inserted", "replaced", "untouched"}


def test_upserts_only_valid_readings_and_rerun_is_idempotent(spark, tmp_path):
    text_by_folder = {
        "new": make_statement_text(10),
        "new too": make_statement_text(11),
        "moved": make_statement_text("n/a"),
        "current": make_statement_text(30),
        "old": make_statement_text(40, year=2025),
        "undated": make_statement_text(50, ended="31 June 2026"),
        "blank": None,
        "stranger": make_statement_text(60),
    }
    companies = ["new", "moved", "current", "old", "undated", "blank"]
    source = write_inputs(
        tmp_path / "in",
        filing_pages=[
            (f"reports-2026/{folder}/afs.pdf", 1, text)
            for folder, text in text_by_folder.items()
        ],
        company_registry=[
            {"canonical": n, "entity_name": n, "folder_aliases": [n, f"{n} too"]}
            for n in companies
        ],
        figure_records=[
            make_figure_record(
                7,
                canonical="moved",
                revenue=1.0,
                currency="USD",
                source_file="draft.pdf",
            ),
            make_figure_record(
                8, canonical="current", revenue=2.0, source_file="afs.pdf"
            ),
            make_figure_record(9, canonical="old", revenue=3.0),
        ],
        transactional_ledger=[make_payment(entity_name="new", amount_zar=1.1e6)],
        trade_ledger=[],
        cross_border_ledger=[],
        fx_rates=RATES,
    )
    with stopped_before(MULTIYEAR_MODEL_TABLE):
        filings.filings_to_wallet(spark, source, str(tmp_path))
    model = filings.filings_to_wallet(spark, source, str(tmp_path))
    store = Store(spark, tmp_path)

    assert values(
        model,
        "entity_name",
        "total_wallet_pillar1_zar_m",
        "share_pct_pillar1",
        "change_kind",
    ) == [
        ("current", 2.0, 0.0, "untouched"),
        ("moved", None, None, "replaced"),
        ("new", 11.0, 10.0, "inserted"),
        ("old", 3.0, 0.0, "untouched"),
    ]
    assert values(
        store.read(filings.FIGURE_RECORDS_TABLE).filter("record_no > 9"),
        "canonical",
        "source_file",
        "page_ref",
    ) == [
        ("moved", "afs.pdf", "revenue: 1"),
        ("new", "afs.pdf", "revenue: 1"),
    ]
    assert dict(
        values(store.read(filings.REJECTED_READINGS_TABLE), "folder", "rejection")
    ) == {
        "blank": "no_statement",
        "new": "second_report",
        "old": "other_year",
        "undated": "no_year_end",
    }
    assert values(store.read(filings.UNMAPPED_FOLDERS_TABLE), "folder") == ["stranger"]
