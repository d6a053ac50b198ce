"""Tests for the tables, exports and reports that jobs write in addition to their returned DataFrame."""

import logging
from datetime import date

import pytest

from tests.builders import (
    RATES,
    write_inputs,
    make_payment,
    make_figure_record,
    read_part_files,
    values,
)
from walletlens.plans import benchmark, layers, models, portfolio, quality, spend
from walletlens.sources.store import Store


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write inputs for two payments-only clients, one of which has published financials."""
    year_ends = {2024: "31 March 2024", 2025: "FY2025", 2026: "31 March 2026"}
    return write_inputs(
        tmp_path_factory.mktemp("source"),
        transactional_ledger=[
            make_payment(amount_zar=2e6),
            make_payment(amount_zar=2e6),
            make_payment(entity_id="E2", entity_name="Bolt"),
        ],
        trade_ledger=[],
        cross_border_ledger=[],
        company_registry=[],
        fx_rates=RATES,
        figure_records=[
            make_figure_record(
                year, fiscal_year=year, fiscal_year_end=end, revenue=8, cost_of_sales=4
            )
            for year, end in year_ends.items()
        ],
        current_extracts=[
            {"folder": "Acme", "figures": {"currency": "ZAR", "revenue": 8}},
            {"folder": "Crane"},
        ],
    )


@pytest.fixture
def store(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "walletlens")
    return Store(spark, str(tmp_path))


def test_wide_spend_is_exported_and_zero_filled_cells_are_logged(
    spark, source, store, caplog
):
    wide_df = spend.pillar_spend_wide(spark, source, store.folder)
    lines = read_part_files(store.folder).splitlines()
    assert (
        lines[0] == ",".join(wide_df.columns)
        and "E2,Bolt,retail,10.0,0.0,0.0,2,10.0,1.0,0.0,0.0" in lines
    )
    assert "zero_filled_cells=4" in caplog.text


def test_fiscal_spend_lists_partial_years(spark, source, store):
    spend.fiscal_pillar_spend(spark, source, store.folder)
    assert values(
        store.read(spend.FISCAL_SPEND_WIDE_TABLE), "fiscal_year", "pillar1_zar"
    ) == [(2024, 0.0), (2026, 2e6)]
    assert values(store.read(spend.PARTIAL_YEARS_TABLE)) == [("Acme", 2024, 275)]


def test_lists_invalid_year_ends_and_clients_without_calendar(spark, source, store):
    layers.fiscal_windows(spark, source, store.folder)
    assert values(store.read(layers.INVALID_YEAR_ENDS_TABLE)) == [
        ("Acme", 2025, "FY2025", "figures")
    ]
    assert values(layers.clients_without_calendar(spark, source)) == [
        ("Bolt", 1, date(2025, 8, 1), date(2025, 8, 1))
    ]


def test_reconciliation_report_lists_unmatched_entities_on_both_sides(
    spark, source, store
):
    spend.transactional_reconciliation(spark, source, store.folder)
    report = read_part_files(f"{store.folder}/reports")
    assert "| 3 | 2 | 1 | 33.3333 | ZAR | ZAR | 0 |" in report
    assert "| external_only | Crane |\n| internal_only | Bolt |" in report
    assert store.read(spend.CLIENT_FLOWS_TABLE).count() == 2


def test_consistency_report_includes_verdict(spark, source, store):
    quality.cross_ledger_consistency(spark, source, store.folder)
    report = read_part_files(store.folder)
    assert (
        "| 2 | 2 | inconsistent |" in report
        and "| E2 | missing | cross_border, trade | 1 |" in report
    )


def test_dashboard_includes_stored_anomalies(spark, source, store, caplog):
    benchmark.wallet_model(spark, source, store.folder)
    benchmark.scan_stored_model(spark, store.folder)
    summary_df = portfolio.portfolio_dashboard(spark, source, store.folder)

    assert "pillar1_wallets=1" in caplog.text and "wallet_unavailable=5" in caplog.text
    assert values(summary_df) == [(1, 25.0, 6.0, 1, 0, 2)]
    assert values(
        store.read("dashboard/largest_gaps"), "opportunity_rank", "entity_name"
    ) == [(1, "Acme")]
    assert values(store.read("dashboard/whitespace"), "cell_state") == [
        "not_estimated",
        "not_estimated",
        "open",
    ]
    assert values(store.read("dashboard/client_notes")) == [
        ("Acme", 2, True, 25.0, "moderate", None)
    ]


def test_prospect_scores_and_narratives_use_stored_tables(
    spark, source, store, tmp_path
):
    prospect_rows = [
        {"prospect_id": 1, "collections": 1e6, "supplier_payments": 0.0},
        {"prospect_id": 2, "entity_name": "Acme"},
    ]
    prospects_source = write_inputs(tmp_path / "what_if", prospects=prospect_rows)
    models.prepare_scoring(spark, source, store.folder)

    scored_df = models.score_prospects(spark, prospects_source, store.folder)
    assert values(scored_df, "target", "predicted_gap_zar_m") == [
        ("transactional_cost", None),
        ("transactional_revenue", 3.0),
    ]
    narratives_df = portfolio.prospect_narratives(spark, prospects_source, store.folder)
    narrative_rows = values(narratives_df, "prospect_id", "outcome", "narrative")
    assert [row[:2] for row in narrative_rows] == [(1, "described"), (2, "no_data")]
    assert narrative_rows[0][2].startswith(
        "For this client, the largest predicted gap is in transactional revenue"
    )


def test_predictions_outside_training_range_are_flagged(spark, source, store, tmp_path):
    # Training collections are 0 and 2m, so their scale is 1m. Supplier payments are always 0, so their scale is 1.
    feature_values = [(2e6, 0.0), (2e6 + 0.5, 0.0), (5e6, -2.0)]
    prospect_rows = [
        {"prospect_id": n, "collections": x1, "supplier_payments": x2}
        for n, (x1, x2) in enumerate(feature_values)
    ]
    ledger_rows = [
        make_payment(amount_zar=2e6),
        make_payment(date=date(2024, 1, 1), leg_type="tax"),
    ]
    updated_sources = [
        write_inputs(
            tmp_path / "in", prospects=prospect_rows, transactional_ledger=ledger_rows
        ),
        source,
    ]
    models.prepare_scoring(spark, updated_sources, store.folder)

    range_check_df = models.prediction_range_check(
        spark, updated_sources, store.folder
    ).filter("target = 'transactional_revenue'")
    assert values(
        range_check_df, "subject", "extrapolated", "outside_features", "largest_excess"
    ) == [
        ("0", False, None, 0.0),
        ("1", False, None, 0.0),
        ("2", True, "x1 high, x2 low", 3.0),
        ("Acme", False, None, 0.0),
    ]
    assert "| transactional_revenue | prospect | 3 | 1 |" in read_part_files(
        tmp_path / "reports"
    )


def test_benchmark_exports_preserve_special_characters_and_are_overwritten_on_rerun(
    spark, source, store, tmp_path
):
    special_chars_row = make_payment(entity_id="", entity_name=' "Zoë",\nLtd ')
    updated_sources = [
        write_inputs(
            tmp_path / "in",
            transactional_ledger=[make_payment(amount_zar=2e6), special_chars_row],
        ),
        source,
    ]
    benchmark.export_benchmark_tables(spark, source, store.folder)
    exported_df = benchmark.export_benchmark_tables(
        spark, updated_sources, store.folder
    )

    model_df = exported_df.filter("export_name = 'wallet_model'")
    assert values(
        model_df, "row_no", "entity_id", "entity_name", "total_gap_zar_m"
    ) == [
        (1, "E1", "Acme", 6.0),
        (2, "", special_chars_row["entity_name"], None),
    ]
    findings = values(
        exported_df.filter("export_name = 'wallet_anomalies'"),
        "row_no",
        "pillar || entity_id",
    )
    assert [finding for _, finding in findings] == [
        "1",
        "2E1",
        "2",
        "3E1",
        "3",
        "blended",
    ]
    assert "Bolt" not in read_part_files(store.versions("exports/wallet_model")[0].path)
