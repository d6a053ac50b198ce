"""Tests that compare job output with hand-calculated results for a small portfolio.

Acme reports in ZAR, has no financials for 2025, and has two entity IDs. Bolt reports in USD, so its reliability tier is
low, and reports zero foreign revenue, so its pillar 3 wallet is zero. Crane has no financials or fiscal calendar.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests.builders import (
    RATES,
    write_inputs,
    make_payment,
    make_figure_record,
    make_transfer,
)
from tests.comparison import assert_same_rows
from walletlens.cli import discover_jobs

BOLT = {"entity_id": "B", "entity_name": "Bolt", "sector": "mining"}
IN_2024 = date(2024, 1, 1)
IN_2025 = date(2025, 1, 1)
IN_2026 = date(2025, 8, 1)
REVENUE_TARGET_FILTER = "target = 'transactional_revenue'"

# Collections for the four labelled years are 10, 20, 10 and 40 million: mean 20, standard deviation √150.
STEP = 10 / 150**0.5

# Job name -> (row filter, selected columns, expected rows).
EXAMPLES = {
    "client_flow_summary": (
        "entity_name = 'Acme'",
        "entity_id, transaction_count, total_amount_zar, inbound_amount_zar, net_amount_zar, min_date, max_date",
        [
            ("E1", 3, 35e6, 30e6, 25e6, IN_2024, IN_2026),
            ("E2", 1, 1e6, 0.0, -1e6, IN_2026, IN_2026),
        ],
    ),
    "wallet_model_multiyear": (
        "true",
        "entity_name, fiscal_year, top_down_reliability, share_pct_pillar1, gap_zar_m_pillar1, share_pct_pillar3,"
        " gap_zar_m_pillar3, zero_wallet_flag_pillar3",
        [
            ("Acme", 2024, "moderate", 6.67, 140.0, None, None, False),
            ("Acme", 2026, "moderate", 10.4, 224.0, None, None, False),
            ("Bolt", 2025, "low", 5.0, 190.0, None, 0.0, True),
            ("Bolt", 2026, "low", 8.0, 460.0, None, -2.0, True),
        ],
    ),
    "wallet_share_trend": (
        "true",
        "entity_name, fiscal_year, pillar, previous_share_pct, change_points, trend",
        [("Bolt", 2026, 1, 5.0, 3.0, "gained")],
    ),
    "sector_opportunities": (
        "true",
        "sector, model_rows, actionable_rows, internal_zar_m, wallet_zar_m, gap_zar_m, share_pct, top_client",
        [
            (None, 4, 2, 26.0, 400.0, 374.0, 6.5, "Acme"),
            ("mining", 1, 0, 0.0, 0.0, 0.0, None, None),
            ("retail", 3, 2, 26.0, 400.0, 374.0, 6.5, "Acme"),
        ],
    ),
    "top_actionable_clients": (
        "true",
        "opportunity_rank, entity_id, total_gap_zar_m",
        [(2, "E2", 199.0), (3, "E1", 175.0)],
    ),
    "wallet_coverage": (
        "true",
        "model, row_count, pillar1_wallets, pillar3_wallets, pillar3_shares,"
        " moderate_rows, low_rows, insufficient_rows",
        [("current", 4, 3, 1, 0, 2, 1, 1), ("multiyear", 4, 4, 2, 0, 2, 2, 0)],
    ),
    "anomaly_summary": (
        "true",
        "rule, anomaly_count, client_count, rule_count",
        [
            ("all", 11, 3, 4),
            ("proxy_breakdown", 1, 1, 1),
            ("reliability_insufficient", 1, 1, 1),
            ("scale_mismatch_low_reliability", 1, 1, 1),
            ("wallet_unavailable", 8, 3, 1),
        ],
    ),
    "benchmark_reliability": (
        "true",
        "entity_name, has_benchmark, top_down_reliability, currency",
        [("Acme", True, "moderate", "ZAR"), ("Bolt", True, "low", "USD")],
    ),
    "share_training_set": (
        "target != 'transactional_revenue' OR entity_name = 'Bolt'",
        "target, entity_name, fiscal_year, x1, x2, label",
        [
            ("transactional_cost", "Acme", 2024, 10e6, 0.0, 0.0),
            ("transactional_cost", "Acme", 2026, 20e6, 5e6, 0.1),
            ("transactional_cost", "Bolt", 2025, 10e6, 0.0, 0.0),
            ("transactional_cost", "Bolt", 2026, 40e6, 0.0, 0.0),
            ("transactional_revenue", "Bolt", 2025, 10e6, 0.0, 0.1),
            ("transactional_revenue", "Bolt", 2026, 40e6, 0.0, 0.1),
        ],
    ),
    "standardized_training_set": (
        REVENUE_TARGET_FILTER,
        "entity_name, fiscal_year, z1",
        [
            ("Acme", 2024, -STEP),
            ("Acme", 2026, 0.0),
            ("Bolt", 2025, -STEP),
            ("Bolt", 2026, 2 * STEP),
        ],
    ),
    "latest_client_features": (
        "true",
        "entity_name, pillar, fiscal_year, collections, cross_border_inflows",
        [
            ("Acme", 1, 2026, 20e6, None),
            ("Bolt", 1, 2026, 40e6, None),
            ("Bolt", 3, 2026, None, 2e6),
        ],
    ),
    "estimate_cross_check": (
        "entity_name = 'Bolt' OR (entity_name = 'Crane' AND pillar = 1)",
        "entity_name, pillar, predicted_share_pct, predicted_gap_zar_m,"
        " top_down_share_pct, top_down_gap_zar_m, coverage",
        [
            ("Bolt", 1, 10.0, 360.0, 10.0, 360.0, "both"),
            ("Bolt", 2, None, None, None, None, "neither"),
            ("Bolt", 3, None, None, None, -2.0, "neither"),
            ("Crane", 1, None, None, None, None, "neither"),
        ],
    ),
    "client_summary": (
        "true",
        "entity_name, lead_gap_zar_m, blended_share_pct, total_gap_zar_m, gap_zar_m_pillar3, briefing_note",
        [
            ("Acme", 180.0, 0.5, 199.0, None, "newer"),
            ("Bolt", 360.0, 10.5, 358.0, None, None),
        ],
    ),
    "extraction_backlog": (
        "true",
        "target_year, folder, status",
        [
            (2024, "ACME", "up_to_date"),
            (2025, "acme", "unread"),
            (2026, "acme", "other_source"),
            (2026, "who", "unmapped"),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the jobs concurrently, since a single small job leaves most cores idle."""
    bolt_usd_fields = {
        "canonical": "Bolt",
        "currency": "USD",
        "cost_of_sales": 5,
        "foreign_revenue_pct": 0,
    }
    fy2024_fields = {"fiscal_year": 2024, "fiscal_year_end": "30 June 2024"}
    report_folders = ("2024/ACME", "2025/acme", "2026/acme", "2026/who")
    source = write_inputs(
        tmp_path_factory.mktemp("examples"),
        transactional_ledger=[
            make_payment(date=IN_2024, amount_zar=10e6),
            *[make_payment(amount_zar=20e6)] * 2,
            make_payment(
                amount_zar=5e6, leg_type="supplier_payments", direction="outbound"
            ),
            make_payment(
                entity_id="E2", amount_zar=1e6, leg_type="tax", direction="outbound"
            ),
            make_payment(**BOLT, date=IN_2025, amount_zar=10e6),
            make_payment(**BOLT, amount_zar=40e6),
            make_payment(entity_id="C", entity_name="Crane"),
        ],
        cross_border_ledger=[make_transfer(**BOLT, value_zar=2e6)],
        trade_ledger=[],
        figure_records=[
            make_figure_record(
                1, **fy2024_fields, revenue=100, cost_of_sales=50, source_file="a.pdf"
            ),
            make_figure_record(2, revenue=200, cost_of_sales=50),
            make_figure_record(
                3,
                **bolt_usd_fields,
                fiscal_year=2025,
                fiscal_year_end="30 June 2025",
                revenue=5,
            ),
            make_figure_record(4, **bolt_usd_fields, revenue=20),
        ],
        current_extracts=[
            {"folder": "Acme", "figures": {"currency": "ZAR", "revenue": 200}},
            {"folder": "Bolt", "figures": {"currency": "USD", "revenue": 20}},
        ],
        company_registry=[
            {"canonical": "Acme", "entity_name": "Acme", "folder_aliases": ["acme"]}
        ],
        fx_rates=RATES,
        report_pages=[(f"reports-{folder}/a.pdf", 1, "") for folder in report_folders],
        analyst_notes=[
            (1, "briefing", "## Acme\nolder"),
            (2, "briefing", "## 7. Acme — again\nnewer"),
        ],
    )

    def run_job(name):
        row_filter, columns, _ = EXAMPLES[name]
        return (
            discover_jobs()[name](spark, source)
            .filter(row_filter)
            .select(columns.split(", "))
            .collect()
        )

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_job, name) for name in EXAMPLES}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_hand_calculated_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][2])
