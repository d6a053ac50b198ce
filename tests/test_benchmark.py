"""Tests for published financials, the top-down wallet model, ranking, anomaly detection and briefings."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import desc_nulls_last

from tests.builders import (
    RATES,
    write_inputs,
    create_df,
    make_figure_record,
    table,
    read_part_files,
    values,
)
from tests.comparison import connect_duckdb
from walletlens.operators import anomalies, briefings, financials, wallet
from walletlens.operators.ordering import with_row_number
from walletlens.operators.quantiles import exact_quantiles
from walletlens.plans import benchmark, notes
from walletlens.plans import financials as financial_jobs
from walletlens.plans.sql import load_statement
from walletlens.session import materialize
from walletlens.sources.store import Store


def build_wallet_model(spark, **clients):
    """Build the wallet model for clients given as ``name=(three pillar flows in millions, published figures)``."""
    schema = "entity_id string, entity_name string, sector string"
    schema += ", pillar1_zar double, pillar2_zar double, pillar3_zar double"
    spend = create_df(
        spark,
        schema,
        [
            (name, name, "s", *(m * 1e6 for m in flows))
            for name, (flows, _) in clients.items()
        ],
    )
    extracts = [
        {"folder": name, "figures": {"currency": "ZAR", **figures}}
        for name, (_, figures) in clients.items()
    ]
    figures = financials.current_figures(
        table(spark, "current_extracts", extracts),
        table(spark, "company_registry"),
        table(spark, "fx_rates", RATES),
    )
    panel_rows = [
        (name, 2025, figures.get("foreign_pct"))
        for name, (_, figures) in clients.items()
    ]
    panel = create_df(
        spark,
        "entity_name string, fiscal_year int, foreign_revenue_pct double",
        panel_rows,
    )
    return materialize(wallet.wallet_model(spend, figures, panel))


def test_wallet_rules_for_missing_and_zero_figures(spark):
    model = build_wallet_model(
        spark,
        revenue_only=((10, 5, 5), {"revenue": 100}),
        cost_only=((1, 1, 1), {"cost_of_sales": 60, "inventory": 0.5}),
        at_home=((100.04, 0, 2), {"revenue": 100, "foreign_pct": 0}),
        global_group=(
            (1, 0, 0),
            {"currency": "USD", "revenue": 4, "cost_of_sales": 1, "foreign_pct": 50},
        ),
        no_rate=((1, 0, 0), {"currency": "usd", "revenue": 4}),
    )
    rows = {row.entity_name: row for row in model.collect()}

    assert (
        rows["revenue_only"].blended_share_pct,
        rows["revenue_only"].total_gap_zar_m,
    ) == (20.0, 80.0)
    assert (
        rows["cost_only"].total_wallet_zar_m,
        rows["cost_only"].gap_flag_pillar2,
    ) == (None, "exceeds_proxy")
    assert (rows["at_home"].gap_zar_m_pillar1, rows["at_home"].gap_flag_pillar1) == (
        0.0,
        None,
    )
    assert (rows["at_home"].share_pct_pillar3, rows["at_home"].gap_zar_m_pillar3) == (
        None,
        -2.0,
    )
    assert (
        rows["global_group"].total_wallet_zar_m,
        rows["global_group"].top_down_reliability,
    ) == (140.0, "low")
    assert rows["no_rate"].top_down_reliability == "insufficient"

    ranked = values(wallet.rank_opportunities(model), "opportunity_rank", "entity_name")
    assert [name for _, name in ranked] == [
        "global_group",
        "revenue_only",
        "at_home",
        "cost_only",
        "no_rate",
    ]


def test_panel_keeps_entire_latest_record_and_backfills_unchanged_reports(
    spark, tmp_path
):
    registry = [
        {"canonical": key, "entity_name": key, "source_unchanged": key != "Moved"}
        for key in ("Acme", "Same", "Moved")
    ]
    source = write_inputs(
        tmp_path / "in",
        company_registry=registry,
        fx_rates=RATES,
        figure_records=[
            make_figure_record(2, fiscal_year=2025),
            make_figure_record(1, fiscal_year=2025, revenue=5),
        ],
        current_extracts=[
            {"folder": row["canonical"], "figures": {"currency": "USD", "revenue": 2}}
            for row in registry
        ],
    )
    panel = financial_jobs.financial_panel(spark, source, str(tmp_path / "out"))
    assert values(panel, "entity_name", "revenue_zar_m", "backfilled") == [
        ("Acme", None, False),
        ("Same", 40.0, True),
    ]
    store = Store(spark, str(tmp_path / "out"))
    dropped = set(store.read(financial_jobs.PANEL_TABLE).columns) - set(
        store.read(financial_jobs.MODELLING_PANEL_TABLE).columns
    )
    assert dropped == {
        "source_file",
        "page_ref",
        "notes",
        "fiscal_year_end",
        "record_no",
    }


def test_category_exports_leave_missing_columns_empty(spark, tmp_path):
    financial_jobs.export_categories(
        Store(spark, str(tmp_path)),
        create_df(spark, "folder string, notes string", [("a", "n")]),
    )
    header, line = read_part_files(tmp_path / "exports" / "fx_exposure").splitlines()
    assert header.endswith(
        "file_selection_flag,foreign_revenue_pct,geographic_revenue_split,fx_gains_losses,fx_exposure_notes,notes"
    )
    assert line == "a" + "," * 14 + "n"


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as they would on large data."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_ranks_and_quantiles_across_partitions(spark, many_partitions):
    rng = random.Random(5)
    amounts = [rng.choice([7.0, rng.uniform(-50, 50)]) for _ in range(500)]
    df = create_df(spark, "id int, amount double", enumerate([*amounts, None]))

    numbered = with_row_number(df, [desc_nulls_last("amount"), "id"], "place")
    ids_by_amount = sorted(range(500), key=lambda i: (-amounts[i], i))
    assert numbered.rdd.getNumPartitions() > 1
    assert values(numbered, "place", "id") == list(
        enumerate([*ids_by_amount, 500], start=1)
    )
    for fraction in (0, 0.5, 0.9, 1):
        assert exact_quantiles(df, ["amount"], fraction) == pytest.approx(
            [np.quantile(amounts, fraction)]
        )
    assert exact_quantiles(df.filter("amount IS NULL"), ["amount"], 0.5) == [None]


@pytest.mark.parametrize("fraction", [0.25, 0.5])
def test_exact_quantiles_match_numpy_for_extreme_distributions(spark, fraction):
    rng = np.random.default_rng(4)
    columns = {
        "vast": rng.choice([-1, 0, 1], 4001) * 10.0 ** rng.uniform(-300, 300, 4001),
        "adjoining": np.append(
            1 + rng.permutation(3998) * 2.0**-52, [1.00000001, 1.0001, 1.01]
        ),
        "tied": rng.choice([1.0, 2.0, 500.0, 501.0], 4001),
    }
    df = create_df(
        spark,
        "vast double, adjoining double, tied double",
        [*zip(*columns.values()), [np.nan] * 3],
    )
    assert exact_quantiles(df, list(columns), fraction) == [
        np.quantile(sample, fraction) for sample in columns.values()
    ]


def test_ranking_export_is_sorted_by_rank(
    spark, small_tables, tmp_path, many_partitions
):
    client_count = benchmark.opportunity_ranking(
        spark, small_tables, str(tmp_path)
    ).count()
    ranks = [line.split(",")[0] for line in read_part_files(tmp_path).splitlines()]
    assert ranks[0] == "opportunity_rank"
    assert [int(rank) for rank in ranks if rank.isdigit()] == list(
        range(1, client_count + 1)
    )


def test_anomaly_rules_and_explanations(spark):
    peers = {
        f"peer{n}": ((flow, 0, 0), {"revenue": 10})
        for n, flow in enumerate([1, 1, 1, 1, 0])
    }
    model = build_wallet_model(
        spark,
        **peers,
        giant=((1, 0, 0), {"currency": "USD", "revenue": 50}),
        blank=((1, 0, 0), {}),
    )
    findings = materialize(anomalies.detect_anomalies(model))

    assert values(
        findings.filter("pillar = 'blended'"),
        "entity_name",
        "rule",
        "baseline",
        "round(z_score, 2)",
    ) == [
        ("blank", "reliability_insufficient", None, None),
        ("giant", "scale_mismatch_low_reliability", 9.75, None),
        ("peer4", "statistical_outlier_low", 8.0, -1.79),
    ]
    assert findings.filter("detail IS NULL").isEmpty()

    explanations = {
        row.rule: row
        for row in briefings.explain_anomalies(findings, quoted_cases=4).collect()
    }
    assert (
        explanations["wallet_unavailable"].finding_count,
        explanations["wallet_unavailable"].client_count,
    ) == (15, 7)
    assert explanations["wallet_unavailable"].explanation.count("\n- ") == 4
    outliers = explanations["statistical_outlier_low"]
    assert (
        "peer4 (blended): The share of 0.0% is 1.79 deviations below"
        in outliers.explanation
    )
    assert briefings.RULE_INTERPRETATIONS.keys() == anomalies.RULES.keys()

    triaged = briefings.triage_anomalies(findings, wallet.rank_by_gap(model)).collect()
    assert len(triaged) == findings.count() and all(
        row.explanation.startswith(row.entity_name) for row in triaged
    )
    (outlier,) = (row for row in triaged if row.peer_count)
    assert (outlier.category, outlier.peer_count, outlier.peer_std_pct) == (
        "limitation",
        5,
        pytest.approx(20**0.5),
    )
    assert (
        "the share is 0.0%; the 5 clients of its tier average 8.0%, with a deviation of 4.5"
        in outlier.explanation
    )


def test_equal_shares_are_not_outliers(spark):
    model = build_wallet_model(
        spark, **{f"peer{n}": ((0.7, 0, 0), {"revenue": 100}) for n in range(7)}
    )
    assert anomalies.detect_anomalies(model).filter("pillar = 'blended'").isEmpty()


def test_approx_upper_quartile_is_within_tolerance(spark, tables):
    reference = connect_duckdb(tables).sql(load_statement("wallet_model"))
    model = reference.select("total_gap_zar_m, top_down_reliability").fetchall()
    gaps = sorted(gap for gap, _ in model if gap is not None)
    rows = benchmark.approx_scale_mismatch(spark, tables).collect()
    (threshold,) = {row.threshold_zar_m for row in rows}

    assert (
        gaps[math.floor(0.749 * (len(gaps) - 1))]
        <= threshold
        <= gaps[math.ceil(0.751 * (len(gaps) - 1))]
    )
    assert sorted((row.total_gap_zar_m, row.flagged) for row in rows) == sorted(
        (gap, gap >= threshold) for gap, tier in model if tier == "low"
    )


def test_exported_briefings_pass_audit(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr(notes, "NOTES_PER_FILE", 50)
    written = notes.write_briefing_notes(spark, tables, str(tmp_path))
    (export,) = Store(spark, str(tmp_path)).versions(notes.BRIEFING_NOTES_EXPORT)
    audit = notes.verify_briefing_notes(spark, tables, notes=export.path).collect()

    names = {
        name
        for (name,) in connect_duckdb(tables)
        .sql(load_statement("wallet_model"))["entity_name"]
        .fetchall()
    }
    headings = {name.strip() for name in names}
    assert {row.match_scope for row in audit} == {"client"} and written.count() == len(
        headings
    )
    # Headings are trimmed, so the audit reports a name with leading or trailing spaces as an unknown client.
    assert sorted(row.heading for row in audit if row.claim_type == "tier") == sorted(
        headings & names
    )
    ranks = [
        int(rank)
        for rank in re.findall(
            r"^## ([0-9]+)\.", read_part_files(export.path), re.MULTILINE
        )
    ]
    assert ranks == values(written, "opportunity_rank")
