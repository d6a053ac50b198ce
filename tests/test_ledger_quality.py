"""Tests for ledger cleaning, profiling and client identity resolution."""

import math
import random
from collections import defaultdict
from datetime import date

from tests.builders import (
    write_inputs,
    create_df,
    make_instrument,
    make_payment,
    table,
    read_part_files,
    make_transfer,
    values,
)
from tests.comparison import connect_duckdb
from walletlens.domain import CROSS_BORDER, TRADE, TRANSACTIONAL
from walletlens.operators import cleaning, identity, profiling
from walletlens.operators.components import connected_components
from walletlens.plans import quality
from walletlens.plans.sql import load_statement
from walletlens.sources.store import Store


def create_payments_df(spark, *rows):
    return table(spark, "transactional_ledger", rows)


def run_ledger_checks(raw_df, ledger):
    return profiling.ledger_checks(
        raw_df, ledger, profiling.compute_row_counts(raw_df, ledger), raw_df
    )


def test_to_silver_and_clean_ledger_differ_only_on_currency_case(spark):
    raw_df = create_payments_df(
        spark,
        make_payment(),
        make_payment(),
        make_payment(currency="zar"),
        make_payment(memo=""),
        make_payment(amount_zar=11.0),
    )
    clean_df = cleaning.clean_ledger(raw_df)
    assert values(cleaning.to_silver(raw_df), "currency", "amount_zar") == [
        ("ZAR", 10.0)
    ] * 3 + [("ZAR", 11.0)]
    assert values(clean_df, "memo", "amount_zar") == [
        (None, 10.0),
        (None, 11.0),
        ("", 10.0),
    ]
    assert values(cleaning.clean_ledger(clean_df)) == values(clean_df)


def test_fingerprints_match_only_for_duplicate_rows(spark):
    distinct_rows = [
        make_payment(memo="x"),
        make_payment(reference="x"),
        make_payment(memo=""),
        make_payment(),
        make_payment(currency="zar"),
    ]
    raw_df = create_payments_df(
        spark,
        *distinct_rows,
        *distinct_rows,
        make_payment(amount_zar=0.0),
        make_payment(amount_zar=-0.0),
    )
    assert (
        cleaning.with_fingerprint(raw_df).select("fingerprint").distinct().count()
        == raw_df.distinct().count()
        == 6
    )


def test_cleaning_audit_handles_empty_ledger(spark):
    assert values(cleaning.cleaning_audit(create_payments_df(spark))) == [
        (0, 0, 0, None, "", "", 0)
    ]


def test_counts_duplicate_rows_and_reused_ids(spark):
    raw_df = create_payments_df(
        spark,
        make_payment(),
        make_payment(),
        make_payment(entity_id="E2"),
        make_payment(transaction_id="T2"),
    )
    assert values(profiling.count_duplicates(raw_df, TRANSACTIONAL)) == [(1, 1, 3, 2)]
    assert values(profiling.find_duplicate_ids(raw_df, TRANSACTIONAL)) == [
        ("transactional", "T1", 3, 2, 2, 2, "reused")
    ]


def test_currency_verdicts(spark):
    def get_verdict(*currency_codes):
        raw_df = create_payments_df(
            spark, *(make_payment(currency=code) for code in currency_codes)
        )
        return run_ledger_checks(raw_df, TRANSACTIONAL).first().currency_verdict

    verdicts = (
        get_verdict(),
        get_verdict("zar"),
        get_verdict("ZAR", "zar"),
        get_verdict("ZAR", None),
    )
    assert verdicts == ("consistent", "consistent", "casing_defect", "foreign_present")


def test_maturity_and_tenor_checks_at_boundary_values(spark):
    tenors = (0, 1, 2, 3650, 2**31 - 1, None)
    raw_df = table(
        spark,
        "trade_ledger",
        [make_instrument(date=date(2026, 6, 29), tenor_days=days) for days in tenors],
    )
    checks_df = run_ledger_checks(raw_df, TRADE)
    assert values(
        checks_df, "nonpositive_tenors", "extreme_tenors", "maturing_after_span"
    ) == [(1, 1, 3)]


def test_every_input_row_is_quarantined_or_accepted(spark, tmp_path):
    source = write_inputs(
        tmp_path / "in",
        transactional_ledger=[
            make_payment(currency="zar"),
            make_payment(currency="ZAR ", amount_zar=0.0, sector=None),
        ]
        * 2,
        trade_ledger=[
            make_instrument(date=date(2026, 6, 30)),
            make_instrument(date=date(2026, 7, 1), tenor_days=None),
        ],
        cross_border_ledger=[
            make_transfer(counterparty_country=None),
            make_transfer(direction="export", memo="kept"),
        ],
    )
    quarantined_df = quality.ledger_quarantine(spark, source, str(tmp_path / "out"))
    store = Store(spark, str(tmp_path / "out"))

    assert values(quarantined_df, "reasons") == ["amount,currency,sector"] * 2 + [
        "date,tenor_days",
        "direction",
    ]
    assert [
        store.read(f"accepted/{name}").count()
        for name in ("transactional", "trade", "cross_border")
    ] == [2, 1, 1]
    assert values(store.read("quarantine/cross_border"), "memo") == ["kept"]


def test_profile_report_includes_column_stats_name_mismatches_and_value_counts(
    spark, tmp_path
):
    source = write_inputs(
        tmp_path / "in",
        transactional_ledger=[
            make_payment(entity_name="ACME  ltd"),
            make_payment(currency="zar", memo="x"),
        ],
        current_extracts=[{"folder": "Acme Ltd"}],
        company_registry=[],
    )
    quality.profile_transactional_ledger(spark, source, str(tmp_path / "out"))
    report = read_part_files(tmp_path / "out" / "reports")
    for line in (
        "| currency_verdict | casing_defect |",
        "| memo | string | 1 | 50.0 |",
        "| currency | zar | 1 | unchecked |",
        "| extra | ACME  ltd | Acme Ltd |",
        "| missing | Acme Ltd | (null) |",
    ):
        assert line in report


def test_ledgers_are_consistent_when_name_sets_match(spark):
    shared_rows = [{"entity_name": "Acme"}, {"entity_name": None}, {"entity_id": "E2"}]
    ledgers = {
        TRANSACTIONAL: create_payments_df(
            spark,
            *(make_payment(**row) for row in shared_rows),
            make_payment(entity_id="E3"),
        ),
        TRADE: table(
            spark,
            "trade_ledger",
            [
                make_instrument(**row)
                for row in [*shared_rows, {"entity_id": "E2", "sector": "x"}]
            ],
        ),
        CROSS_BORDER: table(
            spark, "cross_border_ledger", [make_transfer(**row) for row in shared_rows]
        ),
    }
    assert values(identity.check_cross_ledger_consistency(ledgers)) == [
        ("E1", "match", None, 2),
        ("E2", "differs", None, 2),
        ("E3", "missing", "cross_border, trade", 1),
    ]


def test_identity_clusters_link_name_and_id_changes(spark):
    id_name_pairs = [
        ("E3", "Old"),
        ("E3", "New"),
        ("E1", "NEW "),
        ("E1", "Newer"),
        ("E2", "newer"),
        ("E4", "Solo"),
        ("E5", None),
    ]
    raw_df = create_payments_df(
        spark,
        *(
            make_payment(entity_id=entity_id, entity_name=name)
            for entity_id, name in id_name_pairs
        ),
    )
    clusters_df = identity.cluster_identities({TRANSACTIONAL: raw_df}).drop(
        "entity_id", "entity_name"
    )
    assert values(clusters_df) == [("E1", 3, 5, False)] * 5 + [("E4", 1, 1, True)]


def test_connected_components_match_brute_force_on_long_chains_and_hubs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(150), 150)
    edges = [*zip(chain, chain[1:]), *((399, leaf) for leaf in range(300, 399))]
    edges += [tuple(rng.sample(range(200, 280), 2)) for _ in range(50)]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    edges_df = create_df(
        spark, "node int, smaller int", [(max(edge), min(edge)) for edge in edges]
    )
    assert values(connected_components(edges_df)) == sorted(
        (n, min(component)) for n, component in components.items() if n > min(component)
    )


def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    exact_rows = sorted(
        connect_duckdb(tables).sql(load_statement("exact_cardinalities")).fetchall()
    )
    approx_rows = values(quality.approx_ledger_cardinalities(spark, tables))
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(approx_row[3:], exact_row[3:])
        )


def test_approx_stats_handle_empty_ledgers_and_edge_case_rows(spark):
    edge_cases = [
        make_payment(date=None, beneficiary_name=""),
        make_payment(sector=None, amount_zar=-1.0),
        make_payment(amount_zar=None),
    ]
    ledgers = {
        TRANSACTIONAL: create_payments_df(spark, *edge_cases),
        TRADE: table(spark, "trade_ledger"),
    }
    assert values(profiling.approximate_cardinalities(ledgers)) == [
        ("trade", "all", 0, 0, 0, 0),
        ("transactional", "2025-08", 2, 1, 1, 0),
        ("transactional", "all", 3, 1, 1, 1),
        ("transactional", "undated", 1, 1, 1, 1),
    ]
    quantiles_df = profiling.approximate_amount_quantiles(ledgers)
    assert values(quantiles_df, "sector", "amount_count", "p99_zar") == [
        (None, 1, -1.0),
        ("retail", 1, 10.0),
    ]


def test_approx_quantiles_are_within_tolerance(spark, tables):
    amounts = defaultdict(list)
    rows = (
        connect_duckdb(tables)
        .sql(load_statement("raw_rows"))
        .filter("amount_zar IS NOT NULL")
    )
    for ledger, sector, amount in (
        rows.select("ledger, sector, amount_zar").order("amount_zar").fetchall()
    ):
        amounts[ledger, sector].append(amount)

    estimates = quality.approx_amount_quantiles(spark, tables).collect()
    assert len(estimates) == len(amounts)
    for row in estimates:
        sorted_amounts = amounts[row.ledger, row.sector]
        last_index = len(sorted_amounts) - 1
        assert (row.amount_count, row.min_zar, row.max_zar) == (
            len(sorted_amounts),
            sorted_amounts[0],
            sorted_amounts[last_index],
        )
        for q, estimate in (
            (0.5, row.p50_zar),
            (0.75, row.p75_zar),
            (0.99, row.p99_zar),
        ):
            assert (
                sorted_amounts[math.floor((q - 0.001) * last_index)]
                <= estimate
                <= sorted_amounts[math.ceil((q + 0.001) * last_index)]
            )
