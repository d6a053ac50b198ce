"""Tests for fiscal windows, spend aggregation and gold-layer measures."""

import random
from datetime import date, timedelta

import pytest

from tests.builders import (
    create_df,
    make_instrument,
    make_payment,
    make_figure_record,
    table,
    make_transfer,
    values,
)
from walletlens.domain import CROSS_BORDER, TRADE, TRANSACTIONAL, Period
from walletlens.operators import fiscal, gold, spend
from walletlens.sources.inputs import Inputs


def build_fiscal_windows(spark, *records, fallback=()):
    records_df = table(spark, "figure_records", records).selectExpr(
        "*", "canonical AS entity_name"
    )
    return fiscal.fiscal_windows(
        fiscal.build_fiscal_calendar(
            records_df, table(spark, "fiscal_fallback", fallback)
        )
    )


def create_payment_ledgers(spark, *rows):
    return {TRANSACTIONAL: table(spark, "transactional_ledger", rows)}


def test_windows_handle_leap_days_and_skip_invalid_year_ends(spark):
    valid_year_ends = ["29 February 2024", "28 FEBRUARY 2025", "2 july 2023"]
    invalid_year_ends = [
        None,
        "",
        "29 February 2025",
        "2025-06-30",
        "30 Jun 2025",
        " 30 June 2025",
        "30 June 2025\n",
        "0 May 2025",
    ]
    records = [
        make_figure_record(fiscal_year=year, fiscal_year_end=text)
        for year, text in enumerate(valid_year_ends + invalid_year_ends)
    ]
    assert values(
        build_fiscal_windows(spark, *records),
        "fiscal_year",
        "window_start",
        "window_end",
    ) == [
        (0, date(2023, 3, 1), date(2024, 2, 29)),
        (1, date(2024, 2, 29), date(2025, 2, 28)),
        (2, date(2022, 7, 3), date(2023, 7, 2)),
    ]


def test_fallback_applies_only_to_years_without_records(spark):
    records = [make_figure_record(1), make_figure_record(2, fiscal_year_end="FY2026")]
    fallback_rows = [
        (1, "Acme", 2026, "1 May 2026"),
        (2, "New", 2026, "2 May 2026"),
        (3, "New", 2026, "3 May 2026"),
    ]
    windows = build_fiscal_windows(
        spark, *records, fallback=[*fallback_rows, (4, None, 2026, "4 May 2026")]
    )
    assert values(windows, "entity_name", "window_end", "origin") == [
        ("New", date(2026, 5, 3), "fallback")
    ]


def test_clip_windows_counts_covered_days(spark):
    year_ends = {2023: "31 March 2023", 2024: "31 March 2024", 2026: "30 June 2026"}
    windows = build_fiscal_windows(
        spark,
        *(
            make_figure_record(fiscal_year=year, fiscal_year_end=end)
            for year, end in year_ends.items()
        ),
    )
    assert values(fiscal.clip_windows(windows), "window_days", "partial_window") == [
        (-91, True),
        (275, True),
        (365, False),
    ]


@pytest.mark.parametrize("slice_days", [1, 30, 411, 4000])
def test_fiscal_year_assignment_matches_brute_force_for_any_slice_size(
    spark, monkeypatch, slice_days
):
    monkeypatch.setattr(fiscal, "_slice_days", lambda _: slice_days)
    rng = random.Random(slice_days)

    def random_date():
        return date(1969, 1, 1) + timedelta(rng.randrange(1800))

    year_ends = [(f"C{n}", year, random_date()) for n in range(40) for year in (1, 2)]
    windows = build_fiscal_windows(
        spark,
        *(
            make_figure_record(
                canonical=c, fiscal_year=y, fiscal_year_end=f"{e:%d %B %Y}"
            )
            for c, y, e in year_ends
        ),
    )
    transactions = [(f"C{rng.randrange(45)}", random_date()) for _ in range(120)]
    df = create_df(
        spark,
        "entity_name string, date date",
        [*transactions, (None, random_date()), ("C1", None)],
    )

    bounds = values(windows.drop("origin"))
    expected = sorted(
        (n, d, year)
        for n, d in transactions
        for name, year, start, end in bounds
        if n == name and start <= d <= end
    )
    assert values(fiscal.assign_fiscal_year(df, windows)) == expected
    assert values(
        fiscal.find_clients_in_windows({TRADE: df}, windows), "entity_name"
    ) == sorted({n for n, _, _ in expected})


def test_row_in_two_windows_counts_twice_and_inactive_year_is_zero_filled(spark):
    year_ends = {2024: "30 June 2024", 2025: "29 June 2025", 2026: "30 June 2026"}
    windows = build_fiscal_windows(
        spark,
        *(
            make_figure_record(fiscal_year=year, fiscal_year_end=end)
            for year, end in year_ends.items()
        ),
    )
    ledgers = create_payment_ledgers(
        spark,
        make_payment(date=date(2024, 6, 30)),
        make_payment(date=date(2025, 6, 30), amount_zar=-3.0),
    )

    by_year = spend.pivot_fiscal_spend(spend.aggregate_fiscal_spend(ledgers, windows))
    assert values(by_year, "fiscal_year", "total_internal_spend_zar") == [
        (2024, 10.0),
        (2025, 10.0),
        (2026, 0.0),
    ]
    assert values(gold.build_gold(ledgers, windows), "fiscal_year", "collections") == [
        (2024, 10.0),
        (2025, 10.0),
    ]
    assert values(fiscal.audit_window_assignment(ledgers, windows)) == [
        ("transactional", "Acme", True, 2, 1, 1, 2, -3.0)
    ]


def test_gold_measures(spark):
    inbound = [
        make_transfer(),
        make_transfer(),
        make_transfer(counterparty_country=None),
        make_transfer(counterparty_country="", value_zar=None),
    ]
    silver = {
        CROSS_BORDER: table(
            spark,
            "cross_border_ledger",
            [
                *inbound,
                make_transfer(direction="outbound", counterparty_country="Peru"),
            ],
        ),
        TRADE: table(
            spark,
            "trade_ledger",
            [
                make_instrument(status="settled"),
                make_instrument(instrument_type="guarantees"),
            ],
        ),
    }
    by_year = gold.pivot_gold_by_client_year(
        gold.build_gold(silver, build_fiscal_windows(spark, make_figure_record()))
    )
    assert values(by_year) == [("Acme", 2026, None, None, 0.0, 0.0, 30.0, 10.0, 3, 2)]


def test_spend_period_bounds_are_inclusive(spark):
    days = [
        date(2025, 6, 30),
        date(2025, 7, 1),
        date(2026, 6, 30),
        date(2026, 7, 1),
        None,
    ]
    ledgers = create_payment_ledgers(
        spark,
        *(make_payment(date=day) for day in days),
        make_payment(sector=None),
        make_payment(amount_zar=None),
    )
    assert values(
        spend.pillar_spend_long(ledgers), "internal_spend_zar", "transaction_count"
    ) == [(20.0, 3)]
    assert values(
        spend.pillar_spend_long(ledgers, Period(days[0], days[0])), "transaction_count"
    ) == [1]


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="after its last day"):
        Period(date(2026, 1, 2), date(2026, 1, 1))


def test_product_mix_is_null_for_zero_total(spark):
    pivoted = spend.pivot_pillar_spend(
        spend.pillar_spend_long(
            create_payment_ledgers(
                spark, make_payment(), make_payment(amount_zar=-10.0)
            )
        )
    )
    assert values(
        pivoted, "missing_pillars", "total_internal_spend_zar", "pillar1_fraction"
    ) == [(2, 0.0, None)]


def test_rolling_spend_includes_payment_in_twelve_monthly_snapshots(spark):
    month_ends = values(
        spend.aggregate_rolling_spend(
            create_payment_ledgers(spark, make_payment(date=date(2025, 3, 1)))
        ),
        "as_of",
    )
    assert (len(month_ends), month_ends[0], month_ends[-1]) == (
        12,
        date(2025, 3, 31),
        date(2026, 2, 28),
    )


def test_predicate_pushdown_and_column_pruning(spark, tables, capsys):
    ledgers = {TRADE: Inputs(spark, tables)[TRADE.table]}
    spend.pillar_spend_long(ledgers).explain("formatted")
    assert (
        "GreaterThanOrEqual(date,2025-07-01), LessThanOrEqual(date,2026-06-30)"
        in capsys.readouterr().out
    )
    fiscal.find_clients_in_windows(
        ledgers, build_fiscal_windows(spark, make_figure_record())
    ).explain("formatted")
    assert "ReadSchema: struct<entity_name:string,date:date>" in capsys.readouterr().out
