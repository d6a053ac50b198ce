"""Tests that stored gold is realigned after a fiscal calendar change and matches a full rebuild."""

from datetime import date

import pytest

from tests.builders import (
    write_inputs,
    create_df,
    make_payment,
    table,
    make_transfer,
    values,
)
from tests.test_restarts import stopped_before
from walletlens.operators import fiscal
from walletlens.plans import incremental, layers
from walletlens.sources.store import Store
from walletlens.streaming.deliveries import stream_ledger_deliveries

JUNE, MARCH = "30 June 2026", "31 March 2026"
SPRING_2025 = date(2025, 5, 1)
SPRING_2026 = date(2026, 5, 1)

# The fiscal year ending in June includes the payments of 10 and 100; the one ending in March includes 1 and 10.
PAYMENTS = [
    make_payment(date=SPRING_2025, amount_zar=1.0),
    make_payment(),
    make_payment(date=SPRING_2026, amount_zar=100.0),
]
LEDGERS = {
    "transactional_ledger": PAYMENTS,
    "trade_ledger": [],
    "cross_border_ledger": [],
}


def write_fiscal_calendar(directory, **year_ends):
    rows = [
        (i, name, 2026, year_end)
        for i, (name, year_end) in enumerate(year_ends.items())
    ]
    return write_inputs(directory, company_registry=[], fiscal_fallback=rows)


@pytest.fixture
def built(spark, tmp_path):
    """Return an output directory with gold tables built for a June fiscal year end."""
    source = [
        write_inputs(tmp_path / "ledgers", **LEDGERS),
        write_fiscal_calendar(tmp_path / "june", Acme=JUNE),
    ]
    layers.silver_to_gold(spark, source, str(tmp_path / "out"))
    return str(tmp_path / "out")


def test_gold_matches_full_rebuild_after_year_ends_are_added_moved_or_removed(
    spark, tmp_path
):
    names = ("Acme", "Emptied", "Gone", "New", "Same")
    ledgers = write_inputs(
        tmp_path / "ledgers",
        transactional_ledger=[
            row | {"entity_name": name} for name in names for row in PAYMENTS
        ],
        cross_border_ledger=[
            make_transfer(),
            make_transfer(date=SPRING_2026, counterparty_country="Peru"),
        ],
        trade_ledger=[],
    )
    old_calendar = write_fiscal_calendar(
        tmp_path / "before", Acme=JUNE, Emptied=JUNE, Gone=JUNE, Same=JUNE
    )
    new_calendar = write_fiscal_calendar(
        tmp_path / "after",
        Acme=MARCH,
        Emptied="1 May 2020",
        Gone="soon",
        New=JUNE,
        Same=JUNE.upper(),
    )
    layers.silver_to_gold(
        spark, [ledgers, old_calendar], output := str(tmp_path / "out")
    )

    changes_df = incremental.apply_calendar_change(spark, new_calendar, output)
    assert values(
        changes_df, "entity_name", "window_change", "collections", "n_countries"
    ) == [
        ("Acme", "moved", 11.0, 1),
        ("Emptied", "moved", None, None),
        ("Gone", "removed", None, None),
        ("New", "added", 110.0, None),
        ("Same", "none", 110.0, None),
    ]
    layers.silver_to_gold(
        spark, new_calendar, rebuild_output := str(tmp_path / "rebuilt"), silver=output
    )
    assert values(layers.load_gold(Store(spark, output))) == values(
        layers.load_gold(Store(spark, rebuild_output))
    )


def test_unchanged_or_removed_year_end_does_not_scan_silver(
    spark, built, tmp_path, monkeypatch
):
    original_load_silver = layers.load_silver

    def load_silver_failing_on_scan(store):
        return {
            ledger: df.filter("raise_error(entity_name) IS NULL")
            for ledger, df in original_load_silver(store).items()
        }

    monkeypatch.setattr(layers, "load_silver", load_silver_failing_on_scan)
    files_before = sorted((tmp_path / "out").rglob("*"))
    assert values(
        incremental.apply_calendar_change(spark, tmp_path / "june", built),
        "window_change",
    ) == ["none"]
    assert sorted((tmp_path / "out").rglob("*")) == files_before

    incremental.apply_calendar_change(
        spark, write_fiscal_calendar(tmp_path / "empty"), built
    )
    assert layers.load_gold(Store(spark, built)).isEmpty()


def test_reverting_interrupted_calendar_change_restores_gold(spark, built, tmp_path):
    with stopped_before(layers.GOLD_WINDOWS_TABLE):
        incremental.apply_calendar_change(
            spark, write_fiscal_calendar(tmp_path / "march", Acme=MARCH), built
        )
    assert values(layers.load_gold(Store(spark, built)), "collections") == [11.0]
    assert values(
        incremental.apply_calendar_change(spark, tmp_path / "june", built),
        "collections",
    ) == [110.0]


def test_delivery_with_new_calendar_also_realigns_existing_rows(
    spark, built, tmp_path, monkeypatch
):
    monkeypatch.setattr("walletlens.sources.store.COMPACT_AFTER", 1)
    late_delivery = LEDGERS | {
        "transactional_ledger": [make_payment(), make_payment(amount_zar=1000.0)]
    }
    source = [
        write_inputs(tmp_path / "late", **late_delivery),
        write_fiscal_calendar(tmp_path / "march", Acme=MARCH),
    ]
    assert values(
        incremental.apply_ledger_delivery(spark, source, built, 1), "collections"
    ) == [1011.0]
    assert layers.has_valid_gold_windows(Store(spark, built))


def test_streamed_client_is_backfilled_once_year_end_is_added(spark, tmp_path):
    source = [
        write_inputs(tmp_path / "in", **LEDGERS),
        write_fiscal_calendar(tmp_path / "typed"),
    ]
    output = str(tmp_path / "out")
    assert stream_ledger_deliveries(spark, source, output).isEmpty()

    write_fiscal_calendar(tmp_path / "typed", Acme=JUNE)
    write_inputs(
        tmp_path / "in", transactional_ledger=[make_payment(amount_zar=1000.0)]
    )
    assert values(stream_ledger_deliveries(spark, source, output), "collections") == [
        1110.0
    ]


def test_prefilter_keeps_only_months_in_changed_windows(spark):
    rows = [
        make_payment(entity_name=f"Client {n}", date=date(year, 8, 1))
        for n in range(500)
        for year in (2024, 2025)
    ]
    periods = [("Client 7", date(2025, 7, 1), date(2026, 6, 30))]
    changed_periods_df = create_df(
        spark, "entity_name string, first_day date, last_day date", periods
    )
    filtered_df = fiscal.prefilter_by_periods(
        table(spark, "transactional_ledger", rows), changed_periods_df
    )
    assert values(filtered_df, "entity_name", "year(date)") == [("Client 7", 2025)]
