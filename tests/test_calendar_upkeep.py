"""Tests for auditing manually entered year ends and detecting gaps and overlaps between fiscal windows."""

from datetime import date

from tests.builders import (
    write_inputs,
    create_df,
    make_payment,
    make_figure_record,
    table,
    values,
)
from walletlens.domain import TRANSACTIONAL
from walletlens.operators import fiscal
from walletlens.plans import layers

WINDOW_SCHEMA = "entity_name string, window_start date, window_end date"

# Synthetic data with deliberate errors.
MANUAL_CALENDAR_CSV = """entity_name,fiscal_year,fiscal_year_end,remark
Brio,2026,30 June 2026,"a guess,
to be confirmed"
Brio,2026,31 MARCH 2026,
Brio,2026,31 March 2026,
Acme,2026,31 May 2026,
Coda,2026,30 June 2026,
Coda,2026,31 June 2026,
,2026,30 June 2026,
"""


def test_reports_outcome_for_each_unnumbered_calendar_line(spark, tmp_path):
    source = write_inputs(
        tmp_path, figure_records=[make_figure_record(40)], company_registry=[]
    )
    assert layers.calendar_line_outcomes(spark, source).isEmpty()

    (tmp_path / "fiscal_fallback.csv").write_text(MANUAL_CALENDAR_CSV)
    outcomes = layers.calendar_line_outcomes(spark, source)
    assert values(
        outcomes, "line_no", "outcome", "deciding_no", "days_moved", "loses_window"
    ) == [
        (1, "corrected", 3, -91, False),
        (2, "repeated", 3, 0, False),
        (3, "used", 3, 0, False),
        (4, "overruled", 40, 30, False),
        (5, "corrected", 6, None, True),
        (6, "unusable", 6, None, False),
        (7, "incomplete", None, None, False),
    ]


def test_gaps_and_overlaps_split_on_window_count_change_with_inclusive_bounds(spark):
    def day(day_of_month):
        return date(2025, 8, day_of_month)

    spans = [
        ("Acme", 1, 4),
        ("Acme", 5, 9),
        ("Acme", 12, 20),
        ("Acme", 15, 25),
        ("Acme", 20, 20),
        ("Brio", 1, 9),
    ]
    periods = fiscal.find_gaps_and_overlaps(
        create_df(
            spark, WINDOW_SCHEMA, [(name, day(a), day(b)) for name, a, b in spans]
        )
    )
    rows_with_nulls = [
        make_payment(date=None),
        make_payment(entity_name=None, date=day(10)),
        make_payment(date=day(11), amount_zar=None),
    ]
    payments = table(
        spark,
        TRANSACTIONAL.table,
        [
            *rows_with_nulls,
            *(make_payment(date=day(number)) for number in (9, 10, 11, 12, 20, 26)),
        ],
    )

    assert values(
        fiscal.with_gap_and_overlap_activity(
            {TRANSACTIONAL: fiscal.prefilter_by_periods(payments, periods)}, periods
        )
    ) == [
        ("Acme", day(10), day(11), 0, 3, 20.0, "gap", -20.0),
        ("Acme", day(15), day(19), 2, 0, 0.0, "overlap", 0.0),
        ("Acme", day(20), day(20), 3, 1, 10.0, "overlap", 20.0),
    ]
