"""Aggregate the bank's gross flow with each client by product pillar and period."""

from pyspark.sql import DataFrame

from walletlens.domain import (
    CLIENT_KEY,
    COMPANY_YEAR_KEY,
    LEDGER_PERIOD,
    LEDGERS,
    PILLARS,
    TRAILING_YEAR,
    Ledgers,
    Period,
)
from walletlens.functions.frames import aggregate, add_columns, select_exprs, union_all
from walletlens.functions.numbers import money_sum, round_half_even
from walletlens.functions.sql import array, case_when, map_lookup
from walletlens.operators.cleaning import clean_ledger, filter_window, union_ledgers
from walletlens.operators.fiscal import assign_fiscal_year, clip_windows, coarsen_dates

SPEND_MEASURES = {
    "internal_spend_zar": money_sum("amount_zar"),
    "transaction_count": "count(*)",
}

_SPEND_ROLLUP_MEASURES = {
    "internal_spend_zar": money_sum("internal_spend_zar"),
    "transaction_count": "sum(transaction_count)",
}
_WINDOW_COLUMNS = ("window_start", "window_end", "window_days", "partial_window")
_PILLAR_AMOUNTS = {
    f"pillar{n}_zar": f"coalesce(max(if(pillar = {n}, internal_spend_zar, NULL)), 0D)"
    for n in PILLARS
}


def filter_client_rows(raw: DataFrame, period: Period | None = None) -> DataFrame:
    """Keep rows with a non-null client name and sector, optionally restricted to those booked in ``period``."""
    client_rows = raw.filter("entity_name IS NOT NULL AND sector IS NOT NULL")
    return filter_window(client_rows, period) if period else client_rows


def _clean_and_union_ledgers(ledgers: Ledgers, period: Period) -> DataFrame:
    return union_ledgers(
        {
            ledger: clean_ledger(filter_client_rows(raw, period))
            for ledger, raw in ledgers.items()
        }
    )


def get_active_clients(ledgers: Ledgers, period: Period = TRAILING_YEAR) -> DataFrame:
    """Return the distinct names of clients with spend in the period, without cleaning the ledgers."""
    return union_all(
        filter_client_rows(raw, period).selectExpr("entity_name")
        for raw in ledgers.values()
    ).distinct()


def pillar_spend_long(ledgers: Ledgers, period: Period = TRAILING_YEAR) -> DataFrame:
    """Aggregate gross flow (all directions and statuses) and row count per client and pillar active in the period."""
    totals = aggregate(
        _clean_and_union_ledgers(ledgers, period),
        [*CLIENT_KEY, "pillar"],
        **SPEND_MEASURES,
    )
    pillar_key = map_lookup(
        "pillar", {ledger.pillar: ledger.pillar_key for ledger in LEDGERS}
    )
    return select_exprs(
        totals, *CLIENT_KEY, "pillar", f"{pillar_key} AS pillar_key", *SPEND_MEASURES
    )


def pivot_pillar_spend(spend: DataFrame) -> DataFrame:
    """Pivot spend to one row per client, with each pillar's amount (0 if inactive) and fraction, and the total."""
    wide = aggregate(
        spend,
        CLIENT_KEY,
        **_PILLAR_AMOUNTS,
        missing_pillars=f"int({len(PILLARS)} - count(*))",
    )
    fraction_exprs = {
        f"pillar{n}_fraction": round_half_even(
            f"try_divide(pillar{n}_zar, total_internal_spend_zar)", 4
        )
        for n in PILLARS
    }
    return add_columns(
        wide, total_internal_spend_zar=" + ".join(_PILLAR_AMOUNTS), **fraction_exprs
    )


def aggregate_rolling_spend(
    ledgers: Ledgers, period: Period = LEDGER_PERIOD
) -> DataFrame:
    """Compute trailing twelve-month spend as of each month end whose full window lies within the period.

    Rows are pre-aggregated by month, so only monthly totals are exploded into the twelve snapshots that include them.
    """
    activity = add_columns(
        _clean_and_union_ledgers(ledgers, period), month="trunc(date, 'MM')"
    )
    monthly_totals = aggregate(
        activity, [*CLIENT_KEY, "pillar", "month"], **SPEND_MEASURES
    )
    snapshots = add_columns(
        monthly_totals,
        as_of=f"explode({array(f'last_day(add_months(month, {n}))' for n in range(12))})",
    )
    return aggregate(
        snapshots.filter(
            f"{period.contains('as_of')} AND {period.contains('add_months(as_of + 1, -12)')}"
        ),
        ["as_of", *CLIENT_KEY, "pillar"],
        **_SPEND_ROLLUP_MEASURES,
    )


def aggregate_fiscal_spend(
    ledgers: Ledgers, windows: DataFrame, period: Period = LEDGER_PERIOD
) -> DataFrame:
    """Aggregate gross flow and row count per pillar and fiscal window, clipped to the period; 0 if inactive."""
    clipped_windows = clip_windows(windows, period)
    activity = union_ledgers(
        {
            ledger: clean_ledger(filter_window(raw, period))
            for ledger, raw in ledgers.items()
        }
    )
    group_keys = [*COMPANY_YEAR_KEY, "pillar"]
    date_totals = aggregate(
        coarsen_dates(activity, clipped_windows),
        ["entity_name", "date", "pillar"],
        **SPEND_MEASURES,
    )
    totals = aggregate(
        assign_fiscal_year(date_totals, clipped_windows, sliced=False),
        group_keys,
        **_SPEND_ROLLUP_MEASURES,
    )
    window_pillars = add_columns(
        clipped_windows, pillar=f"explode({array(map(str, PILLARS))})"
    )
    filled = window_pillars.join(totals, group_keys, "left").fillna(
        0, list(SPEND_MEASURES)
    )
    return select_exprs(filled, *group_keys, *SPEND_MEASURES, *_WINDOW_COLUMNS)


def pivot_fiscal_spend(spend: DataFrame) -> DataFrame:
    """Pivot fiscal spend to one row per company-year, with its window, the three pillar amounts and their total."""
    wide = aggregate(spend, [*COMPANY_YEAR_KEY, *_WINDOW_COLUMNS], **_PILLAR_AMOUNTS)
    return add_columns(wide, total_internal_spend_zar=" + ".join(_PILLAR_AMOUNTS))


def client_flow_summary(transactions: DataFrame) -> DataFrame:
    """Summarize each client's payments over all dates: count, gross, inbound, outbound and net flow, and date range."""
    inbound, outbound = (
        money_sum(f"if(direction = '{direction}', amount_zar, NULL)")
        for direction in ("inbound", "outbound")
    )
    return aggregate(
        clean_ledger(filter_client_rows(transactions)),
        CLIENT_KEY,
        transaction_count="count(*)",
        total_amount_zar=money_sum("amount_zar"),
        inbound_amount_zar=inbound,
        outbound_amount_zar=outbound,
        net_amount_zar=f"{inbound} - {outbound}",
        min_date="min(date)",
        max_date="max(date)",
    )


def reconcile_with_financials(summary: DataFrame, financials: DataFrame) -> DataFrame:
    """Full outer join client summaries to current financials on exact name, and add a ``join_status``."""
    financial_columns = ("folder", "currency", "fiscal_year", "revenue_zar_millions")
    joined = summary.join(
        select_exprs(financials, "entity_name", *financial_columns),
        "entity_name",
        "full",
    )
    status = case_when(
        {
            "folder IS NULL": "'internal_only'",
            "transaction_count IS NULL": "'external_only'",
        },
        "'matched'",
    )
    return select_exprs(
        joined, *summary.columns, *financial_columns, join_status=status
    )
