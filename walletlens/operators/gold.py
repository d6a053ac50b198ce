"""Gold layer: each client's activity with the bank, aggregated by the client's own fiscal year.

Operators pass gold as a single DataFrame with one row per ``pillar``, ``entity_name`` and ``fiscal_year``, in which
the measures of the other pillars are null. ``select_ledger_gold`` extracts the table for a single ledger.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from walletlens.domain import (
    COMPANY_YEAR_KEY,
    CROSS_BORDER,
    TRADE,
    TRANSACTIONAL,
    Ledger,
    Ledgers,
)
from walletlens.functions.frames import aggregate, add_columns, select_exprs, union_all
from walletlens.functions.numbers import money_sum
from walletlens.operators import fiscal
from walletlens.operators.fiscal import coarsen_dates, prefilter_by_periods

# Rows are pre-aggregated by month or day before the join to the fiscal windows, so no slicing is needed.
assign_fiscal_year = partial(fiscal.assign_fiscal_year, sliced=False)

GOLD_KEY = ("pillar", *COMPANY_YEAR_KEY)
CONTRIBUTION_KEY = (*GOLD_KEY, "country", "first_delivery")

_IS_OPEN = "status IN ('active', 'issued')"

# (inflow, outflow) predicates for each ledger, from the client's perspective.
_FLOW_CONDITIONS = {
    TRANSACTIONAL: ("leg_type = 'collections'", "leg_type = 'supplier_payments'"),
    TRADE: (
        f"{_IS_OPEN} AND direction = 'export' AND instrument_type IN ('letters_of_credit', 'export_collections')",
        f"{_IS_OPEN} AND direction = 'import' AND instrument_type = 'letters_of_credit'",
    ),
    CROSS_BORDER: ("direction = 'inbound'", "direction = 'outbound'"),
}

# Maps the measure columns of each gold table to the generic aggregates they are taken from.
MEASURES = {
    TRANSACTIONAL: {"collections": "money_in", "supplier_payments": "money_out"},
    TRADE: {"bank_trade_payables": "money_out", "bank_trade_receivables": "money_in"},
    CROSS_BORDER: {
        "cross_border_inflows": "money_in",
        "cross_border_outflows": "money_out",
        "txn_count": "payments_in",
        "n_countries": "countries",
    },
}

# Aggregate expressions that apply to both row-level and pre-aggregated movements.
MOVEMENT_AGGREGATES = {
    "money_in": money_sum("money_in"),
    "money_out": money_sum("money_out"),
    "payments_in": "sum(payments_in)",
}


def to_row_movements(silver: Ledgers, *extra_cols: str) -> DataFrame:
    """Project the silver rows of all ledgers onto a common movement schema, retaining ``extra_cols``."""

    def project_movements(ledger: Ledger, df: DataFrame) -> DataFrame:
        is_inflow, is_outflow = _FLOW_CONDITIONS[ledger]
        return select_exprs(
            df,
            "entity_name",
            "date",
            *extra_cols,
            pillar=f"{ledger.pillar}",
            money_in=f"if({is_inflow}, {ledger.amount_column}, NULL)",
            money_out=f"if({is_outflow}, {ledger.amount_column}, NULL)",
            payments_in="if(money_in IS NULL, 0, 1)",
            country=(
                f"if({is_inflow}, counterparty_country, NULL)"
                if ledger is CROSS_BORDER
                else "string(NULL)"
            ),
        )

    return union_all(project_movements(ledger, df) for ledger, df in silver.items())


def assign_fiscal_years(
    moved: DataFrame, windows: DataFrame, *extra_cols: str
) -> DataFrame:
    """Pre-aggregate movements by month or day to keep the rows per client low, then assign fiscal years."""
    period_totals = aggregate(
        coarsen_dates(moved, windows),
        ["entity_name", "date", "pillar", "country", *extra_cols],
        **MOVEMENT_AGGREGATES,
    )
    return assign_fiscal_year(period_totals, windows)


def compute_movements(
    silver: Ledgers, windows: DataFrame, *extra_cols: str
) -> DataFrame:
    """Aggregate silver rows into movements by month or day and ``extra_cols``, with fiscal years assigned."""
    return assign_fiscal_years(
        to_row_movements(silver, *extra_cols), windows, *extra_cols
    )


def compute_contributions(silver: Ledgers, windows: DataFrame) -> DataFrame:
    """Sum movements by gold key, country and delivery. Unlike gold rows, the result can be re-aggregated exactly."""
    return aggregate(
        compute_movements(silver, windows, "first_delivery"),
        CONTRIBUTION_KEY,
        **MOVEMENT_AGGREGATES,
    )


def realign_contributions(
    existing: DataFrame, silver: Ledgers, changes: DataFrame
) -> DataFrame:
    """Update the ``existing`` contributions for the fiscal calendar ``changes`` returned by ``diff_windows``.

    A row counts toward every window that contains it, independently of other windows. Only the changed company-years
    are therefore recomputed, and almost all silver rows outside their new windows are filtered out at the scan.
    """
    windows = changes.filter("window_end IS NOT NULL")
    affected = {
        ledger: prefilter_by_periods(df, windows, "window_start", "window_end")
        for ledger, df in silver.items()
    }
    return union_all(
        [
            compute_contributions(affected, windows),
            existing.join(changes, list(COMPANY_YEAR_KEY), "left_anti"),
        ]
    )


def aggregate_movements(moved: DataFrame, **extra_aggs: str) -> DataFrame:
    """Aggregate movements into gold rows, computing ``extra_aggs`` alongside the measures."""
    totals = aggregate(
        moved,
        GOLD_KEY,
        **MOVEMENT_AGGREGATES,
        countries="count(DISTINCT country)",
        **extra_aggs,
    )
    measures = {
        name: f"if(pillar = {ledger.pillar}, {source_col}, NULL)"
        for ledger, columns in MEASURES.items()
        for name, source_col in columns.items()
    }
    return select_exprs(totals, *GOLD_KEY, *extra_aggs, **measures)


def build_gold(silver: Ledgers, windows: DataFrame) -> DataFrame:
    """Build gold from silver ledgers. Any row in a window produces a gold row, even if it affects no measure."""
    return aggregate_movements(compute_movements(silver, windows))


def build_incremental_gold(moved: DataFrame, ledger: Ledger) -> DataFrame:
    """Build one ledger's gold rows from its movements, including ``seen_countries`` so ``add_up`` can merge them."""
    totals = aggregate(
        moved,
        COMPANY_YEAR_KEY,
        **MOVEMENT_AGGREGATES,
        seen_countries="collect_set(country)",
    )
    with_country_count = add_columns(totals, countries="bigint(size(seen_countries))")
    return select_exprs(
        with_country_count,
        *COMPANY_YEAR_KEY,
        **MEASURES[ledger],
        seen_countries="seen_countries",
    )


def add_up(partial_dfs: Iterable[DataFrame], ledger: Ledger) -> DataFrame:
    """Merge partial gold aggregates into running totals, deduplicating countries across the inputs."""
    distinct_countries = "array_distinct(flatten(collect_list(seen_countries)))"
    count_aggs = {
        "payments_in": "sum(txn_count)",
        "countries": f"bigint(size({distinct_countries}))",
    }
    measures = {
        name: count_aggs.get(source_col, money_sum(name))
        for name, source_col in MEASURES[ledger].items()
    }
    return aggregate(
        union_all(partial_dfs),
        COMPANY_YEAR_KEY,
        **measures,
        seen_countries=distinct_countries,
    )


def select_ledger_gold(gold: DataFrame, ledger: Ledger, *extra_cols: str) -> DataFrame:
    """Select the gold table for one ledger, plus ``extra_cols``."""
    return select_exprs(
        gold.filter(f"pillar = {ledger.pillar}"),
        *COMPANY_YEAR_KEY,
        *MEASURES[ledger],
        *extra_cols,
    )


def union_gold(tables: Ledgers) -> DataFrame:
    """Union the per-ledger gold tables into one DataFrame. Inverse of ``select_ledger_gold``."""
    return union_all(
        add_columns(df, pillar=f"{ledger.pillar}") for ledger, df in tables.items()
    )


def pivot_gold_by_client_year(gold: DataFrame, **extra_aggs: str) -> DataFrame:
    """Pivot gold to one row per client-year with the measures of all ledgers, null where a ledger has no row."""
    measures = {name: f"max({name})" for names in MEASURES.values() for name in names}
    return aggregate(gold, COMPANY_YEAR_KEY, **measures, **extra_aggs)
