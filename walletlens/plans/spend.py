"""Jobs that aggregate the bank's flows per client."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from walletlens.domain import (
    COMPANY_YEAR_KEY,
    LEDGER_PERIOD,
    TRAILING_YEAR,
    TRANSACTIONAL,
    Period,
)
from walletlens.functions.frames import aggregate, select_exprs
from walletlens.operators import cleaning, fiscal, spend
from walletlens.plans.financials import current_figures, get_records_with_display_names
from walletlens.session import materialize, run_concurrently
from walletlens.sources.inputs import Inputs, Source
from walletlens.sources.store import Store

SPEND_TABLE = "spend/long"
FISCAL_SPEND_TABLE = "spend/fiscal_long"
FISCAL_SPEND_WIDE_TABLE = "spend/fiscal_wide"
PARTIAL_YEARS_TABLE = "spend/partial_years"
CLIENT_FLOWS_TABLE = "spend/client_flows"
RECONCILED_FLOWS_TABLE = "spend/reconciled_flows"


def build_fiscal_spend(inputs: Inputs, span: Period = LEDGER_PERIOD) -> DataFrame:
    """Build the long-format spend table for the fiscal years that have published figures."""
    published_years = fiscal.fiscal_windows(
        fiscal.build_fiscal_calendar(get_records_with_display_names(inputs))
    )
    return spend.aggregate_fiscal_spend(inputs.ledgers(), published_years, span)


def pillar_spend_long(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    first_day: date = TRAILING_YEAR.first_day,
    last_day: date = TRAILING_YEAR.last_day,
) -> DataFrame:
    """Write the gross flow per client and pillar from ``first_day`` to ``last_day``."""
    totals = spend.pillar_spend_long(
        Inputs(spark, source).ledgers(), Period(first_day, last_day)
    )
    return Store(spark, output).replace(SPEND_TABLE, totals)


def pillar_spend_wide(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    first_day: date = TRAILING_YEAR.first_day,
    last_day: date = TRAILING_YEAR.last_day,
) -> DataFrame:
    """Export one spend row per client, with the three pillars pivoted to columns, their total and the product mix."""
    totals = spend.pillar_spend_long(
        Inputs(spark, source).ledgers(), Period(first_day, last_day)
    )
    wide_spend = materialize(spend.pivot_pillar_spend(totals))
    metrics = {
        "clients": "count(*)",
        "zero_filled_cells": "coalesce(sum(missing_pillars), 0)",
    }
    Store(spark, output).export_csv("exports/pillar_spend", wide_spend, metrics)
    return wide_spend


def fiscal_pillar_spend(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    first_day: date = LEDGER_PERIOD.first_day,
    last_day: date = LEDGER_PERIOD.last_day,
) -> DataFrame:
    """Write the flow per company, fiscal year and pillar in long and wide format, plus the partially covered years.

    ``first_day`` and ``last_day`` give the date range that the ledgers cover.
    """
    store = Store(spark, output)
    long_spend = store.replace(
        FISCAL_SPEND_TABLE,
        build_fiscal_spend(Inputs(spark, source), Period(first_day, last_day)),
    )
    partial_years = select_exprs(
        long_spend.filter("partial_window AND pillar = 1"),
        *COMPANY_YEAR_KEY,
        "window_days"
    )
    run_concurrently(
        spark,
        lambda: store.replace(
            FISCAL_SPEND_WIDE_TABLE, spend.pivot_fiscal_spend(long_spend)
        ),
        lambda: store.replace(
            PARTIAL_YEARS_TABLE, partial_years, counts={"company_years": "count(*)"}
        ),
    )
    return long_spend


def fiscal_spend_wide(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per company and fiscal year with its date window, the flow per pillar and the total."""
    return spend.pivot_fiscal_spend(build_fiscal_spend(Inputs(spark, source)))


def client_flow_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize all payments per client: count, gross, inbound, outbound and net flow, and first and last date."""
    return spend.client_flow_summary(
        Inputs(spark, source).columnar(TRANSACTIONAL.table)
    )


def rolling_pillar_spend(
    spark: SparkSession,
    source: Source,
    first_day: date = LEDGER_PERIOD.first_day,
    last_day: date = LEDGER_PERIOD.last_day,
) -> DataFrame:
    """Compute trailing twelve-month spend at each month end in the date range, to show client relationship trends."""
    return spend.aggregate_rolling_spend(
        Inputs(spark, source).ledgers(), Period(first_day, last_day)
    )


def transactional_reconciliation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each client's payment totals, join them to the financials, and report unmatched names."""
    inputs = Inputs(spark, source)
    store = Store(spark, output)
    raw_payments = inputs.columnar(TRANSACTIONAL.table)
    flows, audit = run_concurrently(
        spark,
        lambda: store.replace(
            CLIENT_FLOWS_TABLE, spend.client_flow_summary(raw_payments)
        ),
        lambda: materialize(cleaning.cleaning_audit(raw_payments)),
    )
    reconciled = store.replace(
        RECONCILED_FLOWS_TABLE,
        spend.reconcile_with_financials(flows, current_figures(inputs)),
    )
    sections = {
        "Cleaning": audit,
        "Pairing": aggregate(reconciled, ["join_status"], row_count="count(*)"),
        "Unmatched names": select_exprs(
            reconciled.filter("join_status != 'matched'"), "join_status", "entity_name"
        ).distinct(),
    }
    store.write_report(
        "reports/reconciliation", "Payments reconciled with the financials", sections
    )
    return reconciled
