"""Automated pipeline from newly filed annual reports to the multi-year wallet model."""

from pyspark.sql import DataFrame, SparkSession

from walletlens.domain import COMPANY_YEAR_KEY, LEDGER_PERIOD
from walletlens.functions.frames import select_exprs
from walletlens.functions.sql import map_lookup, is_in, quote
from walletlens.operators import (
    figure_reading,
    financials,
    fiscal,
    report_files,
    spend,
    wallet,
)
from walletlens.plans.benchmark import MULTIYEAR_MODEL_TABLE
from walletlens.plans.reports import FILING_PAGES_INPUT
from walletlens.session import materialize, spool, run_concurrently
from walletlens.sources.inputs import Inputs, Source
from walletlens.sources.store import Store

FIGURE_RECORDS_TABLE = "filings/figure_records"
REJECTED_READINGS_TABLE = "filings/rejected_readings"
UNMAPPED_FOLDERS_TABLE = "filings/unmapped_folders"

# Backlog statuses that require extraction, mapped to the resulting change type of the company-year.
_CHANGE_TYPE_BY_STATUS = {"unread": "inserted", "other_source": "replaced"}


def filings_to_wallet(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    library: str = FILING_PAGES_INPUT,
) -> DataFrame:
    """Extract figures from new or replaced annual reports and rebuild the multi-year wallet model.

    Writes the figure records (including accepted extractions), the rejected extractions with their reasons, the
    unmapped company folders and the model. Each table is rebuilt from the inputs, so reruns are idempotent.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, output)
    pages_df = inputs[library]
    registry_df = inputs["company_registry"]
    existing_df = inputs.optional("figure_records")
    folders_df = spool(
        report_files.canonicalize_folders(
            report_files.select_reports(pages_df, registry_df), registry_df
        )
    )
    backlog_df = report_files.extraction_backlog(folders_df, existing_df, "doc_path")
    pending_df = spool(backlog_df.filter(is_in("status", _CHANGE_TYPE_BY_STATUS)))
    extractions_df = financials.attach_entity_names(
        figure_reading.extract_excerpt_figures(pending_df, pages_df), registry_df
    )
    validated_df = materialize(figure_reading.validate_extractions(extractions_df))
    accepted_df = validated_df.filter("rejection IS NULL")
    rejected_df = validated_df.filter("rejection IS NOT NULL")

    unmapped_df = select_exprs(
        folders_df.filter("canonical IS NULL"), "target_year", "folder", "chosen_file"
    )
    rejection_counts = {
        reason: f"count_if(rejection = {quote(reason)})"
        for reason in figure_reading.REJECTION_RULES
    }
    records_df, _, _ = run_concurrently(
        spark,
        lambda: store.replace(
            FIGURE_RECORDS_TABLE,
            figure_reading.append_accepted_extractions(accepted_df, existing_df),
        ),
        lambda: store.replace(
            REJECTED_READINGS_TABLE, rejected_df, counts=rejection_counts
        ),
        lambda: store.replace(
            UNMAPPED_FOLDERS_TABLE, unmapped_df, counts={"folders": "count(*)"}
        ),
    )

    named_df = financials.attach_entity_names(records_df, registry_df)
    spend_df = spend.aggregate_fiscal_spend(
        inputs.ledgers(),
        fiscal.fiscal_windows(fiscal.build_fiscal_calendar(named_df)),
        LEDGER_PERIOD,
    )
    panel_df = financials.build_reported_panel(named_df, inputs["fx_rates"])
    model_df = wallet.wallet_model_multiyear(
        spend.pivot_fiscal_spend(spend_df), panel_df
    )
    stored_df = store.replace(
        MULTIYEAR_MODEL_TABLE, model_df, counts=wallet.COVERAGE_COUNTS
    ).drop(*wallet.PANEL_FIGURE_COLUMNS)
    changes_df = select_exprs(
        accepted_df,
        *COMPANY_YEAR_KEY,
        change_kind=map_lookup("status", _CHANGE_TYPE_BY_STATUS),
        doc_path="doc_path",
    )
    return stored_df.join(changes_df, list(COMPANY_YEAR_KEY), "left").fillna(
        "untouched", ["change_kind"]
    )
