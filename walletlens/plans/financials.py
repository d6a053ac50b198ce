"""Jobs that process companies' published financial figures."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from walletlens.domain import COMPANY_YEAR_KEY, CURRENT_YEAR
from walletlens.functions.frames import add_columns, select_exprs
from walletlens.operators import financials
from walletlens.operators.report_files import select_reports
from walletlens.session import materialize, run_concurrently
from walletlens.sources.inputs import Inputs, Source
from walletlens.sources.store import Store

MASTER_TABLE = "financials/current"
PANEL_TABLE = "financials/panel"
MODELLING_PANEL_TABLE = "financials/modelling_panel"


def get_records_with_display_names(inputs: Inputs) -> DataFrame:
    """Return the figure records with company display names attached."""
    return financials.attach_entity_names(
        inputs.optional("figure_records"), inputs["company_registry"]
    )


def reported_panel(inputs: Inputs) -> DataFrame:
    """Build the company-year panel without backfilled years."""
    return financials.build_reported_panel(
        get_records_with_display_names(inputs), inputs["fx_rates"]
    )


def get_companies_with_financials(inputs: Inputs) -> DataFrame:
    """Return the names of the companies that have current financials."""
    folders_df = inputs["current_extracts"].selectExpr("folder")
    return financials.attach_entity_names(
        folders_df, inputs["company_registry"], key="folder"
    )


def current_figures(inputs: Inputs, year: int = CURRENT_YEAR) -> DataFrame:
    """Build the current financials without the file audit, which avoids scanning the report library."""
    extracts_df = inputs.optional("current_extracts")
    return financials.current_figures(
        extracts_df, inputs["company_registry"], inputs["fx_rates"], year
    )


def build_master_table(inputs: Inputs) -> DataFrame:
    """Build the current financials with the file audit and free-text columns."""
    selected_reports_df = select_reports(
        inputs.optional("report_pages"), inputs["company_registry"]
    )
    return financials.build_master_financials(
        current_figures(inputs), selected_reports_df
    )


def publish_panel(
    inputs: Inputs, store: Store, master_df: DataFrame, label: str | None = None
) -> DataFrame:
    """Write the backfilled panel and the modelling panel, and return the backfilled panel."""
    panel_df = financials.backfill_panel(
        reported_panel(inputs), master_df, inputs["company_registry"]
    )
    stored_df = store.replace(PANEL_TABLE, panel_df, label)
    store.replace(
        MODELLING_PANEL_TABLE, financials.select_modelling_columns(stored_df), label
    )
    return stored_df


def load_panel(store: Store) -> DataFrame:
    """Read the latest row per company-year from the stored panel, whether it was rebuilt or upserted."""
    return store.read_latest(PANEL_TABLE, COMPANY_YEAR_KEY)


def export_categories(store: Store, master_df: DataFrame) -> dict[str, DataFrame]:
    """Export the master table as one CSV per category, and return the exported DataFrames by name."""
    exports = financials.split_by_category(master_df)
    run_concurrently(
        store.spark,
        *(
            partial(store.export_csv, f"exports/{name}", df)
            for name, df in exports.items()
        ),
    )
    return exports


def current_financials(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the master table of each company's current figures in ZAR, with its name, vintage and source file."""
    stored_df = Store(spark, output).replace(
        MASTER_TABLE, build_master_table(Inputs(spark, source))
    )
    return select_exprs(stored_df, *financials.CURRENT_COLUMNS)


def financial_panel(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write one row of published figures per company-year, backfilling the current year from unchanged reports."""
    inputs = Inputs(spark, source)
    return select_exprs(
        publish_panel(inputs, Store(spark, output), build_master_table(inputs)),
        *financials.PANEL_COLUMNS,
    )


def modelling_panel(spark: SparkSession, source: Source) -> DataFrame:
    """Build the backfilled panel without lineage or free-text columns, which avoids scanning the report library."""
    inputs = Inputs(spark, source)
    current_df = add_columns(current_figures(inputs), source_file="string(NULL)")
    panel_df = financials.backfill_panel(
        reported_panel(inputs), current_df, inputs["company_registry"]
    )
    return financials.select_modelling_columns(panel_df)


def financials_by_category(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the current financials as income statement, working capital and FX exposure files."""
    master_df = materialize(build_master_table(Inputs(spark, source)))
    return financials.union_categories(
        export_categories(Store(spark, output), master_df)
    )


def ingest_figure_feeds(spark: SparkSession, source: Source) -> DataFrame:
    """Read the yearly records, ``current_figures.json`` and the rates into typed rows, to check a delivery."""
    inputs = Inputs(spark, source)
    return financials.union_figure_feeds(
        inputs["figure_records"], inputs["current_figures"], inputs["fx_rates"]
    )
