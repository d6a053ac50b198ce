"""Published financials: entity name lookup, conversion to ZAR, and the current and yearly tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from walletlens.domain import COMPANY_YEAR_KEY, CURRENT_YEAR, HOME_CURRENCY
from walletlens.functions.frames import (
    add_columns,
    top_n_per_group,
    select_exprs,
    union_all,
)
from walletlens.functions.numbers import round_half_even
from walletlens.functions.sql import case_when, quote
from walletlens.sources.schemas import (
    CURRENT_FIGURES,
    EXTRACT_TEXT_FIELDS,
    YEARLY_FIGURES,
)

_RATE_COLUMNS = ("currency", "fx_rate_to_zar", "fx_rate_date")

CURRENT_COLUMNS = (
    "folder",
    "entity_name",
    "source_file",
    "fiscal_year",
    "fiscal_year_detected",
    "data_vintage_flag",
    *_RATE_COLUMNS,
    *(
        f"{figure}_{unit}"
        for figure in CURRENT_FIGURES
        for unit in ("millions", "zar_millions")
    ),
    "file_selection_flag",
)
PANEL_COLUMNS = (
    *COMPANY_YEAR_KEY,
    "canonical",
    "source_file",
    *_RATE_COLUMNS,
    *(f"{figure}_{unit}" for figure in YEARLY_FIGURES for unit in ("m", "zar_m")),
    "foreign_revenue_pct",
    "fiscal_year_end",
    "backfilled",
)

_LINEAGE_COLUMNS = (
    "folder",
    "entity_name",
    "source_file",
    "fiscal_year",
    "fiscal_year_detected",
    "data_vintage_flag",
    "currency",
    "fx_rate_to_zar",
    "page_ref",
    "file_selection_flag",
)


def _expand_figure_columns(*figures: str) -> tuple[str, ...]:
    return tuple(
        column
        for figure in figures
        for column in (f"{figure}_zar_millions", f"{figure}_millions", figure)
    )


# Columns in each category export, in addition to the lineage columns and notes.
CATEGORY_COLUMNS = {
    "income_statement": (
        *_expand_figure_columns(
            "revenue", "cost_of_sales", "trade_receivables", "trade_payables"
        ),
        "operating_expenses",
    ),
    "trade_working_capital": (
        *_expand_figure_columns("inventory", "trade_receivables"),
        "imports_exports",
        "working_capital_notes",
    ),
    "fx_exposure": (
        "foreign_revenue_pct",
        "geographic_revenue_split",
        "fx_gains_losses",
        "fx_exposure_notes",
    ),
}


def attach_entity_names(
    df: DataFrame, registry: DataFrame, key: str = "canonical", also: Sequence[str] = ()
) -> DataFrame:
    """Add ``entity_name`` and the ``also`` columns from the registry. The name falls back to the key if unmatched."""
    name_lookup = select_exprs(
        registry, *also, **{key: "canonical"}, display_name="entity_name"
    )
    return add_columns(
        df.join(name_lookup, key, "left"), entity_name=f"coalesce(display_name, {key})"
    ).drop("display_name")


def attach_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the spot rate and its date by exact match on ``currency``. The date is null for ZAR."""
    rate_date_expr = f"if(currency = {quote(HOME_CURRENCY)}, NULL, rate_date)"
    rate_lookup = select_exprs(
        rates, "currency", fx_rate_to_zar="rate_to_zar", fx_rate_date=rate_date_expr
    )
    # Safe to broadcast: one row per currency.
    return df.join(broadcast(rate_lookup), "currency", "left")


def convert_currency(
    df: DataFrame, rates: DataFrame, figures: Sequence[str], unit: str
) -> DataFrame:
    """Add ``<figure>_zar_<unit>`` for each ``<figure>_<unit>``, to one decimal; null if the value or rate is missing."""
    zar_exprs = {
        f"{figure}_zar_{unit}": round_half_even(f"{figure}_{unit} * fx_rate_to_zar", 1)
        for figure in figures
    }
    return add_columns(attach_rates(df, rates), **zar_exprs)


def current_figures(
    extracts: DataFrame,
    registry: DataFrame,
    rates: DataFrame,
    current_year: int = CURRENT_YEAR,
) -> DataFrame:
    """Enrich each current extract with its entity name, fiscal year, vintage flag and figures in ZAR."""
    unconverted = select_exprs(
        attach_entity_names(
            extracts,
            registry,
            key="folder",
            also=["content_fiscal_year AS fiscal_year"],
        ),
        "folder",
        *COMPANY_YEAR_KEY,
        *EXTRACT_TEXT_FIELDS,
        data_vintage_flag=case_when(
            {
                "fiscal_year IS NULL": "'unknown'",
                f"fiscal_year >= {current_year}": "'current'",
            },
            otherwise="'stale'",
        ),
        currency="figures.currency",
        **{f"{figure}_millions": f"figures.{figure}" for figure in CURRENT_FIGURES},
    )
    return convert_currency(unconverted, rates, CURRENT_FIGURES, "millions")


def build_master_financials(figures: DataFrame, selection: DataFrame) -> DataFrame:
    """Join the output of ``current_figures`` to each company's selected report file, keeping the free-text fields."""
    selected_files = select_exprs(
        selection.filter("target_year IS NULL"),
        "folder",
        source_file="chosen_file",
        fiscal_year_detected="year_detected",
        file_selection_flag="flag",
    )
    return select_exprs(
        figures.join(selected_files, "folder", "left"),
        *CURRENT_COLUMNS,
        *EXTRACT_TEXT_FIELDS,
    )


def split_by_category(master: DataFrame) -> dict[str, DataFrame]:
    """Split the master table into its three category exports, filling missing columns with null."""

    def column_or_null(name: str) -> str:
        return name if name in master.columns else f"string(NULL) AS {name}"

    return {
        category: select_exprs(
            master, *map(column_or_null, (*_LINEAGE_COLUMNS, *columns, "notes"))
        )
        for category, columns in CATEGORY_COLUMNS.items()
    }


def union_categories(exports: dict[str, DataFrame]) -> DataFrame:
    """Union the exports into one table with a ``category`` column. Columns missing from a category are null."""
    combined = union_all(
        select_exprs(df, f"{quote(category)} AS category", "*")
        for category, df in exports.items()
    )
    columns = dict.fromkeys(
        (
            "category",
            *_LINEAGE_COLUMNS,
            *_expand_figure_columns(*CURRENT_FIGURES),
            *EXTRACT_TEXT_FIELDS,
        )
    )
    return select_exprs(combined, *columns)


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest figure record per entity name and year. The whole row is kept, including its nulls."""
    return top_n_per_group(records, COMPANY_YEAR_KEY, "record_no DESC")


def build_reported_panel(records: DataFrame, rates: DataFrame) -> DataFrame:
    """Build one row per company-year from figure records with entity names, in the reporting currency and in ZAR."""
    unconverted = get_latest_records(records).withColumnsRenamed(
        {figure: f"{figure}_m" for figure in YEARLY_FIGURES}
    )
    converted = add_columns(
        convert_currency(unconverted, rates, YEARLY_FIGURES, "m"), backfilled="false"
    )
    return select_exprs(converted, *PANEL_COLUMNS, "page_ref", "notes", "record_no")


def backfill_panel(
    panel: DataFrame, master: DataFrame, registry: DataFrame, year: int = CURRENT_YEAR
) -> DataFrame:
    """Backfill ``year`` from the current financials for companies that lack it and whose source report is unchanged."""
    unchanged_folders = select_exprs(
        registry.filter("source_unchanged"), folder="canonical"
    )
    backfill_rows = select_exprs(
        master.join(unchanged_folders, "folder", "left_semi"),
        "entity_name",
        "source_file",
        *_RATE_COLUMNS,
        "page_ref",
        "notes",
        fiscal_year=f"{year}",
        canonical="folder",
        backfilled="true",
        **{f"{figure}_m": f"{figure}_millions" for figure in CURRENT_FIGURES},
        **{f"{figure}_zar_m": f"{figure}_zar_millions" for figure in CURRENT_FIGURES},
    )
    return top_n_per_group(
        union_all([panel, backfill_rows]), COMPANY_YEAR_KEY, "backfilled, canonical"
    )


def select_modelling_columns(panel: DataFrame) -> DataFrame:
    """Drop the lineage and free-text columns from the panel."""
    return panel.drop(
        "source_file", "page_ref", "notes", "fiscal_year_end", "record_no"
    )


def union_figure_feeds(
    records: DataFrame, keyed_figures: DataFrame, rates: DataFrame
) -> DataFrame:
    """Union the yearly and current feeds into one table of unconverted figures, with each row's exchange rate."""
    yearly = select_exprs(records, "*", feed="'yearly'", company_key="canonical")
    current = select_exprs(
        keyed_figures, "figures.*", feed="'current'", company_key="folder"
    )
    key_columns = ("feed", "company_key", "record_no", "fiscal_year")
    with_rates = attach_rates(union_all([yearly, current]), rates)
    return select_exprs(
        with_rates, *key_columns, "currency", "fx_rate_to_zar", *CURRENT_FIGURES
    )
