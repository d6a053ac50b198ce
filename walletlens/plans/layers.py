"""Jobs that build the silver layer from the raw ledgers, and the gold model features from silver."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from walletlens.domain import COMPANY_YEAR_KEY, LEDGERS, TRANSACTIONAL, Ledger, Ledgers
from walletlens.functions.frames import select_exprs
from walletlens.operators import cleaning, fiscal, gold
from walletlens.plans.financials import get_records_with_display_names
from walletlens.session import (
    COMPRESSION_OPTIONS,
    materialize,
    small_tasks,
    spool,
    run_concurrently,
)
from walletlens.sources.files import Location
from walletlens.sources.inputs import Inputs, Source
from walletlens.sources.store import Store

INVALID_YEAR_ENDS_TABLE = "calendar/unusable_year_ends"
GOLD_WINDOWS_TABLE = "calendar/gold_windows"
GOLD_CONTRIBUTIONS_TABLE = "gold/contributions"

# Delivery number assigned to a full build, so that later deliveries can be merged into its tables.
FULL_BUILD_DELIVERY_ID = 0

_SILVER_UNION_COLUMNS = (
    "ledger",
    "record_id",
    "entity_id",
    "entity_name",
    "sector",
    "date",
    "direction",
    "amount_zar",
    "leg_type",
    "currency",
    "channel",
    "currency_pair",
    "counterparty_country",
    "corridor_type",
    "instrument_type",
    "tenor_days",
    "commodity_or_contract_type",
    "status",
    "beneficiary_name",
    "reference",
)


def silver_table(ledger: Ledger) -> str:
    """Return the name of a ledger's silver table."""
    return f"silver/{ledger.name}"


def gold_table(ledger: Ledger) -> str:
    """Return the name of a ledger's gold table."""
    return f"gold/{ledger.name}"


GOLD_TABLES = (GOLD_CONTRIBUTIONS_TABLE, *map(gold_table, LEDGERS))


def calendar(inputs: Inputs) -> DataFrame:
    """Return each company-year's year end from the figure records, or else from the optional fallback calendar."""
    return fiscal.build_fiscal_calendar(
        get_records_with_display_names(inputs), inputs.optional("fiscal_fallback")
    )


def windows(inputs: Inputs) -> DataFrame:
    """Return all valid fiscal windows."""
    return fiscal.fiscal_windows(calendar(inputs))


def build_silver(inputs: Inputs) -> Ledgers:
    """Build the three silver ledgers without writing them."""
    return {
        ledger: cleaning.to_mergeable_silver(raw_df, FULL_BUILD_DELIVERY_ID)
        for ledger, raw_df in inputs.ledgers().items()
    }


def build_gold(inputs: Inputs) -> DataFrame:
    """Build gold from the raw ledgers in a single query plan, without writing silver."""
    return gold.build_gold(build_silver(inputs), windows(inputs))


def get_current_clients(inputs: Inputs) -> DataFrame:
    """Return the names of the clients that have a gold row, reading only the ledgers' name and date columns."""
    return fiscal.find_clients_in_windows(inputs.ledgers(), windows(inputs))


def publish_silver(store: Store, silver: Ledgers, label: str | None = None) -> Ledgers:
    """Overwrite the silver tables and return them."""
    # Sort by date so that a merge can skip the Parquet pages of dates outside its delivery.
    tables = {
        silver_table(ledger): df.sortWithinPartitions("date")
        for ledger, df in silver.items()
    }
    write_tasks = (
        partial(store.replace, table, df, label, **COMPRESSION_OPTIONS)
        for table, df in tables.items()
    )
    with small_tasks(store.spark, *silver.values()):
        return dict(zip(silver, run_concurrently(store.spark, *write_tasks)))


def get_silver_build_label(store: Store) -> str:
    """Return the lineage label for gold built from the stored silver. Full silver builds change it; deliveries do not."""
    return f"silver-{'-'.join(store.last_full_write(silver_table(ledger)) or 'none' for ledger in LEDGERS)}"


def publish_gold(
    store: Store, silver: Ledgers, windows_df: DataFrame, label: str | None = None
) -> DataFrame:
    """Overwrite the three gold tables and the partial aggregates that later deliveries add to; return the gold rows.

    Gold with a ``label`` is built from the stored silver and supports incremental updates, so its windows are also
    recorded.
    """
    features_df = publish_contributions(
        store, gold.compute_contributions(silver, windows_df), label
    )
    if label:
        record_gold_windows(store, windows_df)
    return features_df


def publish_contributions(
    store: Store, contributions_df: DataFrame, label: str | None
) -> DataFrame:
    """Overwrite the contributions table and the gold tables aggregated from it; return the gold rows."""
    with small_tasks(store.spark, contributions_df):
        tables = aggregate_gold_tables(
            store.replace(GOLD_CONTRIBUTIONS_TABLE, contributions_df, label)
        )
    run_concurrently(
        store.spark,
        *(
            partial(store.replace, gold_table(ledger), df, label)
            for ledger, df in tables.items()
        ),
    )
    return gold.union_gold(tables)


def record_gold_windows(store: Store, windows_df: DataFrame) -> None:
    """Record the windows used to build gold, unless already recorded. Call after all gold tables are written."""
    if not has_valid_gold_windows(store):
        store.replace(GOLD_WINDOWS_TABLE, windows_df, _get_gold_build_label(store))


def has_valid_gold_windows(store: Store) -> bool:
    """Return whether the recorded windows match the stored gold. An interrupted rewrite invalidates them."""
    return store.has(GOLD_WINDOWS_TABLE, _get_gold_build_label(store))


def _get_gold_build_label(store: Store) -> str:
    return f"gold-{'-'.join(store.last_full_write(table) or 'none' for table in GOLD_TABLES)}"


def aggregate_gold_tables(contributions_df: DataFrame) -> Ledgers:
    """Aggregate contributions into each ledger's gold rows, with ``first_delivery`` and ``last_delivery`` lineage."""
    lineage_aggs = {
        "first_delivery": "min(first_delivery)",
        "last_delivery": "max(first_delivery)",
    }
    totals_df = materialize(gold.aggregate_movements(contributions_df, **lineage_aggs))
    return {
        ledger: gold.select_ledger_gold(totals_df, ledger, *lineage_aggs)
        for ledger in LEDGERS
    }


def load_silver(store: Store) -> Ledgers:
    """Read the stored silver tables."""
    return {ledger: store.read(silver_table(ledger)) for ledger in LEDGERS}


def load_gold(store: Store) -> DataFrame:
    """Read and union the latest rows of the gold tables, whether they were rebuilt or upserted."""
    return gold.union_gold(
        {
            ledger: store.read_latest(gold_table(ledger), COMPANY_YEAR_KEY)
            for ledger in LEDGERS
        }
    )


def bronze_to_silver(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Deduplicate the three raw ledgers, write the silver tables and return their union."""
    silver = publish_silver(Store(spark, output), build_silver(Inputs(spark, source)))
    return select_exprs(cleaning.union_ledgers(silver), *_SILVER_UNION_COLUMNS)


def silver_to_gold(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    silver: str | None = None,
) -> DataFrame:
    """Align silver to each client's fiscal years, write the gold tables and return them pivoted by client-year.

    ``silver`` is the output folder of an earlier ``bronze_to_silver`` run. If omitted, silver is built and written first.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, output)
    silver_store = Store(spark, silver or store.folder)
    windows_df, ledgers = run_concurrently(
        spark,
        partial(spool, windows(inputs)),
        lambda: (
            load_silver(silver_store)
            if silver
            else publish_silver(store, build_silver(inputs))
        ),
    )
    is_same_store = (
        Location(spark, silver_store.folder).qualified()
        == Location(spark, store.folder).qualified()
    )
    build_label = get_silver_build_label(store) if is_same_store else None
    return gold.pivot_gold_by_client_year(
        publish_gold(store, ledgers, windows_df, build_label)
    )


def clean_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Clean the transactional ledger as the spend jobs do: normalize currency case, then deduplicate."""
    return cleaning.clean_ledger(Inputs(spark, source).columnar(TRANSACTIONAL.table))


def cleaning_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report the effect of cleaning on the transactional ledger."""
    return cleaning.cleaning_audit(Inputs(spark, source).columnar(TRANSACTIONAL.table))


def fiscal_windows(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Derive each client's twelve-month windows, and write the company-years that have an invalid year end."""
    calendar_df = materialize(calendar(Inputs(spark, source)))
    invalid_df = calendar_df.filter("window_end IS NULL").drop("window_end")
    Store(spark, output).replace(
        INVALID_YEAR_ENDS_TABLE, invalid_df, counts={"company_years": "count(*)"}
    )
    return fiscal.fiscal_windows(calendar_df)


def calendar_line_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each manually entered year end is in effect and, if not, which entry superseded it and why."""
    inputs = Inputs(spark, source)
    return fiscal.audit_calendar_lines(
        get_records_with_display_names(inputs), inputs.optional("fiscal_fallback")
    )


def calendar_breaks(spark: SparkSession, source: Source) -> DataFrame:
    """List the gaps and overlaps between each client's fiscal years, with the activity they drop or double-count.

    The ledgers are prefiltered, so deduplication shuffles little more than the affected client-months.
    """
    inputs = Inputs(spark, source)
    gaps_and_overlaps_df = materialize(fiscal.find_gaps_and_overlaps(windows(inputs)))
    silver = {
        ledger: cleaning.to_silver(
            fiscal.prefilter_by_periods(raw_df, gaps_and_overlaps_df)
        )
        for ledger, raw_df in inputs.ledgers().items()
    }
    return fiscal.with_gap_and_overlap_activity(silver, gaps_and_overlaps_df)


def clients_without_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """List the ledger clients that cannot be scored until a year end is added for them, with their activity."""
    inputs = Inputs(spark, source)
    return fiscal.clients_without_calendar(inputs.ledgers(), windows(inputs))


def fiscal_assignment_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report per client how much activity gold drops or double-counts because of the client's fiscal calendar."""
    inputs = Inputs(spark, source)
    return fiscal.audit_window_assignment(build_silver(inputs), windows(inputs))
