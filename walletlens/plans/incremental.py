"""Incremental jobs that merge new deliveries into stored tables without a full rebuild.

A merge writes only changed rows and is idempotent: reapplying a delivery, after an interrupted run or with additional
rows, produces the same tables as a single successful run.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from walletlens.domain import COMPANY_YEAR_KEY, LEDGERS, Ledger, Ledgers, Period
from walletlens.functions.frames import aggregate, add_columns, prefilter, select_exprs
from walletlens.functions.sql import case_when
from walletlens.operators import financials, fiscal, gold
from walletlens.operators.cleaning import (
    LINEAGE_COLUMNS,
    get_new_silver_rows,
    find_duplicate_keys,
    to_mergeable_silver,
)
from walletlens.plans import layers
from walletlens.plans.financials import MODELLING_PANEL_TABLE, PANEL_TABLE, load_panel
from walletlens.session import (
    COMPRESSION_OPTIONS,
    materialize,
    materialize_with_metrics,
    use_small_input_splits,
    small_tasks,
    spool,
    run_concurrently,
)
from walletlens.sources.inputs import Inputs, Source
from walletlens.sources.store import Store, build_partition_filter

# Delivered silver rows are partitioned by month. Out-of-range and null dates share a partition to cap the partition count.
_MONTHLY_PARTITION_RANGE = Period(date(2000, 1, 1), date(2099, 12, 31))
_BOOKING_MONTH_EXPR = (
    f"IF({_MONTHLY_PARTITION_RANGE.contains('date')}, left(string(date), 7), 'other')"
)

# Rebalance a delivery by month only if its output files would otherwise average at most this many rows.
MIN_ROWS_PER_FILE = 2500


def _label(delivery: int) -> str:
    return f"delivery-{delivery}"


def merge_silver(
    store: Store, ledger: Ledger, raw: DataFrame, delivery: int
) -> DataFrame:
    """Append the raw rows that are not yet in a ledger's silver table, and return that table.

    Each row keeps its ``first_delivery`` number. The received and added row counts are logged.
    """
    with use_small_input_splits(store.spark):
        _append_new_rows(store, ledger, raw, delivery)
    return store.read(layers.silver_table(ledger))


def _append_new_rows(
    store: Store, ledger: Ledger, raw: DataFrame, delivery: int
) -> None:
    table = layers.silver_table(ledger)
    month_stats = collect_booking_month_stats(raw)
    if store.has(table):
        new_rows_df = _filter_new_rows(store, ledger, raw, month_stats, delivery)
    else:
        new_rows_df = to_mergeable_silver(raw, delivery)
        # Write the schema first, because a partitioned write of an empty delivery does not record it.
        store.replace(table, new_rows_df.limit(0))
    output_df = add_columns(new_rows_df, booking_month=_BOOKING_MONTH_EXPR)
    received_count = sum(month.size for month in month_stats)
    if received_count <= MIN_ROWS_PER_FILE * sum(month.tasks for month in month_stats):
        output_df = output_df.hint("rebalance", "booking_month")
    counts = {
        "delivery": f"{delivery}",
        "rows_received": f"{received_count}",
        "rows_added": "count(*)",
    }
    store.append(
        table,
        output_df,
        _label(delivery),
        counts,
        by="booking_month",
        **COMPRESSION_OPTIONS,
    )


def _filter_new_rows(
    store: Store, ledger: Ledger, raw: DataFrame, month_stats: list[Row], delivery: int
) -> DataFrame:
    """Deduplicate raw rows against silver, comparing keys first so full rows are read only for months with a match."""
    candidates_df = load_duplicate_candidates(store, ledger, raw, month_stats)
    duplicate_keys_df, metrics = materialize_with_metrics(
        find_duplicate_keys(raw, candidates_df),
        raw_rows="sum(raw_copies)",
        stored_months=f"collect_set(IF(stored_copies > 0, {_BOOKING_MONTH_EXPR}, NULL))",
    )
    matched_months = [
        month for month in month_stats if month.name in metrics["stored_months"]
    ]
    stored_df = (
        _load_silver_for_months(store, ledger, matched_months)
        if matched_months
        else candidates_df.limit(0)
    )
    all_keys_duplicated = metrics["raw_rows"] == sum(
        month.size for month in month_stats
    )
    return get_new_silver_rows(
        raw, stored_df, duplicate_keys_df, delivery, all_keys_duplicated
    )


def collect_booking_month_stats(raw: DataFrame) -> list[Row]:
    """Collect the ``name``, ``size`` (row count), ``first_day`` and ``last_day`` of each month partition in ``raw``.

    ``tasks`` is the number of tasks that read the partition's rows. ``days`` lists its distinct in-range booking dates.
    """
    daily_counts_df = aggregate(
        select_exprs(raw, "date", task="spark_partition_id()"),
        ["date", "task"],
        size="count(*)",
    )
    agg_exprs = {
        "size": "sum(size)",
        "first_day": "min(date)",
        "last_day": "max(date)",
        "tasks": "size(collect_set(task))",
        "days": f"collect_set(date) FILTER (WHERE {_MONTHLY_PARTITION_RANGE.contains('date')})",
    }
    return aggregate(
        daily_counts_df, [f"{_BOOKING_MONTH_EXPR} AS name"], **agg_exprs
    ).collect()


def load_duplicate_candidates(
    store: Store, ledger: Ledger, raw: DataFrame, month_stats: list[Row]
) -> DataFrame:
    """Read the stored silver rows that ``raw`` might duplicate, given its ``month_stats``.

    Duplicates share a date and an ID, so other months are pruned, and other days and most other IDs are filtered out
    before the shuffle.
    """
    return prefilter(
        _load_silver_for_months(store, ledger, month_stats), raw, ledger.id_column
    )


def _load_silver_for_months(
    store: Store, ledger: Ledger, month_stats: list[Row]
) -> DataFrame:
    """Read the stored silver rows booked on the days in ``month_stats`` (see ``collect_booking_month_stats``)."""
    stored_df = store.read(layers.silver_table(ledger))
    if not set(LINEAGE_COLUMNS) <= set(stored_df.columns):
        raise ValueError(
            f"the silver in {store.folder} belongs to a stream; land the delivery's files there instead"
        )
    date_literals = (
        ", ".join(f"DATE'{day}'" for month in month_stats for day in month.days)
        or "NULL"
    )
    date_filtered_df = stored_df.filter(
        f"date IN ({date_literals}) OR NOT {_MONTHLY_PARTITION_RANGE.contains('date')} OR date IS NULL"
    )
    # Parquet can skip row groups using the IN list, but page-level skipping needs range predicates.
    range_predicates = [
        Period(month.first_day, month.last_day).contains("date")
        for month in month_stats
        if month.first_day
    ]
    pruned_df = date_filtered_df.filter(
        build_partition_filter("booking_month", (month.name for month in month_stats))
    )
    return pruned_df.filter(" OR ".join([*range_predicates, "date IS NULL"]))


def upsert_gold(
    store: Store, silver: Ledgers, windows: DataFrame, label: str | None = None
) -> None:
    """Upsert all silver rows of a delivery into the gold tables, rewriting only the affected client-years.

    Each delivery's partial aggregates are stored per country, which gives exact distinct country counts without
    rescanning earlier silver data.
    """
    with small_tasks(store.spark, *silver.values()):
        updates_df = materialize(gold.compute_contributions(silver, windows))
    store.upsert(
        layers.GOLD_CONTRIBUTIONS_TABLE, updates_df, gold.CONTRIBUTION_KEY, label
    )

    contributions_df = store.read_latest(
        layers.GOLD_CONTRIBUTIONS_TABLE, gold.CONTRIBUTION_KEY
    )
    gold_updates = layers.aggregate_gold_tables(
        contributions_df.join(updates_df, list(gold.GOLD_KEY), "left_semi")
    )
    upsert = partial(store.upsert, keys=COMPANY_YEAR_KEY, label=label)
    run_concurrently(
        store.spark,
        *(
            partial(upsert, layers.gold_table(ledger), gold_updates[ledger])
            for ledger in silver
        ),
    )


def sync_gold_with_windows(store: Store, windows: DataFrame) -> DataFrame:
    """Realign the stored gold tables to ``windows``, and return the diff against the recorded windows.

    If nothing changed, nothing is written and no silver is read. Otherwise only the date range of the new windows is
    read. If gold is missing or its windows are unknown, it is rebuilt from all stored silver.
    """
    recorded_df = (
        store.read(layers.GOLD_WINDOWS_TABLE)
        if store.has(layers.GOLD_WINDOWS_TABLE)
        else windows.limit(0)
    )
    changes_df = materialize(fiscal.diff_windows(recorded_df, windows))
    if not layers.has_valid_gold_windows(store):
        layers.publish_gold(
            store,
            layers.load_silver(store),
            windows,
            layers.get_silver_build_label(store),
        )
    elif not changes_df.isEmpty():
        first_day, last_day = aggregate(
            changes_df, first_day="min(window_start)", last_day="max(window_end)"
        ).first()
        date_predicate = (
            Period(first_day, last_day).contains("date") if first_day else "false"
        )
        silver = {
            ledger: df.filter(date_predicate)
            for ledger, df in layers.load_silver(store).items()
        }
        contributions_df = store.read_latest(
            layers.GOLD_CONTRIBUTIONS_TABLE, gold.CONTRIBUTION_KEY
        )
        realigned_df = gold.realign_contributions(contributions_df, silver, changes_df)
        layers.publish_contributions(
            store, realigned_df, layers.get_silver_build_label(store)
        )
        layers.record_gold_windows(store, windows)
    return changes_df


def merge_delivery(
    store: Store, raw: Ledgers, windows: DataFrame, delivery: int
) -> None:
    """Merge the three ledgers into silver, and update gold to match a full rebuild with ``windows``."""
    merge_tasks = (
        partial(merge_silver, store, ledger, df, delivery) for ledger, df in raw.items()
    )
    # Set the config around all merges, so the first to finish does not reset it while the others are running.
    with use_small_input_splits(store.spark):
        run_concurrently(store.spark, *merge_tasks)
    needs_full_rebuild = not layers.has_valid_gold_windows(store)
    sync_gold_with_windows(store, windows)
    if not needs_full_rebuild:
        new_silver = {
            ledger: store.read(layers.silver_table(ledger), _label(delivery))
            for ledger in LEDGERS
        }
        upsert_gold(store, new_silver, windows, layers.get_silver_build_label(store))
        # An upsert that triggers compaction invalidates the recorded windows, like any other rewrite.
        layers.record_gold_windows(store, windows)


def require_gold_from_silver(store: Store) -> None:
    """Raise if gold was not built from the stored silver, since a merge could then double-count or miss rows."""
    build_label = layers.get_silver_build_label(store)
    if not all(
        (label or "").startswith(build_label)
        for table in layers.GOLD_TABLES
        for label in store.labels(table)
    ):
        raise ValueError(
            f"the gold in {store.folder} was not built from silver as it is now stored there; run silver_to_gold first"
        )


def get_gold_changes(store: Store, delivery: int) -> DataFrame:
    """Return gold pivoted by client-year, with the ``change_kind`` caused by ``delivery``, which must be the latest."""
    change_cases = {
        f"min(first_delivery) = {delivery}": "'inserted'",
        f"max(last_delivery) = {delivery}": "'updated'",
    }
    return gold.pivot_gold_by_client_year(
        layers.load_gold(store),
        change_kind=case_when(change_cases, otherwise="'untouched'"),
    )


def upsert_panel(
    store: Store, records: DataFrame, registry_df: DataFrame, fx_rates_df: DataFrame
) -> DataFrame:
    """Insert new company-years into the stored panel, update those restated by a later record, and return the panel."""
    updates_df = financials.build_reported_panel(
        financials.attach_entity_names(records, registry_df), fx_rates_df
    )
    if store.has(PANEL_TABLE):
        stored_df = select_exprs(
            load_panel(store), *COMPANY_YEAR_KEY, stored_no="record_no"
        )
        joined_df = updates_df.join(stored_df, list(COMPANY_YEAR_KEY), "left")
        updates_df = joined_df.filter(
            "stored_no IS NULL OR record_no > stored_no"
        ).drop("stored_no")
    store.upsert(PANEL_TABLE, updates_df, COMPANY_YEAR_KEY)
    return load_panel(store)


def get_panel_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the main figures of the upserted panel ``after_df``, with each row's change relative to ``before_df``."""
    previous_df = select_exprs(
        before_df,
        *COMPANY_YEAR_KEY,
        existed="true",
        earlier_no="record_no",
        earlier_revenue="revenue_zar_m",
    )
    change_cases = {
        "existed IS NULL": "'inserted'",
        "record_no <=> earlier_no": "'untouched'",
    }
    return select_exprs(
        after_df.join(previous_df, list(COMPANY_YEAR_KEY), "left"),
        *COMPANY_YEAR_KEY,
        "record_no",
        "currency",
        "revenue_zar_m",
        "foreign_revenue_pct",
        "fiscal_year_end",
        change_kind=case_when(change_cases, otherwise="'replaced'"),
        previous_revenue_zar_m="if(change_kind = 'replaced', earlier_revenue, NULL)",
    )


def apply_ledger_delivery(
    spark: SparkSession, source: Source, output: str, delivery: int
) -> DataFrame:
    """Merge a numbered delivery of the three ledgers into silver, and upsert the new rows into gold.

    Deliveries are numbered from 1 and may follow a full build. Changed year ends also apply to previously loaded rows.
    If gold does not exist, it is built from all stored silver. Raises ``ValueError`` if gold was built from another
    source or predates the last full build of silver.
    """
    if delivery <= layers.FULL_BUILD_DELIVERY_ID:
        raise ValueError("deliveries are numbered from 1")
    inputs = Inputs(spark, source)
    store = Store(spark, output)
    require_gold_from_silver(store)
    inputs.require(*(ledger.table for ledger in LEDGERS))
    read_tasks = (partial(inputs.columnar, ledger.table) for ledger in LEDGERS)
    windows, *raw = run_concurrently(
        spark, partial(spool, layers.windows(inputs)), *read_tasks
    )
    merge_delivery(store, dict(zip(LEDGERS, raw)), windows, delivery)
    return get_gold_changes(store, delivery)


def apply_calendar_change(
    spark: SparkSession, source: Source, output: str
) -> DataFrame:
    """Apply new, corrected and deleted year ends to gold in ``output``, recomputing only the affected years.

    ``source`` must contain the full current calendar; no ledgers are needed. Returns every client-year that is in gold
    or has changed, with its ``window_change``. Changed rows also have ``previous_end`` and ``window_end``.
    """
    store = Store(spark, output)
    require_gold_from_silver(store)
    changes_df = sync_gold_with_windows(
        store, spool(layers.windows(Inputs(spark, source)))
    ).drop("window_start")
    features_df = gold.pivot_gold_by_client_year(layers.load_gold(store))
    return features_df.join(changes_df, list(COMPANY_YEAR_KEY), "full").fillna(
        "none", ["window_change"]
    )


def apply_figure_delivery(
    spark: SparkSession, source: Source, output: str
) -> DataFrame:
    """Upsert newly delivered figure records into the stored panel, and return the change status of each company-year."""
    inputs = Inputs(spark, source)
    store = Store(spark, output)
    before_df = load_panel(store) if store.has(PANEL_TABLE) else None
    after_df = upsert_panel(
        store, inputs["figure_records"], inputs["company_registry"], inputs["fx_rates"]
    )
    if store.has(MODELLING_PANEL_TABLE):
        store.replace(
            MODELLING_PANEL_TABLE, financials.select_modelling_columns(after_df)
        )
    return get_panel_changes(
        after_df.limit(0) if before_df is None else before_df, after_df
    )
