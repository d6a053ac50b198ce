"""Profiling and data quality jobs for the raw ledgers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from walletlens.domain import CROSS_BORDER, LEDGERS, TRADE, TRANSACTIONAL, Ledger
from walletlens.functions.frames import (
    aggregate,
    add_columns,
    select_exprs,
    union_all,
    explode_variants,
)
from walletlens.functions.sql import map_lookup, quote
from walletlens.operators import identity, profiling
from walletlens.operators.cleaning import union_ledgers
from walletlens.plans.financials import get_companies_with_financials
from walletlens.session import materialize, materialize_all, run_concurrently
from walletlens.sources.csv_files import POSITION_COLUMNS
from walletlens.sources.inputs import Inputs, Source
from walletlens.sources.schemas import LEDGER_COLUMN_NOTES
from walletlens.sources.store import Store


def _profile(ledger: Ledger, inputs: Inputs, store: Store) -> DataFrame:
    """Write a ledger's profile report and return its one-row summary."""
    raw_df = inputs.columnar(ledger.table)
    counts, clients, categories = materialize_all(
        profiling.compute_row_counts(raw_df, ledger),
        raw_df.select("entity_id", "entity_name").distinct(),
        profiling.compute_category_distribution(raw_df, ledger).drop("ledger"),
    )
    checks, coverage = materialize_all(
        profiling.ledger_checks(raw_df, ledger, counts, clients),
        identity.check_name_coverage(
            {ledger: clients}, get_companies_with_financials(inputs)
        ),
    )
    column_profile = add_columns(
        profiling.profile_columns(counts, ledger),
        meaning=map_lookup("column_name", LEDGER_COLUMN_NOTES),
    )
    summary = profiling.build_ledger_profile(checks, coverage)
    measure_exprs = (
        {"measure": quote(name), "result": f"string({name})"}
        for name in summary.columns
    )
    unmatched_df = select_exprs(
        coverage.filter("status != 'matched'"), "status", "entity_name", "near_match"
    )
    sections = {
        "Summary": explode_variants(summary, [], measure_exprs),
        "Columns": column_profile.drop("ledger", "row_count"),
        "Category values": categories,
        "Client names compared with the financials": aggregate(
            coverage, ["status"], names="count(*)"
        ),
        "Missing and extra names": unmatched_df,
    }
    store.write_report(
        f"reports/{ledger.name}_profile", f"Profile of the {ledger.table}", sections
    )
    return summary


def profile_transactional_ledger(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Profile the transactional ledger: coverage, duplicate rows, duplicate IDs, invalid values and currency errors."""
    return _profile(TRANSACTIONAL, Inputs(spark, source), Store(spark, output))


def profile_cross_border_ledger(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Profile the cross-border ledger: coverage, duplicates, invalid values and missing countries."""
    return _profile(CROSS_BORDER, Inputs(spark, source), Store(spark, output))


def profile_trade_ledger(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Profile the trade ledger: coverage, duplicates, invalid values, tenors and late maturities."""
    return _profile(TRADE, Inputs(spark, source), Store(spark, output))


def cross_ledger_consistency(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Report whether each client ID appears in all three ledgers with the same name and sector."""
    consistency_df = materialize(
        identity.check_cross_ledger_consistency(Inputs(spark, source).ledgers())
    )
    mismatch_count_expr = "count_if(status != 'match')"
    verdict_expr = f"if({mismatch_count_expr} = 0, 'consistent', 'inconsistent')"
    sections = {
        "Verdict": aggregate(
            consistency_df,
            client_ids="count(*)",
            inconsistent_ids=mismatch_count_expr,
            verdict=verdict_expr,
        ),
        "Inconsistent ids": consistency_df.filter("status != 'match'"),
    }
    Store(spark, output).write_report(
        "reports/ledger_consistency", "Agreement between the ledgers", sections
    )
    return consistency_df


def column_null_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the data type, nulls and blanks of every column in the three ledgers."""
    ledgers = Inputs(spark, source).ledgers()
    return union_all(
        profiling.profile_columns(profiling.compute_row_counts(df, ledger), ledger)
        for ledger, df in ledgers.items()
    )


def category_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute value counts for the ledgers' categorical columns and flag values outside the allowed set."""
    return union_all(
        profiling.compute_category_distribution(df, ledger)
        for ledger, df in Inputs(spark, source).ledgers().items()
    )


def reused_ledger_ids(spark: SparkSession, source: Source) -> DataFrame:
    """List the duplicate IDs in each ledger."""
    return union_all(
        profiling.find_duplicate_ids(df, ledger)
        for ledger, df in Inputs(spark, source).ledgers().items()
    )


def entity_name_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each ledger's client names with the financials and suggest fuzzy matches for unmatched ledger names."""
    inputs = Inputs(spark, source)
    return identity.check_name_coverage(
        inputs.ledgers(), get_companies_with_financials(inputs)
    )


def entity_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster the IDs and names that refer to the same client across renames, ID changes and spelling variants."""
    return identity.cluster_identities(Inputs(spark, source).ledgers())


def locate_failing_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the file and line number of each invalid CSV ledger row, so the data provider can correct it."""
    inputs = Inputs(spark, source)
    read_tasks = (
        partial(
            inputs.with_positions, ledger.table, profiling.any_check_fails_expr(ledger)
        )
        for ledger in LEDGERS
    )
    dfs_with_positions = run_concurrently(spark, *read_tasks)
    checked_df = union_ledgers(
        {
            ledger: profiling.check_rows(df, ledger)
            for ledger, df in zip(LEDGERS, dfs_with_positions)
        }
    )
    return checked_df.filter("reasons IS NOT NULL").select(
        "ledger", *POSITION_COLUMNS, "record_id", "entity_id", "reasons"
    )


def ledger_quarantine(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Split each ledger into accepted and quarantine tables, and list the quarantined rows.

    The quarantine tables keep each invalid row in full, along with its failure reasons.
    """
    store = Store(spark, output)
    checked_dfs = {
        ledger: profiling.check_rows(df, ledger)
        for ledger, df in Inputs(spark, source).ledgers().items()
    }

    def write_accepted(ledger: Ledger) -> DataFrame:
        return store.replace(
            f"accepted/{ledger.name}",
            checked_dfs[ledger].filter("reasons IS NULL").drop("reasons"),
        )

    def write_quarantined(ledger: Ledger) -> DataFrame:
        return store.replace(
            f"quarantine/{ledger.name}",
            checked_dfs[ledger].filter("reasons IS NOT NULL"),
        )

    written_dfs = run_concurrently(
        spark,
        *(
            partial(write, ledger)
            for write in (write_quarantined, write_accepted)
            for ledger in checked_dfs
        ),
    )
    quarantined_df = union_ledgers(
        dict(zip(checked_dfs, written_dfs[: len(checked_dfs)]))
    )
    return select_exprs(
        quarantined_df,
        "ledger",
        "record_id",
        "entity_id",
        "date",
        "amount_zar",
        "reasons",
    )


def approx_ledger_cardinalities(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct IDs, clients and beneficiaries per ledger and month, as a cheap sanity check on a large batch."""
    return profiling.approximate_cardinalities(Inputs(spark, source).ledgers())


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate amount quantiles per ledger and sector to help detect implausible values."""
    return profiling.approximate_amount_quantiles(Inputs(spark, source).ledgers())
