"""Data quality checks and profiling statistics for the raw ledgers, computed before cleaning."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from walletlens.domain import (
    CROSS_BORDER,
    LEDGER_PERIOD,
    TRADE,
    TRANSACTIONAL,
    Ledger,
    Ledgers,
    Period,
)
from walletlens.functions.frames import (
    aggregate,
    add_columns,
    select_exprs,
    merge_summaries,
    split_duplicate_candidates,
    union_all,
    explode_variants,
)
from walletlens.functions.numbers import percent, round_half_even
from walletlens.functions.sql import case_when, is_in, quote
from walletlens.functions.text import is_blank, concat_non_null
from walletlens.operators.cleaning import IS_HOME_CURRENCY, union_ledgers
from walletlens.sources.schemas import SCHEMAS

MAX_TENOR_DAYS = 3650

# 2^14 HyperLogLog registers keep the standard error of a distinct count below 1%.
SKETCH_PRECISION = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def check_rows(
    raw: DataFrame, ledger: Ledger, period: Period = LEDGER_PERIOD
) -> DataFrame:
    """Add ``reasons``, the row's failed checks in alphabetical order, or null if none. Null values fail their check."""
    return add_columns(raw, reasons=_failure_reasons_expr(raw.columns, ledger, period))


def any_check_fails_expr(ledger: Ledger, period: Period = LEDGER_PERIOD) -> str:
    """Return a SQL predicate that is true if a raw ledger row fails any check in ``check_rows``."""
    return (
        f"({_failure_reasons_expr(SCHEMAS[ledger.table], ledger, period)}) IS NOT NULL"
    )


def _failure_reasons_expr(
    columns: Collection[str], ledger: Ledger, period: Period
) -> str:
    checks = {
        "entity_name": "entity_name IS NOT NULL",
        "sector": "sector IS NOT NULL",
        "date": period.contains("date"),
        "tenor_days": f"tenor_days >= 1 AND tenor_days <= {MAX_TENOR_DAYS}",
        "currency": IS_HOME_CURRENCY,
        **{
            column: is_in(column, allowed)
            for column, allowed in ledger.categories.items()
            if allowed
        },
    }
    checks = {column: check for column, check in checks.items() if column in columns}
    checks["amount"] = f"{ledger.amount_column} > 0"
    failures = (f"if({checks[name]}, NULL, {quote(name)})" for name in sorted(checks))
    return concat_non_null(",", *failures)


def compute_row_counts(
    raw: DataFrame, ledger: Ledger, period: Period = LEDGER_PERIOD
) -> DataFrame:
    """Aggregate the row-level metrics for ``ledger_checks`` and ``profile_columns`` into one row in a single pass."""
    return aggregate(
        raw,
        row_count="count(*)",
        min_date="min(date)",
        max_date="max(date)",
        rows_outside_span=f"count_if(NOT {period.contains('date')})",
        nonpositive_amounts=f"count_if({ledger.amount_column} <= 0)",
        **_ledger_specific_metrics(ledger, period),
        **{f"nulls_{name}": f"count_if({name} IS NULL)" for name in raw.columns},
        **{
            f"blanks_{name}": f"count_if({is_blank(name)})"
            for name, dtype in raw.dtypes
            if dtype == "string"
        },
    )


def ledger_checks(
    raw: DataFrame, ledger: Ledger, counts: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return one row with all checks that need no data beyond the ledger itself.

    ``counts`` is the output of ``compute_row_counts``, and ``clients`` holds the ledger's client id and name pairs.
    """
    summary_columns = ("row_count", "min_date", "max_date", "rows_outside_span")
    duplicate_id_columns = (
        ("reused_ids", "reused_id_rows")
        if ledger is TRANSACTIONAL
        else ("surplus_ids",)
    )
    ledger_metrics = _ledger_specific_metrics(ledger, LEDGER_PERIOD)
    checks = merge_summaries(
        counts, count_duplicates(raw, ledger), check_id_name_mapping(clients)
    )
    return select_exprs(
        checks,
        *summary_columns,
        "duplicate_rows",
        "ids_match_names",
        "nonpositive_amounts",
        *duplicate_id_columns,
        *ledger_metrics,
    )


def build_ledger_profile(checks: DataFrame, coverage: DataFrame) -> DataFrame:
    """Insert ``unconfirmed_names``, the count of names marked extra in ``coverage``, after ``ids_match_names``."""
    columns = checks.columns
    insert_at = columns.index("ids_match_names") + 1
    unconfirmed_count = aggregate(
        coverage, unconfirmed_names="count_if(status = 'extra')"
    )
    return select_exprs(
        merge_summaries(checks, unconfirmed_count),
        *columns[:insert_at],
        "unconfirmed_names",
        *columns[insert_at:],
    )


def _ledger_specific_metrics(ledger: Ledger, period: Period) -> dict[str, str]:
    def count_invalid(column: str) -> str:
        return f"count_if(NOT {is_in(column, ledger.categories[column])})"

    if ledger is TRADE:
        return {
            "nonpositive_tenors": "count_if(tenor_days <= 0)",
            "extreme_tenors": f"count_if(tenor_days > {MAX_TENOR_DAYS})",
            "max_tenor_days": "max(tenor_days)",
            "maturing_after_span": f"count_if(tenor_days > datediff(DATE'{period.last_day}', date))",
            "invalid_directions": count_invalid("direction"),
            "invalid_instrument_types": count_invalid("instrument_type"),
            "invalid_statuses": count_invalid("status"),
        }
    if ledger is CROSS_BORDER:
        return {
            "invalid_directions": count_invalid("direction"),
            "invalid_corridors": count_invalid("corridor_type"),
            "currency_pairs": "count(DISTINCT currency_pair)",
            "null_countries": "count_if(counterparty_country IS NULL)",
            "blank_countries": f"count_if({is_blank('counterparty_country')})",
        }
    foreign_row_count = f"count_if(NOT {IS_HOME_CURRENCY})"
    currency_cases = {
        f"{foreign_row_count} > 0": "'foreign_present'",
        "min(currency) < max(currency)": "'casing_defect'",
    }
    return {
        "invalid_directions": count_invalid("direction"),
        "invalid_leg_types": count_invalid("leg_type"),
        "invalid_channels": count_invalid("channel"),
        "foreign_currency_rows": foreign_row_count,
        "currency_verdict": case_when(currency_cases, otherwise="'consistent'"),
    }


def _count_row_versions(raw: DataFrame, ledger: Ledger) -> DataFrame:
    """Count the ``copies`` of each distinct row. Most rows with a unique id are filtered out first."""
    _, duplicate_candidates = split_duplicate_candidates(raw, [ledger.id_column])
    return aggregate(duplicate_candidates, raw.columns, copies="count(*)")


def count_duplicates(raw: DataFrame, ledger: Ledger) -> DataFrame:
    """Return one row counting exact duplicates, duplicate ids, rows with those ids and rows beyond the first per id."""
    versions = _count_row_versions(raw, ledger)
    id_counts = aggregate(
        versions,
        [ledger.id_column],
        occurrences="sum(copies)",
        distinct_rows="count(*)",
    )
    return aggregate(
        id_counts,
        duplicate_rows="coalesce(sum(occurrences - distinct_rows), 0)",
        reused_ids="count_if(occurrences > 1)",
        reused_id_rows="coalesce(sum(occurrences) FILTER (WHERE occurrences > 1), 0)",
        surplus_ids="coalesce(sum(occurrences - 1), 0)",
    )


def find_duplicate_ids(raw: DataFrame, ledger: Ledger) -> DataFrame:
    """Return the ids that occur more than once, distinguishing exact duplicates from different rows sharing an id."""
    versions = _count_row_versions(raw, ledger)
    id_entity_counts = aggregate(
        versions,
        [ledger.id_column, "entity_id"],
        occurrences="sum(copies)",
        distinct_rows="count(*)",
    )
    id_counts = aggregate(
        id_entity_counts,
        [ledger.id_column],
        occurrences="sum(occurrences)",
        distinct_rows="sum(distinct_rows)",
        entity_ids="count(*)",
    )
    return id_counts.filter("occurrences > 1").selectExpr(
        f"{quote(ledger.name)} AS ledger",
        f"{ledger.id_column} AS record_id",
        "occurrences",
        "occurrences - 1 AS surplus",
        "distinct_rows",
        "entity_ids",
        "if(distinct_rows = 1, 'exact_repeat', 'reused') AS reuse_kind",
    )


def check_id_name_mapping(raw: DataFrame) -> DataFrame:
    """Return one row indicating whether client ids and names map one-to-one, ignoring nulls."""
    pairs = raw.selectExpr("entity_id", "entity_name").dropna().distinct()
    is_one_to_one = "count(*) = count(DISTINCT entity_id) AND count(*) = count(DISTINCT entity_name)"
    return aggregate(pairs, ids_match_names=is_one_to_one)


def profile_columns(counts: DataFrame, ledger: Ledger) -> DataFrame:
    """Unpivot the output of ``compute_row_counts`` into one row per column with its type, null and blank counts."""
    column_profiles = (
        {
            "ledger": quote(ledger.name),
            "column_name": quote(name),
            "data_type": quote(dtype),
            "row_count": "row_count",
            "null_count": f"nulls_{name}",
            "null_pct": round_half_even(percent(f"nulls_{name}", "row_count"), 2),
            "blank_count": f"blanks_{name}" if dtype == "string" else "0L",
        }
        for name, dtype in SCHEMAS[ledger.table].items()
    )
    return explode_variants(counts, [], column_profiles)


def compute_category_distribution(raw: DataFrame, ledger: Ledger) -> DataFrame:
    """Count the values of each categorical column and validate them against its allowed values."""

    def verdict_expr(column: str, allowed: tuple[str, ...] | None) -> str:
        validity = (
            f"if({is_in(column, allowed)}, 'valid', 'invalid')"
            if allowed
            else "'unchecked'"
        )
        return f"if({column} IS NULL, 'missing', {validity})"

    combinations = aggregate(raw, list(ledger.categories), row_count="count(*)")
    unpivoted = explode_variants(
        combinations,
        ["row_count"],
        (
            {
                "column_name": quote(column),
                "category_value": column,
                "verdict": verdict_expr(column, allowed),
            }
            for column, allowed in ledger.categories.items()
        ),
    )
    value_counts = aggregate(
        unpivoted,
        ["column_name", "category_value", "verdict"],
        row_count="sum(row_count)",
    )
    return select_exprs(
        value_counts,
        f"{quote(ledger.name)} AS ledger",
        "column_name",
        "category_value",
        "row_count",
        "verdict",
    )


def approximate_cardinalities(ledgers: Ledgers) -> DataFrame:
    """Count rows and estimate distinct ids, clients and beneficiaries per ledger, both monthly and overall.

    The ledgers are scanned once and only HyperLogLog sketches are shuffled. Ledger totals merge the monthly sketches.
    """
    source_columns = {
        "approx_ids": "record_id",
        "approx_entities": "entity_id",
        "approx_beneficiaries": "beneficiary_name",
    }
    # Hash the values first because sketches ignore empty strings.
    hash_exprs = {
        name: f"if({column} IS NULL, NULL, xxhash64({column}))"
        for name, column in source_columns.items()
    }
    monthly_sketches = aggregate(
        select_exprs(
            union_ledgers(ledgers), "ledger", month="trunc(date, 'MM')", **hash_exprs
        ),
        ["ledger", "month"],
        row_count="count(*)",
        **{
            name: f"hll_sketch_agg({name}, {SKETCH_PRECISION})"
            for name in source_columns
        },
    )
    period_sketches = add_columns(
        monthly_sketches,
        period="explode(array(coalesce(left(string(month), 7), 'undated'), 'all'))",
    )
    # Placeholder rows ensure that empty ledgers still get a total.
    zero_totals = explode_variants(
        monthly_sketches.sparkSession.range(1, numPartitions=1),
        [],
        (
            {"ledger": quote(ledger.name), "period": "'all'", "row_count": "0L"}
            for ledger in ledgers
        ),
    )
    return aggregate(
        union_all([period_sketches, zero_totals]),
        ["ledger", "period"],
        row_count="sum(row_count)",
        **{
            name: f"hll_sketch_estimate(hll_union_agg({name}, true))"
            for name in source_columns
        },
    )


def approximate_amount_quantiles(ledgers: Ledgers) -> DataFrame:
    """Compute the exact min and max and the approximate p50, p75 and p99 of amounts per ledger and sector."""
    summaries = aggregate(
        union_ledgers(ledgers).filter("amount_zar IS NOT NULL"),
        ["ledger", "sector"],
        amount_count="count(*)",
        min_zar="min(amount_zar)",
        quantiles=f"percentile_approx(amount_zar, array(0.5, 0.75, 0.99), {QUANTILE_ACCURACY})",
        max_zar="max(amount_zar)",
    )
    quantile_exprs = (
        "quantiles[0] AS p50_zar",
        "quantiles[1] AS p75_zar",
        "quantiles[2] AS p99_zar",
    )
    return select_exprs(
        summaries,
        "ledger",
        "sector",
        "amount_count",
        "min_zar",
        *quantile_exprs,
        "max_zar",
    )
