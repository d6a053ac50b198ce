"""Deduplicate re-sent rows in the raw ledgers.

Ids are reused by unrelated rows, so only rows that match in every column count as duplicates. Two variants apply the
cleaning steps in different orders: ``to_silver`` feeds the ML models and ``clean_ledger`` feeds the spend tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from walletlens.domain import HOME_CURRENCY, LEDGERS, Ledgers, Period
from walletlens.functions.frames import (
    aggregate,
    add_columns,
    prefilter,
    select_exprs,
    merge_summaries,
    split_duplicate_candidates,
    union_all,
)
from walletlens.functions.numbers import percent, round_half_even
from walletlens.functions.sql import quote, struct

IS_HOME_CURRENCY = f"(upper(currency) <=> {quote(HOME_CURRENCY)})"
LINEAGE_COLUMNS = ("dropped_digest", "first_delivery")

# Key for finding duplicate candidates: duplicates always match on these columns, and few other rows do.
_DEDUP_KEY_COLUMNS = {
    "date",
    *(name for ledger in LEDGERS for name in (ledger.id_column, ledger.amount_column)),
}


def normalize_currency(df: DataFrame) -> DataFrame:
    """Uppercase the ``currency`` column, if present."""
    return (
        df.withColumn("currency", expr("upper(currency)"))
        if "currency" in df.columns
        else df
    )


def select_silver_columns(raw_df: DataFrame) -> DataFrame:
    """Conform raw rows to the silver schema by dropping the memo and uppercasing the currency."""
    return normalize_currency(raw_df.drop("memo"))


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Return the distinct rows of a ledger. Only duplicate candidates are shuffled for a full-row comparison."""
    unique_df, candidates_df = _split_duplicate_candidates(df)
    return union_all([unique_df, candidates_df.distinct()])


def _split_duplicate_candidates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    key_cols = [name for name in df.columns if name in _DEDUP_KEY_COLUMNS]
    unique_df, candidates_df = split_duplicate_candidates(df, key_cols or df.columns)
    # Grouping normalizes -0.0 to 0.0, so do the same for the rows that are not grouped.
    return (
        unique_df.withColumns(
            {name: col(name) + 0.0 for name, dtype in df.dtypes if dtype == "double"}
        ),
        candidates_df,
    )


def to_silver(raw_df: DataFrame) -> DataFrame:
    """Deduplicate before applying the silver schema, so rows that differ only in memo or currency case are kept."""
    return select_silver_columns(deduplicate_rows(raw_df))


def to_mergeable_silver(raw_df: DataFrame, delivery: int) -> DataFrame:
    """Return the ``to_silver`` rows plus ``LINEAGE_COLUMNS``, used to detect duplicates in later deliveries.

    ``dropped_digest`` is a hash of the raw values that silver discards. It is null, and takes no space, in the common
    case where the row has no memo and its currency is already uppercase.
    """
    return _with_lineage(deduplicate_rows(raw_df), delivery)


def find_duplicate_keys(raw_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return each ``date`` and ``key_hash`` (of date, id and amount) a raw row shares with another raw or stored row.

    ``raw_copies`` and ``stored_copies`` count the rows with that key in each input.
    """
    count_exprs = {
        "raw_copies": "count_if(is_stored IS NULL)",
        "stored_copies": "count(is_stored)",
    }
    key_counts_df = aggregate(
        _union_with_stored(raw_df, stored_df), ["date", "key_hash"], **count_exprs
    )
    return key_counts_df.filter("raw_copies > 0 AND raw_copies + stored_copies > 1")


def get_new_silver_rows(
    raw_df: DataFrame,
    stored_df: DataFrame,
    duplicate_keys_df: DataFrame,
    delivery: int,
    all_keys_duplicated: bool = False,
) -> DataFrame:
    """Return the ``to_mergeable_silver`` rows that are not in ``stored_df``. Only duplicate candidates are shuffled.

    ``duplicate_keys_df`` is the output of ``find_duplicate_keys``. If it covers every raw row, set
    ``all_keys_duplicated`` to skip the scan for rows with unique keys.
    """
    incoming_df = _with_lineage(raw_df, delivery)
    content_cols = [
        column for column in incoming_df.columns if column != "first_delivery"
    ]
    combined_df = _union_with_stored(incoming_df, stored_df)
    candidates_df = aggregate(
        prefilter(combined_df, duplicate_keys_df, "key_hash"),
        content_cols,
        stored_copies="count(is_stored)",
    )
    new_df = candidates_df.filter("stored_copies = 0")
    if not all_keys_duplicated:
        unique_df = prefilter(
            combined_df.filter("is_stored IS NULL"),
            duplicate_keys_df,
            "key_hash",
            "anti",
        )
        normalized_doubles = {
            name: col(name) + 0.0
            for name, dtype in combined_df.dtypes
            if dtype == "double"
        }
        new_df = union_all([unique_df.withColumns(normalized_doubles), new_df])
    return select_exprs(new_df, *content_cols, first_delivery=f"{delivery}")


def _union_with_stored(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Union incoming and stored rows, adding an ``is_stored`` flag and a ``key_hash`` of the deduplication key."""
    key_cols = [name for name in incoming_df.columns if name in _DEDUP_KEY_COLUMNS]
    return add_columns(
        union_all([incoming_df, add_columns(stored_df, is_stored="true")]),
        key_hash=f"xxhash64({', '.join(key_cols)})",
    )


def _with_lineage(raw_df: DataFrame, delivery: int) -> DataFrame:
    dropped_exprs = {"memo": "memo"}
    if "currency" in raw_df.columns:
        dropped_exprs["currency"] = "nullif(currency, upper(currency))"
    digest_expr = f"IF(coalesce({', '.join(dropped_exprs.values())}) IS NULL, NULL, {_sha256_expr(dropped_exprs)})"
    return select_silver_columns(
        add_columns(raw_df, dropped_digest=digest_expr, first_delivery=f"{delivery}")
    )


def clean_ledger(raw_df: DataFrame) -> DataFrame:
    """Uppercase the currency, then deduplicate, so currency case is ignored. The memo is kept and compared."""
    return deduplicate_rows(normalize_currency(raw_df))


def filter_window(df: DataFrame, period: Period) -> DataFrame:
    """Return the rows whose ``date`` falls within the period."""
    return df.filter(period.contains("date"))


def with_fingerprint(raw_df: DataFrame) -> DataFrame:
    """Add ``fingerprint``, a SHA-256 row hash used to detect duplicates after the raw row has been discarded."""
    field_exprs = {
        name: f"{name} + 0D" if dtype == "double" else name
        for name, dtype in sorted(raw_df.dtypes)
    }
    return add_columns(raw_df, fingerprint=_sha256_expr(field_exprs))


def _sha256_expr(field_exprs: dict[str, str]) -> str:
    return f"unhex(sha2(to_json({struct(**field_exprs)}, map('ignoreNullFields', 'true')), 256))"


def union_ledgers(ledgers: Ledgers) -> DataFrame:
    """Union the ledgers, tagged by ``ledger`` and ``pillar``, with common ``record_id`` and ``amount_zar`` columns."""
    return union_all(
        add_columns(
            df.withColumnsRenamed(
                {ledger.id_column: "record_id", ledger.amount_column: "amount_zar"}
            ),
            ledger=quote(ledger.name),
            pillar=f"{ledger.pillar}",
        )
        for ledger, df in ledgers.items()
    )


def cleaning_audit(raw_df: DataFrame) -> DataFrame:
    """Summarize ``clean_ledger`` on the transactional ledger in one row: duplicates dropped and currency variants."""
    currency_counts_df = aggregate(raw_df, ["currency"], row_count="count(*)")
    raw_stats_df = aggregate(
        currency_counts_df,
        rows_raw="coalesce(sum(row_count), 0)",
        variants_before="array_join(sort_array(collect_set(currency)), '|')",
        variants_after="array_join(sort_array(collect_set(upper(currency))), '|')",
        non_zar_rows=f"coalesce(sum(row_count) FILTER (WHERE NOT {IS_HOME_CURRENCY}), 0)",
    )
    clean_stats_df = aggregate(clean_ledger(raw_df), rows_clean="count(*)")
    return merge_summaries(raw_stats_df, clean_stats_df).selectExpr(
        "rows_raw",
        "rows_clean",
        "rows_raw - rows_clean AS duplicates_dropped",
        f"{round_half_even(percent('duplicates_dropped', 'rows_raw'), 4)} AS duplicate_pct",
        "variants_before",
        "variants_after",
        "non_zar_rows",
    )
