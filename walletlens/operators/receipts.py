"""Control totals for delivered ledger files, so senders can reconcile what was received and what could be parsed."""

from pyspark.sql import DataFrame

from walletlens.domain import LEDGERS, Ledger
from walletlens.functions.frames import aggregate, select_exprs, union_all
from walletlens.functions.numbers import money_sum
from walletlens.functions.sql import array, quote


def build_file_receipts(
    ledger: Ledger, readable: DataFrame, unreadable: DataFrame
) -> DataFrame:
    """Return one row per non-empty ``source_file``. Amounts and dates cover the readable rows, including duplicates."""
    records = [
        select_exprs(
            readable,
            "source_file",
            "date",
            f"{ledger.amount_column} AS amount",
            is_readable="true",
        ),
        select_exprs(unreadable, "source_file", is_readable="false"),
    ]
    totals = aggregate(
        union_all(records),
        ["source_file"],
        readable_rows="count_if(is_readable)",
        unreadable_records="count_if(NOT is_readable)",
        readable_zar=money_sum("amount"),
        min_date="min(date)",
        max_date="max(date)",
    )
    return select_exprs(totals, f"{quote(ledger.name)} AS ledger", "*")


def aggregate_ledger_receipts(file_receipts: DataFrame) -> DataFrame:
    """Roll up file receipts to one row per ledger, including ledgers with no records."""
    ledger_names = file_receipts.sparkSession.sql(
        f"SELECT explode({array(quote(ledger.name) for ledger in LEDGERS)}) AS ledger"
    )
    return aggregate(
        union_all([file_receipts, ledger_names]),
        ["ledger"],
        readable_rows="coalesce(sum(readable_rows), 0)",
        unreadable_records="coalesce(sum(unreadable_records), 0)",
        readable_zar=money_sum("readable_zar"),
        min_date="min(min_date)",
        max_date="max(max_date)",
    )


def filter_exceeding_tolerance(receipts: DataFrame, tolerance: float) -> DataFrame:
    """Return the receipts whose fraction of unreadable records exceeds ``tolerance``."""
    return receipts.filter(
        f"try_divide(unreadable_records, readable_rows + unreadable_records) > {float(tolerance)}D"
    )
