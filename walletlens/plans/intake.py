"""Ingestion jobs for CSV ledgers and JSON feeds that may contain corrupt records.

Other jobs fail on the first corrupt record. These quarantine the whole record with its file, line number and error, so
that one malformed amount does not block a large delivery. Corrected records are sent in a later delivery.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from walletlens.domain import LEDGERS, Ledger, Ledgers
from walletlens.functions.frames import select_exprs, union_all
from walletlens.functions.sql import quote
from walletlens.operators import receipts
from walletlens.operators.cleaning import to_mergeable_silver
from walletlens.plans import layers
from walletlens.session import run_concurrently
from walletlens.sources.inputs import Inputs, Source
from walletlens.sources.splits import MalformedFileError
from walletlens.sources.store import Store

RECEIPTS_TABLE = "intake/receipts"

# Above this fraction of corrupt records, a broken ledger export is more likely than isolated data entry errors.
DEFAULT_TOLERANCE = 0.01


def corrupt_records_table(ledger: Ledger) -> str:
    """Return the name of the table that holds the corrupt records from a ledger's latest ingestion."""
    return f"intake/unreadable/{ledger.name}"


def _quarantine_corrupt_records(
    inputs: Inputs, store: Store
) -> tuple[Ledgers, Ledgers]:
    """Write each ledger's corrupt records to quarantine, and return the valid rows and the quarantined records."""

    def read_and_quarantine(ledger: Ledger) -> tuple[DataFrame, DataFrame]:
        valid_df, corrupt_df = inputs.salvage(ledger.table)
        return valid_df, store.replace(
            corrupt_records_table(ledger), corrupt_df, counts={"records": "count(*)"}
        )

    valid_dfs, corrupt_dfs = zip(
        *run_concurrently(
            store.spark, *(partial(read_and_quarantine, ledger) for ledger in LEDGERS)
        )
    )
    return dict(zip(LEDGERS, valid_dfs)), dict(zip(LEDGERS, corrupt_dfs))


def unreadable_records(spark: SparkSession, source: Source) -> DataFrame:
    """List the corrupt records in the CSV ledgers, with their file, line number and invalid fields."""
    _, corrupt_dfs = _quarantine_corrupt_records(Inputs(spark, source), Store(spark))
    return union_all(
        select_exprs(df, f"{quote(ledger.name)} AS ledger", "*")
        for ledger, df in corrupt_dfs.items()
    )


def figure_feed_problems(spark: SparkSession, source: Source) -> DataFrame:
    """List every data entry error in the manually maintained JSON feeds, with its file, entry and field.

    Covers errors that would fail a job and those that would silently drop or duplicate a figure, such as a misspelt
    field name.
    """
    return Inputs(spark, source).feed_problems()


def intake_ledger_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Build silver from the valid CSV ledger rows, quarantine corrupt records, and return each ledger's receipt.

    Corrupt records and per-file receipts are always written. If the corrupt fraction of any ledger exceeds
    ``tolerance``, the job then fails and leaves all existing silver tables unchanged.
    """
    if not 0 <= tolerance <= 1:
        raise ValueError("tolerance must lie between 0 and 1")
    store = Store(spark, output)
    valid_dfs, corrupt_dfs = _quarantine_corrupt_records(Inputs(spark, source), store)
    file_receipts_df = union_all(
        receipts.build_file_receipts(ledger, valid_dfs[ledger], corrupt_dfs[ledger])
        for ledger in LEDGERS
    )
    ledger_receipts_df = receipts.aggregate_ledger_receipts(
        store.replace(RECEIPTS_TABLE, file_receipts_df)
    )

    if failed_ledgers := receipts.filter_exceeding_tolerance(
        ledger_receipts_df, tolerance
    ).take(len(LEDGERS)):
        error_summary = ", ".join(
            f"{row.unreadable_records} in {row.ledger}"
            for row in sorted(failed_ledgers)
        )
        raise MalformedFileError(
            f"too many unreadable records ({error_summary}); they are listed in {store.folder}/intake"
        )
    raw = {ledger: df.drop("source_file") for ledger, df in valid_dfs.items()}
    layers.publish_silver(
        store,
        {
            ledger: to_mergeable_silver(df, layers.FULL_BUILD_DELIVERY_ID)
            for ledger, df in raw.items()
        },
    )
    return ledger_receipts_df
