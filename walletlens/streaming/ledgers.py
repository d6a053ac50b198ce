"""Streaming jobs for the ledgers.

Duplicates can arrive arbitrarily late and late rows must still be counted, so no watermark is set. Instead, the state
store keeps a 32-byte fingerprint of each distinct row.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from walletlens.domain import (
    CLIENT_KEY,
    COMPANY_YEAR_KEY,
    CROSS_BORDER,
    LEDGERS,
    TRAILING_YEAR,
    TRANSACTIONAL,
    Ledger,
    Ledgers,
    Period,
)
from walletlens.functions.frames import aggregate, add_columns, select_exprs, union_all
from walletlens.operators import gold, scoring, spend
from walletlens.operators.cleaning import (
    normalize_currency,
    select_silver_columns,
    union_ledgers,
    with_fingerprint,
)
from walletlens.operators.profiling import check_rows
from walletlens.plans import layers
from walletlens.plans.models import MODELS_TABLE
from walletlens.session import spool
from walletlens.sources.inputs import Inputs, Source
from walletlens.sources.store import Store
from walletlens.streaming.runner import (
    DEFAULT_TRIGGER_CONFIG,
    Pace,
    IncrementalAggregation,
    accumulate_stream,
    append_stream,
    upsert_stream,
)

LIVE_SPEND = "spend/live"
LIVE_QUALITY = "quality/monthly"
LIVE_FEATURES = "predictions/live_features"
LIVE_SCORES = "predictions/live"


def _read_raw_streams(inputs: Inputs, pace: Pace) -> Ledgers:
    return {
        ledger: inputs.stream(ledger.table, pace.files_per_batch) for ledger in LEDGERS
    }


def _deduplicate_ledger_rows(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["ledger", "fingerprint"])


def _build_silver_stream(inputs: Inputs, ledger: Ledger, pace: Pace) -> DataFrame:
    raw_df = inputs.stream(ledger.table, pace.files_per_batch)
    return select_silver_columns(
        with_fingerprint(raw_df).dropDuplicates(["fingerprint"]).drop("fingerprint")
    )


def _build_movement_stream(inputs: Inputs, ledger: Ledger, pace: Pace) -> DataFrame:
    """Stream the movements of each distinct ledger row, projecting first to keep the deduplication shuffle small."""
    silver_df = select_silver_columns(
        with_fingerprint(inputs.stream(ledger.table, pace.files_per_batch))
    )
    return (
        gold.to_row_movements({ledger: silver_df}, "fingerprint")
        .dropDuplicates(["fingerprint"])
        .drop("fingerprint")
    )


def _build_gold_totals(inputs: Inputs, ledger: Ledger) -> IncrementalAggregation:
    """Build the gold aggregation. Batches are summed by day, then joined to the fiscal windows as of stream start."""
    fiscal_windows = spool(layers.windows(inputs))
    return IncrementalAggregation(
        keys=COMPANY_YEAR_KEY,
        of_batch=lambda movements_df: gold.build_incremental_gold(
            gold.assign_fiscal_years(movements_df, fiscal_windows), ledger
        ),
        add_up=lambda partial_dfs: gold.add_up(partial_dfs, ledger),
    )


def stream_silver_ingest(
    spark: SparkSession,
    source: Source,
    output: str,
    ledger: Ledger = TRANSACTIONAL,
    pace: Pace = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Deduplicate a ledger's raw rows as files land and append them to its silver table exactly once."""
    silver_df = _build_silver_stream(Inputs(spark, source), ledger, pace)
    return append_stream(
        silver_df, Store(spark, output), layers.silver_table(ledger), pace
    )


def stream_pillar_spend(
    spark: SparkSession,
    source: Source,
    output: str,
    first_day: date = TRAILING_YEAR.first_day,
    last_day: date = TRAILING_YEAR.last_day,
    pace: Pace = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Maintain spend per client and pillar from ``first_day`` to ``last_day`` across the three ledger streams."""
    cleaned_streams = {
        ledger: with_fingerprint(
            normalize_currency(
                spend.filter_client_rows(raw_df, Period(first_day, last_day))
            )
        )
        for ledger, raw_df in _read_raw_streams(Inputs(spark, source), pace).items()
    }
    keys = [*CLIENT_KEY, "pillar"]
    spend_df = aggregate(
        _deduplicate_ledger_rows(union_ledgers(cleaned_streams)),
        keys,
        **spend.SPEND_MEASURES
    )
    return upsert_stream(spend_df, Store(spark, output), LIVE_SPEND, keys, pace)


def stream_gold_features(
    spark: SparkSession,
    source: Source,
    output: str,
    ledger: Ledger = CROSS_BORDER,
    pace: Pace = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Incrementally update a ledger's gold table, assigning each incoming row to its client's fiscal years."""
    inputs = Inputs(spark, source)
    store = Store(spark, output)
    movements_df = _build_movement_stream(inputs, ledger, pace)
    aggregation = _build_gold_totals(inputs, ledger)
    return accumulate_stream(
        movements_df, store, layers.gold_table(ledger), aggregation, pace
    ).drop("seen_countries")


def stream_ledger_quality(
    spark: SparkSession,
    source: Source,
    output: str,
    pace: Pace = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Track data quality per ledger and booking month: counts of raw rows, duplicates and rows that fail validation."""
    streams = _read_raw_streams(Inputs(spark, source), pace)
    checked_df = union_ledgers(
        {
            ledger: check_rows(with_fingerprint(raw_df), ledger)
            for ledger, raw_df in streams.items()
        }
    )
    df = select_exprs(
        checked_df,
        "ledger",
        "fingerprint",
        booking_month="trunc(date, 'MM')",
        fails="reasons IS NOT NULL",
    )
    # Deduplication needs this shuffle anyway. Both branches reuse the exchange, so each batch is scanned only once.
    # Exchange reuse requires both branches to need the same columns, which count_if on ``fails`` would break.
    df = df.repartition("ledger", "fingerprint")
    # Count every row on arrival and again after deduplication; the difference is the number of duplicates.
    events_df = union_all(
        [
            add_columns(df, is_arrival="true"),
            add_columns(_deduplicate_ledger_rows(df), is_arrival="false"),
        ]
    )
    keys = ["ledger", "booking_month"]
    metrics_df = aggregate(
        events_df,
        keys,
        raw_rows="count_if(is_arrival)",
        duplicate_rows="count_if(is_arrival) - count_if(NOT is_arrival)",
        failing_rows="count(*) FILTER (WHERE is_arrival AND fails)",
    )
    return upsert_stream(metrics_df, Store(spark, output), LIVE_QUALITY, keys, pace)


def stream_live_scores(
    spark: SparkSession,
    source: Source,
    models: str,
    output: str,
    pace: Pace = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Rescore a client's transactional wallet whenever new payments arrive, using the models stored in ``models``."""
    inputs = Inputs(spark, source)
    store = Store(spark, output)
    share_models = Store(spark, models).read(MODELS_TABLE)
    keys = ["entity_name", "target"]

    def rescore_clients(affected_keys_df: DataFrame) -> None:
        features_df = store.read_latest(
            LIVE_FEATURES,
            COMPANY_YEAR_KEY,
            among=affected_keys_df.select("entity_name"),
        )
        store.upsert(
            LIVE_SCORES,
            scoring.score_portfolio(
                gold.union_gold({TRANSACTIONAL: features_df}), share_models
            ),
            keys,
        )

    movements_df = _build_movement_stream(inputs, TRANSACTIONAL, pace)
    aggregation = _build_gold_totals(inputs, TRANSACTIONAL)
    accumulate_stream(
        movements_df, store, LIVE_FEATURES, aggregation, pace, then=rescore_clients
    )
    return store.read_latest(LIVE_SCORES, keys)
