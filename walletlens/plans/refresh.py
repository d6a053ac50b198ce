"""End-to-end pipelines: a full build, and refreshes for new ledger data and new financial disclosures."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from walletlens.domain import LEDGERS, TRAILING_YEAR, Period
from walletlens.functions.frames import add_exists_flag, select_exprs
from walletlens.operators import fiscal, scoring, spend, wallet
from walletlens.operators.training import build_training_rows
from walletlens.plans import financials, layers
from walletlens.plans.benchmark import (
    ANOMALIES_TABLE,
    RANKING_TABLE,
    RANKING_EXPORT,
    WALLET_MODEL_TABLE,
    publish_anomalies,
)
from walletlens.plans.models import (
    MODELS_TABLE,
    publish_tuned_models,
    predict_from_store,
)
from walletlens.plans.reports import publish_yearly_excerpts
from walletlens.plans.spend import SPEND_TABLE
from walletlens.session import spool, run_concurrently
from walletlens.sources.inputs import Inputs, Source
from walletlens.sources.store import Store

PREDICTIONS_TABLE = "predictions/portfolio"
CLIENTS_WITHOUT_CALENDAR_TABLE = "calendar/clients_without_calendar"
PREVIOUS_RANKING_TABLE = "benchmark/previous_ranking"

_LEDGER_INPUTS = tuple(ledger.table for ledger in LEDGERS)
_FIGURE_INPUTS = ("figure_records", "company_registry", "fx_rates")
_OPTIONAL_INPUTS = ("current_extracts", "current_figures", "report_pages")


def raw_to_portfolio(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run the full pipeline from the raw files: panel, silver, gold, tuned models and predictions for all clients.

    Stages are labelled with a fingerprint of the input files. A restart skips stages already completed for the same
    fingerprint, and any change to the input files triggers a full rebuild.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, output)
    inputs.require(*_LEDGER_INPUTS, *_FIGURE_INPUTS)
    fingerprint = inputs.fingerprint(
        *_LEDGER_INPUTS, *_FIGURE_INPUTS, *_OPTIONAL_INPUTS, "fiscal_fallback"
    )

    def is_up_to_date(*tables: str, label: str = fingerprint) -> bool:
        return all(store.has(table, label) for table in tables)

    def build_panel() -> None:
        if not is_up_to_date(financials.PANEL_TABLE, financials.MODELLING_PANEL_TABLE):
            financials.publish_panel(
                inputs, store, financials.build_master_table(inputs), fingerprint
            )

    def build_layers() -> None:
        if not is_up_to_date(*map(layers.silver_table, LEDGERS)):
            layers.publish_silver(store, layers.build_silver(inputs), fingerprint)
        gold_label = f"{layers.get_silver_build_label(store)}-{fingerprint}"
        if not is_up_to_date(*map(layers.gold_table, LEDGERS), label=gold_label):
            layers.publish_gold(
                store,
                layers.load_silver(store),
                spool(layers.windows(inputs)),
                gold_label,
            )

    run_concurrently(spark, build_panel, build_layers)
    if not is_up_to_date(MODELS_TABLE):
        publish_tuned_models(
            store,
            build_training_rows(layers.load_gold(store), financials.load_panel(store)),
            fingerprint,
        )
    if not is_up_to_date(PREDICTIONS_TABLE):
        predictions = predict_from_store(store)
        joined_df = predictions.join(store.read(MODELS_TABLE), "target")
        store.replace(
            PREDICTIONS_TABLE,
            select_exprs(joined_df, *predictions.columns, "alpha", "l1_ratio"),
            fingerprint,
        )
    return store.read(PREDICTIONS_TABLE)


def refresh_predictions(
    spark: SparkSession, source: Source, models: str, output: str | None = None
) -> DataFrame:
    """Rebuild silver and gold from new ledgers, and rescore all clients with the models in the ``models`` folder.

    The models are not retrained. Clients without a fiscal calendar cannot be scored and are written to a separate table.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, output)
    inputs.require(*_LEDGER_INPUTS)
    calendar, (share_models, training_df) = layers.windows(inputs), Store(
        spark, models
    ).read_with_source(MODELS_TABLE)
    silver = layers.publish_silver(store, layers.build_silver(inputs))
    windows = spool(calendar)

    missing_calendar_df = fiscal.clients_without_calendar(silver, windows)
    features, _ = run_concurrently(
        spark,
        lambda: layers.publish_gold(
            store, silver, windows, layers.get_silver_build_label(store)
        ),
        lambda: store.replace(
            CLIENTS_WITHOUT_CALENDAR_TABLE,
            missing_calendar_df,
            counts={"clients": "count(*)"},
        ),
    )
    predictions = scoring.score_portfolio(features, share_models)
    flagged_df = add_exists_flag(
        predictions, training_df, ["entity_name", "target"], "seen_in_training"
    )
    return store.replace(PREDICTIONS_TABLE, flagged_df)


def _publish_ranking(store: Store, figures: DataFrame, panel: DataFrame) -> DataFrame:
    """Rebuild the wallet model, ranking and CSV export from the stored spend, and refresh the anomalies table if it exists."""
    model = wallet.wallet_model(
        spend.pivot_pillar_spend(store.read(SPEND_TABLE)), figures, panel
    )
    ranking = wallet.rank_opportunities(
        store.replace(WALLET_MODEL_TABLE, model, counts=wallet.COVERAGE_COUNTS)
    )
    run_concurrently(
        store.spark,
        lambda: store.replace(RANKING_TABLE, ranking),
        lambda: store.export_csv(RANKING_EXPORT, ranking),
    )
    if store.has(ANOMALIES_TABLE):
        publish_anomalies(store)
    return ranking


def build_benchmark(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    first_day: date = TRAILING_YEAR.first_day,
    last_day: date = TRAILING_YEAR.last_day,
) -> DataFrame:
    """Write the spend for the date range, the wallet model and the ranking as the baseline for ``refresh_benchmark``."""
    inputs = Inputs(spark, source)
    store = Store(spark, output)
    store.replace(
        SPEND_TABLE,
        spend.pillar_spend_long(inputs.ledgers(), Period(first_day, last_day)),
    )
    return _publish_ranking(
        store, financials.current_figures(inputs), financials.reported_panel(inputs)
    )


def refresh_benchmark(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Ingest new disclosures, rebuild all top-down outputs in ``output`` and return the ranking changes.

    The ledgers are not read because the stored spend is still valid. The previous ranking is snapshotted once per
    input fingerprint, so a rerun after an interruption reports the same changes.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, output)
    inputs.require(*_FIGURE_INPUTS, "report_pages")

    def refresh_ranking() -> DataFrame:
        fingerprint = inputs.fingerprint(*_FIGURE_INPUTS, *_OPTIONAL_INPUTS)
        if not store.has(PREVIOUS_RANKING_TABLE, fingerprint):
            store.replace(
                PREVIOUS_RANKING_TABLE, store.read(RANKING_TABLE), fingerprint
            )
        return _publish_ranking(
            store, financials.current_figures(inputs), financials.reported_panel(inputs)
        )

    def refresh_financials() -> None:
        master = store.replace(
            financials.MASTER_TABLE, financials.build_master_table(inputs)
        )
        financials.publish_panel(inputs, store, master)
        financials.export_categories(store, master)

    ranking, _, _ = run_concurrently(
        spark,
        refresh_ranking,
        refresh_financials,
        lambda: publish_yearly_excerpts(inputs, store),
    )
    return wallet.compare_rankings(ranking, store.read(PREVIOUS_RANKING_TABLE))
