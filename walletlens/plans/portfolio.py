"""Jobs that build reporting tables for bankers from the predictions.

Set ``stored`` to a training job's output folder to reuse its gold tables and models. Otherwise, default models are fitted.
"""

from pyspark.sql import DataFrame, SparkSession

from walletlens.functions.frames import add_exists_flag, select_exprs
from walletlens.operators import narratives, portfolio
from walletlens.operators.anomalies import FINDING_SCHEMA, with_client_anomalies
from walletlens.operators.identity import get_distinct_client_names
from walletlens.operators.notes import split_sections
from walletlens.operators.spend import get_active_clients
from walletlens.plans.benchmark import ANOMALIES_TABLE, build_model
from walletlens.plans.models import (
    build_predictions,
    find_missing_scoring_tables,
    score_prospects,
)
from walletlens.session import materialize, run_concurrently
from walletlens.sources.inputs import Inputs, Source
from walletlens.sources.store import Store

DASHBOARD_PREDICTIONS_TABLE = "dashboard/predictions"
LIVE_PORTFOLIO_TABLE = "dashboard/live_portfolio"


def predicted_opportunities(
    spark: SparkSession, source: Source, stored: str | None = None
) -> DataFrame:
    """Sum each client's predicted wallet and gap across its computable targets."""
    return portfolio.aggregate_opportunities(
        build_predictions(Inputs(spark, source), stored)
    )


def top_predicted_opportunities(
    spark: SparkSession, source: Source, count: int = 5, stored: str | None = None
) -> DataFrame:
    """Return the top ``count`` clients by predicted gap."""
    top_clients = portfolio.get_top_opportunities(
        predicted_opportunities(spark, source, stored), count
    )
    return select_exprs(
        top_clients,
        "opportunity_rank",
        "entity_name",
        "total_gap_zar_m",
        "predicted_share_pct",
    )


def live_portfolio(
    spark: SparkSession, source: Source, stored: str | None = None
) -> DataFrame:
    """Return one row per current client with its predicted share and gap, both blended and per pillar."""
    return portfolio.build_live_portfolio(
        build_predictions(Inputs(spark, source), stored)
    )


def whitespace_matrix(
    spark: SparkSession, source: Source, stored: str | None = None
) -> DataFrame:
    """Build the client-by-pillar matrix of uncaptured wallet share for the opportunity heat map."""
    return portfolio.whitespace_matrix(live_portfolio(spark, source, stored))


def recommend_pillar(
    spark: SparkSession, source: Source, stored: str | None = None
) -> DataFrame:
    """Recommend the pillar with the largest predicted gap for each client."""
    return portfolio.recommend_pillar(build_predictions(Inputs(spark, source), stored))


def explain_gap(
    spark: SparkSession, source: Source, stored: str | None = None
) -> DataFrame:
    """Identify the target that drives each client's predicted gap, and flag whether the client has a benchmark."""
    inputs = Inputs(spark, source)
    breakdown = portfolio.compute_gap_breakdown(build_predictions(inputs, stored))
    return add_exists_flag(
        breakdown,
        get_active_clients(inputs.ledgers()),
        ["entity_name"],
        "has_benchmark",
    )


def prediction_narratives(
    spark: SparkSession, source: Source, stored: str | None = None
) -> DataFrame:
    """Generate a short text summary of the predictions for each client in the ledgers."""
    inputs = Inputs(spark, source)
    return narratives.describe_predictions(
        get_distinct_client_names(inputs.ledgers()), build_predictions(inputs, stored)
    )


def prospect_narratives(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Score each prospect with the models in ``output`` and generate a short text summary of its predictions."""
    prospects = select_exprs(
        Inputs(spark, source)["prospects"], "prospect_id", "entity_name"
    )
    return narratives.describe_predictions(
        prospects, score_prospects(spark, source, output), key="prospect_id"
    )


def build_predictions_and_benchmark(
    inputs: Inputs, stored: str | None
) -> list[DataFrame]:
    """Materialize the predictions and the top-down wallet model concurrently."""
    return run_concurrently(
        inputs.spark,
        lambda: materialize(build_predictions(inputs, stored)),
        lambda: materialize(build_model(inputs)),
    )


def client_summary(
    spark: SparkSession, source: Source, stored: str | None = None
) -> DataFrame:
    """Join each current client's predicted gap with its top-down benchmark and latest briefing note."""
    inputs = Inputs(spark, source)
    predictions, model = build_predictions_and_benchmark(inputs, stored)
    return narratives.client_summary(
        predictions, model, split_sections(inputs.optional("analyst_notes"))
    )


def estimate_cross_check(
    spark: SparkSession, source: Source, stored: str | None = None
) -> DataFrame:
    """Compare the ML prediction with the top-down estimate for each client and pillar."""
    predictions, model = build_predictions_and_benchmark(Inputs(spark, source), stored)
    return portfolio.estimate_cross_check(
        portfolio.build_live_portfolio(predictions), model
    )


def portfolio_dashboard(
    spark: SparkSession, source: Source, output: str | None = None, count: int = 10
) -> DataFrame:
    """Write the executive dashboard tables from a single set of predictions and return the headline figures.

    If ``output`` already has gold tables and models, they are used instead of a default fit to keep its tables
    consistent. Client anomalies are included if present in ``output``, and briefing notes if present in ``source``.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, output)
    stored = None if find_missing_scoring_tables(store) else store.folder
    predictions, model = run_concurrently(
        spark,
        lambda: store.replace(
            DASHBOARD_PREDICTIONS_TABLE, build_predictions(inputs, stored)
        ),
        lambda: materialize(build_model(inputs)),
    )
    return publish_dashboard(inputs, store, predictions, model, count)


def publish_dashboard(
    inputs: Inputs, store: Store, predictions: DataFrame, model: DataFrame, count: int
) -> DataFrame:
    """Overwrite the dashboard tables using the stored predictions and the wallet model, and return the headline figures."""
    clients = store.replace(
        LIVE_PORTFOLIO_TABLE, portfolio.build_live_portfolio(predictions)
    )
    client_anomalies = with_client_anomalies(
        clients.selectExpr("entity_name"),
        store.read_or_empty(ANOMALIES_TABLE, FINDING_SCHEMA),
    )
    notes = select_exprs(
        narratives.with_benchmarks(
            client_anomalies, model, split_sections(inputs.optional("analyst_notes"))
        ),
        "entity_name",
        "anomaly_count",
        "has_benchmark",
        "blended_share_pct",
        "top_down_reliability",
        "briefing_note",
    )
    headline = portfolio.compute_headline_figures(clients, predictions, model)
    stored_headline, *_ = run_concurrently(
        store.spark,
        lambda: store.replace("dashboard/headline", headline),
        lambda: store.replace(
            "dashboard/whitespace", portfolio.whitespace_matrix(clients)
        ),
        lambda: store.replace(
            "dashboard/largest_gaps", portfolio.get_top_opportunities(clients, count)
        ),
        lambda: store.replace("dashboard/client_notes", notes),
    )
    return stored_headline
