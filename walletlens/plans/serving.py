"""Serve the dashboard and answers to bankers' questions from the outputs of a previous run."""

from pyspark.sql import DataFrame, SparkSession

from walletlens.functions.frames import select_exprs, union_all
from walletlens.operators.scoring import score_portfolio
from walletlens.operators.wallet import MODEL_SCHEMA
from walletlens.plans import portfolio
from walletlens.plans.benchmark import WALLET_MODEL_TABLE
from walletlens.plans.models import load_scoring_tables
from walletlens.plans.questions import label_stored_questions, publish_answers
from walletlens.session import run_concurrently
from walletlens.sources.inputs import Inputs, Source
from walletlens.sources.store import Store

SERVED_TABLE = "dashboard/served"


def serve_stored_portfolio(
    spark: SparkSession, source: Source, output: str, count: int = 10
) -> DataFrame:
    """Publish the dashboard and answers from the gold table and models in ``output``, without retraining.

    No ledger is read: ``source`` supplies only the questions and the briefing notes. A stored wallet model and its
    anomalies are used if present. All outputs derive from one set of predictions, and each run overwrites all published
    tables. Returns the union of the headline, clients, answers and model hyperparameters, labelled by ``section``.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, output)
    gold, models = load_scoring_tables(store)
    predictions, labelled_questions = run_concurrently(
        spark,
        lambda: store.replace(
            portfolio.DASHBOARD_PREDICTIONS_TABLE, score_portfolio(gold, models)
        ),
        lambda: label_stored_questions(inputs, store),
    )
    wallet_model = store.read_or_empty(WALLET_MODEL_TABLE, MODEL_SCHEMA)
    headline, answers = run_concurrently(
        spark,
        lambda: portfolio.publish_dashboard(
            inputs, store, predictions, wallet_model, count
        ),
        lambda: publish_answers(store, labelled_questions, predictions),
    )
    clients = store.read(portfolio.LIVE_PORTFOLIO_TABLE)
    gap_alias = {"amount_zar_m": "total_gap_zar_m"}
    sections = [
        select_exprs(
            headline,
            section="'headline'",
            subject="'portfolio'",
            share_pct="avg_share_pct",
            **gap_alias
        ),
        select_exprs(
            clients,
            section="'client'",
            subject="entity_name",
            share_pct="blended_share_pct",
            **gap_alias
        ),
        select_exprs(
            answers,
            "amount_zar_m",
            "finding",
            section="'answer'",
            subject="string(question_id)",
        ),
        select_exprs(models, "alpha", "l1_ratio", section="'model'", subject="target"),
    ]
    return store.replace(SERVED_TABLE, union_all(sections))
