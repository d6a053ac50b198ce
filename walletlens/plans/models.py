"""Training jobs for the share models, and scoring jobs that use the stored models without refitting or overwriting them."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from walletlens.domain import CROSS_BORDER, LEDGERS
from walletlens.functions.frames import aggregate, add_columns, select_exprs, union_all
from walletlens.operators import elastic_net, extrapolation, scoring
from walletlens.operators.backtest import backtest
from walletlens.operators.gold import select_ledger_gold
from walletlens.operators.training import build_training_rows
from walletlens.plans.financials import load_panel, reported_panel
from walletlens.plans.layers import (
    build_gold,
    build_silver,
    gold_table,
    load_gold,
    publish_gold,
    windows,
)
from walletlens.session import materialize
from walletlens.sources.inputs import Inputs, Source
from walletlens.sources.store import Store

MODELS_TABLE = "models/share_models"
RANGE_CHECK_TABLE = "predictions/range_check"

_MODEL_TERM_COLUMNS = ("feature_mean", "feature_scale", "coefficient", "intercept")


def build_training_set(inputs: Inputs) -> DataFrame:
    """Build the labelled training set from the raw ledgers without persisting it."""
    return build_training_rows(build_gold(inputs), reported_panel(inputs))


def build_predictions(inputs: Inputs, stored: str | None = None) -> DataFrame:
    """Score all clients with the gold tables and models in the ``stored`` folder, or fit default models if it is unset."""
    if stored:
        return predict_from_store(Store(inputs.spark, stored))
    gold = materialize(build_gold(inputs))
    return scoring.score_portfolio(
        gold, elastic_net.fit_models(build_training_rows(gold, reported_panel(inputs)))
    )


def publish_fitted_models(
    store: Store,
    training_df: DataFrame,
    setting: elastic_net.Hyperparams = elastic_net.DEFAULT_HYPERPARAMS,
) -> DataFrame:
    """Fit models with fixed hyperparameters, write them and the training set in one commit, and return the models."""
    return store.replace_derived(
        MODELS_TABLE, training_df, partial(elastic_net.fit_models, setting=setting)
    )


def publish_tuned_models(
    store: Store, training_df: DataFrame, label: str | None = None
) -> DataFrame:
    """Tune the models, write them and the training set in one commit, and return the models."""
    return store.replace_derived(
        MODELS_TABLE, training_df, elastic_net.tune_models, label
    )


def find_missing_scoring_tables(store: Store) -> list[str]:
    """Return the tables required for scoring (the models and three gold tables) that are missing from the store."""
    return [
        table
        for table in (MODELS_TABLE, *map(gold_table, LEDGERS))
        if not store.has(table)
    ]


def load_scoring_tables(store: Store) -> tuple[DataFrame, DataFrame]:
    """Load the gold tables and models, or raise ``FileNotFoundError`` listing every missing table."""
    if missing := find_missing_scoring_tables(store):
        raise FileNotFoundError(
            f"there is no table {', '.join(missing)} in {store.folder}; run raw_to_portfolio first"
        )
    return load_gold(store), store.read(MODELS_TABLE)


def predict_from_store(store: Store, clients: Sequence[str] | None = None) -> DataFrame:
    """Score all clients, or only those in ``clients``, using the stored gold tables and models."""
    gold, models = load_scoring_tables(store)
    features = (
        gold if clients is None else gold.filter(col("entity_name").isin(list(clients)))
    )
    return scoring.score_portfolio(features, models)


def _build_tuning_report(models: DataFrame) -> DataFrame:
    tuning_columns = ("alpha", "l1_ratio", "r2", "mse", "training_rows", "companies")
    return select_exprs(
        elastic_net.explode_model_terms(models),
        "target",
        "feature_no",
        *tuning_columns,
        *_MODEL_TERM_COLUMNS,
        "log_space",
    )


def share_training_set(spark: SparkSession, source: Source) -> DataFrame:
    """Build the training set for the five share models. The label is the bank's flow divided by the published figure."""
    return build_training_set(Inputs(spark, source))


def latest_client_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the gold rows used for scoring: the latest fiscal year for each client and pillar."""
    return scoring.get_latest_features(build_gold(Inputs(spark, source)))


def standardized_training_set(spark: SparkSession, source: Source) -> DataFrame:
    """Return the training set with standardized features, to help identify high-leverage rows."""
    return elastic_net.standardize(
        materialize(build_training_set(Inputs(spark, source)))
    )


def share_model_fit(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    alpha: float = elastic_net.DEFAULT_HYPERPARAMS.alpha,
    l1_ratio: float = elastic_net.DEFAULT_HYPERPARAMS.l1_ratio,
    through_year: int | None = None,
) -> DataFrame:
    """Fit and save the five models with fixed hyperparameters, on all fiscal years or those up to ``through_year``."""
    training_df = build_training_set(Inputs(spark, source))
    if through_year is not None:
        training_df = training_df.filter(col("fiscal_year") <= through_year)
    models = publish_fitted_models(
        Store(spark, output), training_df, elastic_net.Hyperparams(alpha, l1_ratio)
    )
    return select_exprs(
        elastic_net.explode_model_terms(models),
        "target",
        "feature_no",
        "training_rows",
        *_MODEL_TERM_COLUMNS,
    )


def company_holdout_predictions(spark: SparkSession, source: Source) -> DataFrame:
    """Return out-of-fold predictions from leave-one-company-out cross-validation."""
    training_df = materialize(build_training_set(Inputs(spark, source)))
    return elastic_net.predict_leave_one_company_out(training_df).drop(
        "alpha", "l1_ratio"
    )


def share_model_grid_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the leave-one-company-out error for each target and hyperparameter combination in the search grid."""
    return elastic_net.evaluate_grid(
        materialize(build_training_set(Inputs(spark, source)))
    )


def train_share_models(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Tune the five models with leave-one-company-out cross-validation, refit them on all rows and save them."""
    return _build_tuning_report(
        publish_tuned_models(
            Store(spark, output), build_training_set(Inputs(spark, source))
        )
    )


def train_from_stored(spark: SparkSession, output: str) -> DataFrame:
    """Train as ``train_share_models`` does, using the gold tables and panel stored in ``output``."""
    store = Store(spark, output)
    return _build_tuning_report(
        publish_tuned_models(
            store, build_training_rows(load_gold(store), load_panel(store))
        )
    )


def prepare_scoring(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Write the gold tables and default (untuned) models needed for scoring, overwriting any existing models."""
    inputs = Inputs(spark, source)
    store = Store(spark, output)
    gold = publish_gold(store, build_silver(inputs), windows(inputs))
    return publish_fitted_models(
        store, build_training_rows(gold, reported_panel(inputs))
    )


def score_portfolio(
    spark: SparkSession, output: str, clients: Sequence[str] | None = None
) -> DataFrame:
    """Predict share, wallet and gap for all or selected clients, using the gold tables and models in ``output``."""
    return predict_from_store(Store(spark, output), clients)


def score_prospects(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Score the prospects' what-if figures using the models and gold tables in ``output``."""
    store = Store(spark, output)
    cross_border_gold = select_ledger_gold(load_gold(store), CROSS_BORDER)
    return scoring.score_prospects(
        Inputs(spark, source)["prospects"], store.read(MODELS_TABLE), cross_border_gold
    )


def backtest_stored_models(
    spark: SparkSession, source: Source, output: str
) -> DataFrame:
    """Evaluate the models in ``output`` against current labels to determine whether they need retraining.

    New companies, new years and restated figures are identified by comparison with the stored training set and
    evaluated separately. If ``output`` has the gold tables, they are reused and the ledgers are not read. Nothing is
    refitted or overwritten.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, output)
    models, training_df = store.read_with_source(MODELS_TABLE)
    gold = (
        build_gold(inputs) if find_missing_scoring_tables(store) else load_gold(store)
    )
    return backtest(
        models, training_df, build_training_rows(gold, reported_panel(inputs))
    )


def prediction_range_check(
    spark: SparkSession, source: Source, output: str
) -> DataFrame:
    """Flag client and prospect predictions whose features fall outside the stored models' training range."""
    store = Store(spark, output)
    models, training_df = store.read_with_source(MODELS_TABLE)
    gold = load_gold(store)
    ranges = extrapolation.compute_training_ranges(training_df)
    prospects = scoring.build_prospect_features(
        Inputs(spark, source).optional("prospects"),
        select_ledger_gold(gold, CROSS_BORDER),
    )
    feature_dfs = [
        add_columns(
            scoring.get_latest_features(gold), source="'client'", subject="entity_name"
        ),
        add_columns(prospects, source="'prospect'", subject="string(prospect_id)"),
    ]
    range_checks = store.replace(
        RANGE_CHECK_TABLE,
        extrapolation.check_ranges(union_all(feature_dfs), models, ranges),
    )
    counts = aggregate(
        range_checks,
        ["target", "source"],
        predictions="count(*)",
        extrapolated="count_if(extrapolated)",
    )
    report = {"Training ranges": ranges, "Predictions outside them": counts}
    store.write_report(
        "reports/prediction_ranges", "Predictions beyond the training data", report
    )
    return range_checks
