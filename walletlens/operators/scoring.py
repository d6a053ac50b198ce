"""Predict share, wallet and gap from a client's internal bank activity, using already trained models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from walletlens.domain import TARGETS, Target
from walletlens.functions.frames import (
    add_columns,
    top_n_per_group,
    select_exprs,
    explode_variants,
)
from walletlens.functions.sql import double_literal, quote
from walletlens.operators.quantiles import exact_quantiles
from walletlens.operators.training import FEATURE_COLUMNS, feature_exprs


def get_latest_features(gold: DataFrame) -> DataFrame:
    """Return the gold row with the latest fiscal year for each client and pillar."""
    return top_n_per_group(gold, ["entity_name", "pillar"], "fiscal_year DESC")


def score_portfolio(gold: DataFrame, models: DataFrame) -> DataFrame:
    """Return one prediction per client and target, using the client's latest year in that target's pillar."""
    return score_activity(
        get_latest_features(gold), models, ["entity_name", "target", "fiscal_year"]
    )


def score_prospects(
    prospects: DataFrame, models: DataFrame, cross_border_gold: DataFrame
) -> DataFrame:
    """Return one prediction per prospect and target for which the required features are available."""
    activity = build_prospect_features(prospects, cross_border_gold)
    return score_activity(activity, models, ["prospect_id", "target", "entity_name"])


def build_prospect_features(
    prospects: DataFrame, cross_border_gold: DataFrame
) -> DataFrame:
    """Map prospect figures to the column names of the gold measures.

    Missing cross-border payment and country counts are imputed with the medians of existing clients.
    """
    median_txn_count, median_country_count = exact_quantiles(
        cross_border_gold, ["txn_count", "n_countries"], 0.5
    )
    return select_exprs(
        prospects,
        "prospect_id",
        "entity_name",
        "collections",
        "supplier_payments",
        "cross_border_inflows",
        bank_trade_receivables="trade_receivables",
        bank_trade_payables="trade_payables",
        txn_count=f"coalesce(txn_count, {double_literal(median_txn_count)})",
        n_countries=f"coalesce(n_countries, {double_literal(median_country_count)})",
    )


def prediction_expr() -> str:
    """Return SQL for the linear prediction, on the label scale, of a row holding model parameters and features."""
    terms = (
        f"if({i} < size(features), coefficients[{i}] * (({x} - feature_means[{i}]) / feature_scales[{i}]), 0D)"
        for i, x in enumerate(FEATURE_COLUMNS)
    )
    return f"(intercept + ({' + '.join(terms)}))"


def score_activity(
    activity: DataFrame, models: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Score each row of gold measures for every target that has a model and no null features.

    The wallet is the bank's internal flow divided by the predicted share, so it is null unless the share is positive.
    ``keep_columns`` may include activity columns, model columns, ``target``, and the features ``x1`` to ``x3``.
    """

    def target_exprs(target: Target) -> dict[str, str]:
        has_all_features = " AND ".join(
            f"{feature} IS NOT NULL" for feature in target.features
        )
        return {
            "target": f"if({has_all_features}, {quote(target.name)}, NULL)",
            "pillar": f"{target.pillar}",
            "internal_zar": target.flow,
            **feature_exprs(target),
        }

    targets = [
        target for target in TARGETS if set(target.features) <= set(activity.columns)
    ]
    feature_rows = explode_variants(
        activity,
        [column for column in keep_columns if column in activity.columns],
        map(target_exprs, targets),
    )
    # There is one model row per target, so the broadcast has at most five rows.
    scored = add_columns(
        feature_rows.join(broadcast(models), "target"),
        response=prediction_expr(),
        share="if(log_space, exp(response), response)",
    )
    return select_exprs(
        scored,
        *keep_columns,
        "pillar",
        "internal_zar",
        predicted_share_pct="share * 100",
        predicted_total_wallet_zar_m="if(share > 0, internal_zar / share / 1e6, NULL)",
        predicted_gap_zar_m="predicted_total_wallet_zar_m - internal_zar / 1e6",
    )
