"""Backtest saved models against labels that have arrived since training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from walletlens.domain import COMPANY_YEAR_KEY
from walletlens.functions.frames import (
    aggregate,
    add_columns,
    add_exists_flag,
    select_exprs,
)
from walletlens.functions.sql import case_when
from walletlens.operators.scoring import prediction_expr
from walletlens.operators.training import FEATURE_COLUMNS

# Relative tolerance within which a difference is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-9

_ROW_KEY = ["target", *COMPANY_YEAR_KEY]
_VALUE_COLUMNS = (*FEATURE_COLUMNS, "label")


def with_novelty(labelled_df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Add a ``novelty`` column that classifies each labelled row against its target's training data.

    Values are ``trained_on`` (unchanged since training), ``restated`` (a feature or the label has changed),
    ``new_year`` (an unseen year of a known company) and ``new_company`` (an unseen company).
    """
    training_values_df = select_exprs(
        training_df, *_ROW_KEY, seen=f"struct({', '.join(_VALUE_COLUMNS)})"
    )
    joined_df = add_exists_flag(
        labelled_df, training_df, ["target", "entity_name"], "is_known"
    ).join(training_values_df, _ROW_KEY, "left")
    is_restated = " OR ".join(
        f"abs({column} - seen.{column}) > {_ROUNDING_TOLERANCE} * abs({column})"
        for column in _VALUE_COLUMNS
    )
    novelty_cases = {
        "NOT is_known": "'new_company'",
        "seen IS NULL": "'new_year'",
        is_restated: "'restated'",
    }
    return select_exprs(
        joined_df,
        *labelled_df.columns,
        novelty=case_when(novelty_cases, otherwise="'trained_on'"),
    )


def backtest(
    models_df: DataFrame, training_df: DataFrame, labelled_df: DataFrame
) -> DataFrame:
    """Compute error metrics per ``target`` and ``novelty``, on the scale of the labels.

    A positive ``bias`` means that shares are overestimated, and so gaps underestimated. ``baseline_mse`` is the MSE of
    always predicting the mean training label, and ``skill`` is the relative improvement on it: at or below 0 the model
    is no better than the baseline. A target that has labels but no model keeps its counts, with null error metrics.
    """
    # There is one model row per target, so the broadcast has at most five rows.
    joined_df = with_novelty(labelled_df, training_df).join(
        broadcast(models_df), "target", "left"
    )
    metrics_df = aggregate(
        add_columns(joined_df, error=f"{prediction_expr()} - label"),
        ["target", "novelty"],
        labelled_rows="count(*)",
        companies="count(DISTINCT entity_name)",
        bias="avg(error)",
        mse="avg(error * error)",
        baseline_mse="avg((intercept - label) * (intercept - label))",
    )
    return add_columns(metrics_df, skill="1 - try_divide(mse, baseline_mse)")
