"""Elastic-net regression and leave-one-company-out cross-validation using aggregations and column expressions.

On standardised features z, a model minimises

    sum((label - b - z.w)^2) / 2n + alpha * l1_ratio * sum(|w|) + alpha * (1 - l1_ratio) * sum(w^2) / 2

(Zou and Hastie, 2005). The objective depends on the data only through its moments, so each model, whether a full fit
or a leave-one-out fold, is a single row solved in closed form. Nothing is collected to the driver, and no iteration is
needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from walletlens.domain import COMPANY_YEAR_KEY, TARGETS
from walletlens.functions.frames import (
    aggregate,
    add_columns,
    top_n_per_group,
    select_exprs,
    explode_variants,
)
from walletlens.functions.sql import array, case_when, double_literal, is_in, quote
from walletlens.operators.moments import (
    compute_moments,
    compute_leave_one_out_moments,
    compute_overall_moments,
)
from walletlens.operators.training import FEATURE_COLUMNS


@dataclass(frozen=True)
class Hyperparams:
    """Regularisation strength (``alpha``) and the L1 share of the penalty (``l1_ratio``)."""

    alpha: float
    l1_ratio: float

    def __post_init__(self) -> None:
        if self.alpha <= 0 or not 0 <= self.l1_ratio < 1:
            raise ValueError(
                "the minimum is unique only for alpha > 0 and 0 <= l1_ratio < 1"
            )


# Hyperparameter search grid. The default is its midpoint.
ALPHAS = (0.00001, 0.0001, 0.001, 0.01, 0.1)
L1_RATIOS = (0.1, 0.25, 0.5, 0.75, 0.9)
SEARCH_GRID = tuple(
    Hyperparams(alpha, l1_ratio) for alpha, l1_ratio in product(ALPHAS, L1_RATIOS)
)
DEFAULT_HYPERPARAMS = Hyperparams(alpha=0.001, l1_ratio=0.5)


def standardize(training: DataFrame) -> DataFrame:
    """Add ``z1`` to ``z3``, the features standardised with the same mean and scale as their target's model."""
    z_scores = {
        f"z{i}": f"({x} - mean_{x}) / {_scale_expr(x)}"
        for i, x in enumerate(FEATURE_COLUMNS, start=1)
    }
    # Safe to broadcast: one row for each of the five targets.
    return select_exprs(
        training.join(broadcast(compute_moments(training)), "target"),
        *training.columns,
        **z_scores,
    )


def fit_models(
    training: DataFrame, setting: Hyperparams = DEFAULT_HYPERPARAMS
) -> DataFrame:
    """Fit one model per target on all of its rows with the given hyperparameters."""
    return _to_model_rows(
        solve_coefficients(cross_join_hyperparams(compute_moments(training), [setting]))
    )


def tune_models(
    training: DataFrame, grid: Sequence[Hyperparams] = SEARCH_GRID
) -> DataFrame:
    """Grid-search each target with at least two companies; return the refitted best model and its validation scores."""
    overall_moments = compute_overall_moments(training)
    best_params = select_best_hyperparams(
        _compute_pooled_scores(_predict_held_out(training, overall_moments, grid))
    )
    company_counts = aggregate(
        training, ["target"], companies="count(DISTINCT entity_name)"
    )
    return _to_model_rows(
        solve_coefficients(
            best_params.join(overall_moments, "target").join(company_counts, "target")
        ),
        "r2",
        "mse",
        "companies",
    )


def predict_leave_one_company_out(
    training: DataFrame, settings: Sequence[Hyperparams] = (DEFAULT_HYPERPARAMS,)
) -> DataFrame:
    """Predict each training row at each setting, holding the row's company out of both scaling and fitting.

    ``training`` is scanned several times, so materialize it first.
    """
    return _predict_held_out(training, compute_overall_moments(training), settings)


def evaluate_grid(
    training: DataFrame, grid: Sequence[Hyperparams] = SEARCH_GRID
) -> DataFrame:
    """Compute the out-of-fold MSE and R-squared per target and grid point, pooled over all companies."""
    return _compute_pooled_scores(predict_leave_one_company_out(training, grid))


def _predict_held_out(
    training: DataFrame, overall_moments: DataFrame, settings: Sequence[Hyperparams]
) -> DataFrame:
    # A company has one row per year. Collect them into an array on its fold so that the fold is solved only once.
    year_struct = f"struct(fiscal_year, label, {', '.join(FEATURE_COLUMNS)})"
    companies = aggregate(
        training, ["target", "entity_name"], years=f"collect_list({year_struct})"
    )
    folds = companies.join(
        compute_leave_one_out_moments(training, overall_moments),
        ["target", "entity_name"],
    )
    solved = solve_coefficients(cross_join_hyperparams(folds, settings)).selectExpr(
        "*", "inline(years)"
    )
    weighted_sum = " + ".join(
        f"coalesce(w_{x} * ({x} - mean_{x}) / scale_{x}, 0D)" for x in FEATURE_COLUMNS
    )
    return select_exprs(
        solved,
        "target",
        *COMPANY_YEAR_KEY,
        "alpha",
        "l1_ratio",
        "label",
        prediction=f"mean_label + {weighted_sum}",
    )


def _compute_pooled_scores(predictions: DataFrame) -> DataFrame:
    mse = "avg((label - prediction) * (label - prediction))"
    r2 = case_when(
        {
            "min(label) < max(label)": f"1 - try_divide({mse}, var_pop(label))",
            f"{mse} = 0": "1D",
        },
        otherwise="0D",
    )
    return aggregate(
        predictions,
        ["target", "alpha", "l1_ratio"],
        scored_rows="count(*)",
        mse=mse,
        r2=r2,
    )


def select_best_hyperparams(scores: DataFrame) -> DataFrame:
    """Select each target's grid point with the highest R-squared. Ties within rounding error go to the weaker penalty."""
    return top_n_per_group(scores, ["target"], "round(r2, 12) DESC, alpha, l1_ratio")


def explode_model_terms(models: DataFrame) -> DataFrame:
    """Explode each model into one row per feature, with a 1-based ``feature_no``."""
    return add_columns(
        models.selectExpr("*", "posexplode(features) AS (place, feature)"),
        feature_no="place + 1",
        feature_mean="feature_means[place]",
        feature_scale="feature_scales[place]",
        coefficient="coefficients[place]",
    )


def cross_join_hyperparams(df: DataFrame, settings: Sequence[Hyperparams]) -> DataFrame:
    """Repeat every row once per hyperparameter setting, adding ``alpha`` and ``l1_ratio``."""
    return explode_variants(
        df,
        ["*"],
        (
            {"alpha": double_literal(s.alpha), "l1_ratio": double_literal(s.l1_ratio)}
            for s in settings
        ),
    )


def solve_coefficients(moments: DataFrame) -> DataFrame:
    """Add the scales ``scale_x*`` and the exact coefficients ``w_x*`` to rows of moments and hyperparameters.

    Once the coefficient signs are known, the minimiser is the solution of a linear system. The right-hand side ``c``
    holds the covariances of the standardised features with the label. The matrix has the feature correlations ``g``
    off the diagonal and ``d`` on it.
    """
    system_exprs = {
        **{f"scale_{x}": _scale_expr(x) for x in FEATURE_COLUMNS},
        **{f"c{j}": f"cov_x{j}_label / scale_x{j}" for j in (1, 2, 3)},
        **{
            f"g{j}{k}": f"cov_x{j}_x{k} / (scale_x{j} * scale_x{k})"
            for j, k in combinations((1, 2, 3), 2)
        },
        "l1": "alpha * l1_ratio",
        "d": "1 + alpha * (1 - l1_ratio)",
    }
    return add_columns(
        moments,
        **system_exprs,
        **_coefficient_sign_exprs(),
        **_gaussian_elimination_exprs(),
    )


def _scale_expr(feature: str) -> str:
    """Build SQL for the population standard deviation, or 1 for a constant feature."""
    return f"if(cov_{feature}_{feature} > 0, sqrt(cov_{feature}_{feature}), 1D)"


def _soft_threshold_expr(covariance: str) -> str:
    """Build SQL that soft-thresholds ``covariance``, shrinking it towards zero by the L1 penalty."""
    return f"(greatest({covariance} - l1, 0D) + least({covariance} + l1, 0D))"


def _coefficient_sign_exprs() -> dict[str, str]:
    """Build the expressions that derive ``sign1`` and ``sign2``, the signs of the first two coefficients.

    Because the objective is convex, a coefficient has the sign of its feature's soft-thresholded covariance with the
    residual of a fit on the other features. So x3 is fitted alone, then paired with x1 and with x2, and each pair gives
    the sign for the omitted feature.
    """
    exprs = {"w3_alone": f"{_soft_threshold_expr('c3')} / d"}
    for j in (1, 2):
        sign_col = f"pair_sign{j}"
        rhs_col = f"pair_pull{j}"
        corr_col = f"pair_link{j}"
        exprs |= {
            sign_col: f"sign({_soft_threshold_expr(f'c{j} - g{j}3 * w3_alone')})",
            rhs_col: f"abs({sign_col}) * (c{j} - l1 * {sign_col})",
            corr_col: f"abs({sign_col}) * g{j}3",
            f"w3_beside{j}": f"{_soft_threshold_expr(f'c3 - {corr_col} * {rhs_col} / d')} / (d - {corr_col} * {corr_col} / d)",
            f"w{j}_beside3": f"({rhs_col} - {corr_col} * w3_beside{j}) / d",
        }
    return exprs | {
        "sign1": f"sign({_soft_threshold_expr('c1 - g12 * w2_beside3 - g13 * w3_beside2')})",
        "sign2": f"sign({_soft_threshold_expr('c2 - g12 * w1_beside3 - g23 * w3_beside1')})",
    }


def _gaussian_elimination_exprs() -> dict[str, str]:
    """Build expressions that eliminate x1 and x2 (each dropped if its sign is 0), soft-threshold x3 and back-substitute."""
    return {
        "pull1": "abs(sign1) * (c1 - l1 * sign1)",
        "link12": "abs(sign1 * sign2) * g12",
        "link13": "abs(sign1) * g13",
        "pull2": "abs(sign2) * (c2 - l1 * sign2) - link12 * pull1 / d",
        "link23": "abs(sign2) * g23 - link12 * link13 / d",
        "pivot2": "d - link12 * link12 / d",
        "pull3": "c3 - link13 * pull1 / d - link23 * pull2 / pivot2",
        "w_x3": f"{_soft_threshold_expr('pull3')} / (d - link13 * link13 / d - link23 * link23 / pivot2)",
        "w_x2": "(pull2 - link23 * w_x3) / pivot2",
        "w_x1": "(pull1 - link12 * w_x2 - link13 * w_x3) / d",
    }


def _to_model_rows(solved: DataFrame, *extra_columns: str) -> DataFrame:
    """Project to the stored model schema: hyperparameters, and ordered features with their scalers and coefficients."""

    def feature_array_expr(template: str) -> str:
        return f"slice({array(template.format(x) for x in FEATURE_COLUMNS)}, 1, size(features))"

    return select_exprs(
        solved,
        "target",
        "alpha",
        "l1_ratio",
        *extra_columns,
        training_rows="n",
        log_space=is_in(
            "target", (target.name for target in TARGETS if target.log_space)
        ),
        features=case_when(
            {
                f"target = {quote(target.name)}": array(map(quote, target.features))
                for target in TARGETS
            }
        ),
        feature_means=feature_array_expr("mean_{}"),
        feature_scales=feature_array_expr("scale_{}"),
        coefficients=feature_array_expr("w_{} + 0D"),
        intercept="mean_label",
    )
