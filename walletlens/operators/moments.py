"""Counts, means and covariances of the training rows: the sufficient statistics for a linear model.

Moments are stored in the columns ``n``, ``mean_<a>`` and ``cov_<a>_<b>``, covering the features and the label. A
feature that a target does not have is treated as a constant zero.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from walletlens.functions.frames import aggregate, select_exprs
from walletlens.functions.sql import array
from walletlens.operators.training import FEATURE_COLUMNS
from walletlens.session import materialize

_VARIABLES = (*FEATURE_COLUMNS, "label")
_VARIABLE_PAIRS = tuple(combinations_with_replacement(_VARIABLES, 2))


def compute_moments(
    training: DataFrame,
    keys: Sequence[str] = ("target",),
    prefix: str = "",
    **extra_aggs: str,
) -> DataFrame:
    """Compute the moments and any ``extra_aggs`` per group, avoiding rounding error for constant variables."""
    is_varying = {a: f"min({a}) < max({a})" for a in _VARIABLES}
    moment_aggs = {
        "n": "count(*)",
        **{f"mean_{a}": f"if({is_varying[a]}, avg({a}), min({a}))" for a in _VARIABLES},
        **{
            f"cov_{a}_{b}": f"if({is_varying[a]} AND {is_varying[b]}, covar_pop({a}, {b}), 0D)"
            for a, b in _VARIABLE_PAIRS
        },
    }
    filled = training.fillna(0.0, list(FEATURE_COLUMNS))
    return aggregate(
        filled,
        keys,
        **{prefix + name: expr for name, expr in moment_aggs.items()},
        **extra_aggs,
    )


def compute_overall_moments(training: DataFrame) -> DataFrame:
    """Materialize one row per target with its moments and ``extremes``, the companies with a variable's min or max."""
    extreme_companies = array(
        f"{agg}_by(entity_name, {a})" for a in _VARIABLES for agg in ("min", "max")
    )
    return materialize(
        compute_moments(training, extremes=f"array_distinct({extreme_companies})")
    )


def compute_leave_one_out_moments(training: DataFrame, overall: DataFrame) -> DataFrame:
    """For each target and company, compute the moments over the rows of all other companies.

    Subtracting a company's moments from the ``overall`` moments is numerically stable as long as the min and max of
    every variable remain in the data. The companies with these extremes (at most eight) may dominate the totals, so
    for them the other companies' rows are aggregated directly. Both broadcasts have one row per target.
    """
    is_extreme = "array_contains(extremes, entity_name)"
    fold_keys = f"if({is_extreme}, array_remove(extremes, entity_name), array_append(extremes, entity_name))"
    with_extremes = training.join(broadcast(overall), "target")
    contributions = select_exprs(
        with_extremes, "target", *_VARIABLES, entity_name=f"explode({fold_keys})"
    )
    partial_moments = compute_moments(
        contributions, ["target", "entity_name"], prefix="part_"
    ).join(broadcast(overall), "target")
    fold_exprs = {
        name: f"if({is_extreme}, part_{name}, {remainder})"
        for name, remainder in _subtract_moments_exprs().items()
    }
    return select_exprs(partial_moments, "target", "entity_name", **fold_exprs)


def _subtract_moments_exprs() -> dict[str, str]:
    """Return SQL expressions for the moments after excluding the rows summarized by the ``part_`` columns."""
    remaining_n = "(n - part_n)"

    def mean_delta(a: str) -> str:
        return f"(part_mean_{a} - mean_{a})"

    def covariance(a: str, b: str) -> str:
        return f"(n * cov_{a}_{b} - part_n * (part_cov_{a}_{b} + {mean_delta(a)} * {mean_delta(b)} * n / {remaining_n})) / {remaining_n}"

    return {
        "n": remaining_n,
        **{
            f"mean_{a}": f"mean_{a} - {mean_delta(a)} * part_n / {remaining_n}"
            for a in _VARIABLES
        },
        **{f"cov_{a}_{b}": covariance(a, b) for a, b in _VARIABLE_PAIRS},
    }
