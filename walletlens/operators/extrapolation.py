"""Flag predictions whose features fall outside the range of the training data."""

from pyspark.sql import DataFrame

from walletlens.functions.frames import aggregate, add_columns, select_exprs
from walletlens.functions.sql import case_when, double_literal, quote
from walletlens.functions.text import concat_non_null
from walletlens.operators.scoring import score_activity
from walletlens.operators.training import FEATURE_COLUMNS

# An excess below this many standard deviations is treated as rounding error.
EXCESS_TOLERANCE = 1e-6

_RANGE_AGGREGATES = {
    f"{agg}_{x}": f"{agg}({x})" for x in FEATURE_COLUMNS for agg in ("min", "max")
}


def compute_training_ranges(training: DataFrame) -> DataFrame:
    """Compute the minimum and maximum of each feature per target."""
    return aggregate(training, ["target"], **_RANGE_AGGREGATES)


def check_ranges(
    activity: DataFrame, models: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Score the activity of each ``source`` and ``subject``, and report how far its features are out of range.

    A feature's excess is its distance from the training range divided by the model's scale for that feature. Values
    are not clipped.
    """
    passthrough_columns = [
        "source",
        "subject",
        "target",
        "feature_scales",
        *FEATURE_COLUMNS,
        *_RANGE_AGGREGATES,
    ]
    excess_exprs, direction_exprs = {}, []
    for i, x in enumerate(FEATURE_COLUMNS):
        distance = f"greatest(min_{x} - {x}, {x} - max_{x}) / get(feature_scales, {i})"
        excess_exprs[f"excess_{x}"] = (
            f"if({distance} >= {double_literal(EXCESS_TOLERANCE)}, {distance}, 0D)"
        )
        direction_exprs.append(
            case_when(
                {f"excess_{x} = 0": "NULL", f"{x} > max_{x}": quote(f"{x} high")},
                quote(f"{x} low"),
            )
        )
    max_excess = f"greatest({', '.join(excess_exprs)})"
    return select_exprs(
        add_columns(
            score_activity(
                activity, models.join(ranges, "target"), passthrough_columns
            ),
            **excess_exprs,
        ),
        "source",
        "subject",
        "target",
        "predicted_share_pct",
        "predicted_gap_zar_m",
        extrapolated=f"{max_excess} > 0",
        outside_features=concat_non_null(", ", *direction_exprs),
        largest_excess=max_excess,
    )
