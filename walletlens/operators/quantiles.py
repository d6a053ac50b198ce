"""Compute exact quantiles by iterative histogram refinement, without sorting or shuffling the values.

Each pass builds a histogram and keeps only the bucket containing the target rank. The first pass uses logarithmic
buckets, so the value range need not be known; later passes split the selected bucket into equal-width buckets. A double
has 53 bits of precision, so any input converges within five passes, and most within one or two. All columns are
processed in the same passes, and duplicate values add no cost.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from walletlens.functions.frames import aggregate, add_columns, explode_variants
from walletlens.functions.sql import double_literal

# Each pass collects one row per non-empty bucket to the driver. These limit the rows per power of two and per bracket.
BUCKETS_PER_OCTAVE = 16
BUCKETS_PER_BRACKET = 1 << 13


@dataclass(frozen=True)
class _Bracket:
    """A range from ``low`` to ``high`` holding ``size`` values of a column, with the target at zero-based ``rank``."""

    column: str
    rank: int
    low: float
    high: float
    size: int

    @classmethod
    def among(cls, buckets: Sequence[Row], column: str, rank: int) -> "_Bracket":
        """Return the bracket for the bucket containing ``rank``. ``buckets`` must be sorted in ascending order."""
        for bucket in buckets:
            if rank < bucket.size:
                return cls(column, rank, bucket.low, bucket.high, bucket.size)
            rank -= bucket.size
        raise ValueError(f"the values of {column} changed between two passes")

    @property
    def value(self) -> float | None:
        """The target value if it is known to equal one of the bounds, otherwise ``None``."""
        if self.rank == 0 or self.low == self.high:
            return self.low
        return self.high if self.rank == self.size - 1 else None

    @property
    def finer_bucket(self) -> str:
        """SQL expression for a value's equal-width bucket index within the bracket, or null if it is out of range."""
        value = f"double({self.column})"
        low = double_literal(self.low)
        high = double_literal(self.high)
        bucket_index = (
            f"floor(({value} - {low}) / ({high} - {low}) * {BUCKETS_PER_BRACKET})"
        )
        return f"IF({value} BETWEEN {low} AND {high}, {bucket_index}, NULL)"


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probability: float
) -> list[float | None]:
    """Return each column's linearly interpolated quantile, ignoring nulls and NaN, or ``None`` if no values remain.

    ``df`` may be scanned several times, so it should be materialized first.
    """
    histograms = _compute_histograms(
        df, [(column, _log_bucket_expr(column)) for column in columns]
    )
    positions, brackets = {}, {}
    for column, buckets in zip(columns, histograms):
        if buckets:
            positions[column] = probability * (
                sum(bucket.size for bucket in buckets) - 1
            )
            for rank in (math.floor(positions[column]), math.ceil(positions[column])):
                brackets[column, rank] = _Bracket.among(buckets, column, rank)

    while unresolved := {
        key: bracket for key, bracket in brackets.items() if bracket.value is None
    }:
        histograms = _compute_histograms(
            df,
            [(bracket.column, bracket.finer_bucket) for bracket in unresolved.values()],
        )
        for (key, bracket), buckets in zip(unresolved.items(), histograms):
            brackets[key] = _Bracket.among(buckets, bracket.column, bracket.rank)

    def interpolate(column: str, position: float) -> float:
        lower, upper = (
            brackets[column, round_fn(position)].value
            for round_fn in (math.floor, math.ceil)
        )
        return lower if lower == upper else lower + (upper - lower) * (position % 1)

    return [
        interpolate(column, positions[column]) if column in positions else None
        for column in columns
    ]


def _log_bucket_expr(column: str) -> str:
    log_magnitude = f"coalesce(log2(abs(double({column}))), 0)"
    return f"IF(NOT isnan(double({column})) AND {column} IS NOT NULL, floor({log_magnitude} * {BUCKETS_PER_OCTAVE}), NULL)"


def _compute_histograms(
    df: DataFrame, requests: Sequence[tuple[str, str]]
) -> list[list[Row]]:
    """Compute a histogram for each (column, bucket expression) pair in a single pass.

    Each histogram is a sorted list of buckets with ``low``, ``high`` and ``size`` fields.
    """
    variants = (
        {"request": f"{index}", "value": f"double({column})", "bucket": bucket_expr}
        for index, (column, bucket_expr) in enumerate(requests)
    )
    values = add_columns(
        explode_variants(df, [], variants).filter("bucket IS NOT NULL"),
        side="sign(value)",
    )
    buckets = aggregate(
        values,
        ["request", "side", "bucket"],
        low="min(value)",
        high="max(value)",
        size="count(*)",
    )
    histograms = defaultdict(list)
    for bucket in sorted(buckets.collect(), key=lambda bucket: bucket.low):
        histograms[bucket.request].append(bucket)
    return [histograms[index] for index in range(len(requests))]
