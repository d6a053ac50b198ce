"""Null-aware rounding, ratio and sum expressions that distinguish missing values from zero."""


def round_half_even(value: str, decimals: int) -> str:
    """Round half to even (banker's rounding). Adding zero normalizes -0.0 to 0.0."""
    scale = 10**decimals
    return f"(rint(({value}) * {scale}) / {scale} + 0D)"


def percent(numerator: str, denominator: str) -> str:
    """Return the ratio as a percentage, or null if ``denominator`` is zero or either input is null."""
    return f"(try_divide({numerator}, {denominator}) * 100)"


def sum_non_null(*terms: str) -> str:
    """Sum the non-null terms. The result is null only if all terms are null."""
    total = " + ".join(f"coalesce({term}, 0D)" for term in terms)
    return f"if(coalesce({', '.join(terms)}) IS NULL, NULL, {total})"


def money_sum(amount: str) -> str:
    """Build an aggregate that sums rand (ZAR) amounts to six decimal places, returning 0 if there are none.

    Whole rand and millionths are summed separately. Both are integers, which doubles add exactly up to 2^53, so the
    total is independent of row order and partitioning, at a fraction of the cost of a decimal sum.
    """
    return f"coalesce(sum(rint({amount})) + sum(rint((({amount}) - rint({amount})) * 1e6)) / 1e6, 0D)"
