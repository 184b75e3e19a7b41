"""Least-squares linear trend for values at positions 1 to n.

With evenly spaced positions, the fit needs only two sums, which can be computed exactly as decimals.
Periods without sales contribute nothing to either sum, so a series needs no sorting or zero-filling.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import safe_divide


def trend_weight(position: Column, num_periods: Column) -> Column:
    """Return a position's signed offset from the series midpoint, doubled so that it is always an integer."""
    return 2 * position - num_periods - 1


def fit_trend_line(
    total: Column, weighted_total: Column, num_periods: Column
) -> dict[str, Column]:
    """Compute ``slope`` and ``intercept`` from the sum of the values and their sum weighted by ``trend_weight``.

    A series with a single period has a slope of 0.
    """
    n = num_periods.cast("double")
    slope = F.coalesce(6 * safe_divide(weighted_total, n * (n * n - 1)), F.lit(0.0))
    return {"slope": slope, "intercept": safe_divide(total, n) - slope * (n + 1) / 2}


def trend_value(position: Column | int) -> Column:
    """Evaluate the trend line at ``position`` using the ``slope`` and ``intercept`` columns."""
    return F.col("intercept") + F.col("slope") * position
