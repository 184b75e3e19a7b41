"""Sums and ratios. Money stays decimal, so sums are exact; only ratios are floating point."""

import operator
from collections.abc import Iterable
from decimal import ROUND_CEILING, ROUND_FLOOR, Context, Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(38,2)"
CENT = Decimal("0.01")
EXACT_CONTEXT = Context(prec=80)


def total(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def money_total(column: ColumnOrName) -> Column:
    return total(column).cast(MONEY_TYPE)


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide as doubles, returning null when the divisor is 0."""
    return F.try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    return safe_divide(part, whole) * 100


def divide_if_positive(
    dividend: ColumnOrName, divisor: ColumnOrName, default: float | None = None
) -> Column:
    """Divide when the divisor is positive, else return ``default``. Use for ratios such as price per unit."""
    return F.when(as_column(divisor) > 0, safe_divide(dividend, divisor)).otherwise(
        default
    )


def count_true(flags: Iterable[ColumnOrName]) -> Column:
    """Count the true flags in each row."""
    return reduce(operator.add, (as_column(flag).cast("int") for flag in flags))


def at_least(amount: ColumnOrName, threshold: Decimal | int | float | None) -> Column:
    """Test ``amount >= threshold`` for units or money. Exact even when the threshold has fractional cents."""
    return as_column(amount) >= _round_to_cents(threshold, ROUND_CEILING)


def at_most(amount: ColumnOrName, threshold: Decimal | int | float | None) -> Column:
    """Test ``amount <= threshold`` for units or money. Exact even when the threshold has fractional cents."""
    return as_column(amount) <= _round_to_cents(threshold, ROUND_FLOOR)


def _round_to_cents(threshold: Decimal | int | float | None, rounding: str) -> Column:
    if threshold is None or isinstance(threshold, int):
        return F.lit(threshold)
    return F.lit(Decimal(str(threshold)).quantize(CENT, rounding, EXACT_CONTEXT))
