"""Small helpers for writing column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def named(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """The values of a mapping, each aliased to its key."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[ColumnOrName]) -> Column:
    return reduce(operator.or_, map(as_column, conditions))


def evaluate_once(value: Column, compute: Callable[[Column], Column]) -> Column:
    """``compute(value)`` as a lambda, which evaluates the value once however often it is used."""
    return F.transform(F.array(value), compute)[0]


def first_match(rules: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """A decision table: the outcome of the first rule that holds. A null condition does not hold."""
    (condition, outcome), *rest = rules
    decision = F.when(condition, outcome)
    for condition, outcome in rest:
        decision = decision.when(condition, outcome)
    return decision.otherwise(otherwise)


def label_by_sign(
    column: ColumnOrName,
    positive: str,
    negative: str,
    zero: str,
    missing: str | None = None,
) -> Column:
    """Label a number by its sign."""
    value = as_column(column)
    return first_match(
        [(value > 0, positive), (value < 0, negative), (value == 0, zero)], missing
    )


def struct_array(records: Iterable[Mapping[str, Any]]) -> Column:
    """An array with one struct per record. Plain values become literals."""
    return F.array(
        *[
            F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
            for record in records
        ]
    )


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """A generator that turns one row into one row per record."""
    return F.inline(struct_array(records))
