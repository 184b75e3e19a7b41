"""Union and aggregation helpers for computing totals across tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import money_total, percent, total
from tillwright.functions.columns import struct_array


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def build_sum_exprs(rows: DataFrame, measures: Iterable[str]) -> list[Column]:
    """Return one sum expression per measure, defaulting to 0 and aliased to the measure's name."""
    dtypes = dict(rows.dtypes)
    return [
        (money_total if dtypes[name].startswith("decimal") else total)(name).alias(name)
        for name in measures
    ]


def sum_by(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Group by ``keys`` and sum all other columns.

    Applied after ``union_by_name``, this is a zero-filled full outer join of any number of tables in one shuffle.
    Null keys match each other, and hot keys are combined map-side.
    """
    return rows.groupBy(*keys).agg(
        *build_sum_exprs(rows, [name for name in rows.columns if name not in keys])
    )


def aggregate_to_rows(
    rows: DataFrame, records: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Return one row per record of aggregates and labels, computed in a single pass, even for empty input."""
    return rows.agg(struct_array(records).alias("records")).select(F.inline("records"))


def grand_total(rows: DataFrame, measure: str) -> Column:
    """Return a column's overall sum as a scalar subquery. Spark merges such subqueries over the same DataFrame."""
    return rows.agg(F.sum(measure)).scalar()


def with_percent_of_total(rows: DataFrame, **shares: str) -> DataFrame:
    """Add a percent-of-total column for each ``name=measure`` (null if the total is 0).

    ``rows`` is scanned twice, so it should be checkpointed or materialized.
    """
    return rows.withColumns(
        {
            name: percent(measure, grand_total(rows, measure))
            for name, measure in shares.items()
        }
    )
