"""Exact quantiles without collecting all values in memory.

Spark's ``percentile`` and ``median`` hold every distinct value in the memory of one task. This module
instead builds a histogram of bounded size, then refines the bucket that contains each target position
until the value at that position is known. Typical data needs one or two passes, regardless of the
row count.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal, localcontext

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import EXACT_CONTEXT, MONEY_TYPE
from tillwright.functions.columns import ColumnOrName, as_column, explode_records

# Buckets per factor of e in the first (log-scale) pass, and per refined range in later passes. Across the
# full range of a decimal(38,2), a histogram has fewer than 700,000 buckets.
DEFAULT_NUM_BUCKETS = 4096


@dataclass(frozen=True)
class _Bucket:
    """A histogram bucket of ``size`` values from ``low`` to ``high``, beginning at sorted position ``start``."""

    measure: str
    low: Decimal
    high: Decimal
    start: int
    size: int

    def holds(self, measure: str, position: int) -> bool:
        return (
            measure == self.measure and self.start <= position < self.start + self.size
        )

    def value_at(self, position: int) -> Decimal | None:
        """Return the value at a position, or None if the bucket's bounds do not determine it."""
        if position == self.start or self.low == self.high:
            return self.low
        return self.high if position == self.start + self.size - 1 else None


@dataclass(frozen=True)
class _BucketQuery:
    """A query for the buckets at the given quantile fractions of a measure, or of one of its buckets."""

    measure: str
    fractions: Sequence[float]
    within: _Bucket | None = None


def exact_quantiles(
    df: DataFrame,
    measures: Mapping[str, ColumnOrName],
    probabilities: Sequence[float],
    weight: str | None = None,
    resolution: int = DEFAULT_NUM_BUCKETS,
) -> dict[str, list[Decimal | None]]:
    """Return the linearly interpolated value at position p*(n-1) for each measure and probability p.

    Measures must be unit quantities or monetary amounts. Nulls are ignored, and a measure with no values
    yields None. ``weight`` names an optional column of row frequencies. ``df`` is scanned once per pass,
    so it should be checkpointed or materialized.
    """
    queries = [_BucketQuery(measure, probabilities) for measure in measures]
    buckets, counts = _find_quantile_buckets(df, measures, weight, resolution, queries)
    ranks = {
        measure: [Decimal(str(p)) * (count - 1) for p in probabilities]
        for measure, count in counts.items()
    }
    targets = {
        (name, round_fn(rank))
        for name in ranks
        for rank in ranks[name]
        for round_fn in (math.floor, math.ceil)
    }

    values: dict[tuple[str, int], Decimal] = {}
    while True:
        unresolved: dict[_Bucket, list[float]] = {}
        for measure, position in sorted(targets - values.keys()):
            bucket = next(
                bucket for bucket in buckets if bucket.holds(measure, position)
            )
            value = bucket.value_at(position)
            if value is None:
                unresolved.setdefault(bucket, []).append(
                    (position - bucket.start) / (bucket.size - 1)
                )
            else:
                values[measure, position] = value
        if not unresolved:
            break
        queries = [
            _BucketQuery(bucket.measure, fractions, bucket)
            for bucket, fractions in unresolved.items()
        ]
        buckets, _ = _find_quantile_buckets(df, measures, weight, resolution, queries)

    def interpolate(measure: str, rank: Decimal) -> Decimal:
        lower = values[measure, math.floor(rank)]
        upper = values[measure, math.ceil(rank)]
        with localcontext(EXACT_CONTEXT):
            return lower + (upper - lower) * (rank % 1)

    quantiles = {
        measure: [interpolate(measure, rank) for rank in ranks[measure]]
        for measure in ranks
    }
    return {
        measure: quantiles.get(measure, [None] * len(probabilities))
        for measure in measures
    }


def exact_medians(
    df: DataFrame, measures: Mapping[str, ColumnOrName]
) -> dict[str, Decimal | None]:
    return {
        measure: median
        for measure, (median,) in exact_quantiles(df, measures, [0.5]).items()
    }


def _find_quantile_buckets(
    df: DataFrame,
    measures: Mapping[str, ColumnOrName],
    weight: str | None,
    resolution: int,
    queries: Sequence[_BucketQuery],
) -> tuple[list[_Bucket], dict[str, int]]:
    """Run all queries in one pass and return the buckets around the target positions, plus the value counts."""
    records = []
    for index, query in enumerate(queries):
        value = as_column(measures[query.measure]).cast(MONEY_TYPE)
        records.append(
            {
                "search": index,
                "value": value,
                "bucket": _bucket_index(value, query.within, resolution),
            }
        )
    histogram_df = (
        df.select(
            explode_records(records),
            (F.col(weight) if weight else F.lit(1)).alias("weight"),
        )
        .filter(F.col("bucket").isNotNull())
        .groupBy("search", "bucket")
        .agg(
            F.sum("weight").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )

    running_window = Window.partitionBy("search").orderBy("bucket")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fractions = F.array(
        *[F.lit([float(fraction) for fraction in query.fractions]) for query in queries]
    )
    start = F.col("end") - F.col("size")
    end = F.col("end")
    last = F.col("total") - 1
    bucket_rows = (
        histogram_df.withColumns(
            {
                "end": F.sum("size").over(running_window),
                "total": F.sum("size").over(full_window),
            }
        )
        .filter(
            F.exists(
                fractions[F.col("search")],
                lambda fraction: (fraction * last).between(start - 2, end + 1),
            )
        )
        .collect()
    )

    buckets, counts = [], {}
    for row in bucket_rows:
        query = queries[row.search]
        offset = query.within.start if query.within else 0
        buckets.append(
            _Bucket(
                query.measure, row.low, row.high, offset + row.end - row.size, row.size
            )
        )
        counts[query.measure] = row.total
    return buckets, counts


def _bucket_index(
    value: Column, parent_bucket: _Bucket | None, resolution: int
) -> Column:
    """Return a bucket index that is non-decreasing in ``value``, or null outside ``parent_bucket`` if given."""
    if parent_bucket is None:
        double_value = value.cast("double")
        return F.floor(
            F.signum(double_value) * F.log1p(F.abs(double_value)) * resolution
        )
    low = F.lit(parent_bucket.low)
    high = F.lit(parent_bucket.high)
    normalized_value = (value - low).cast("double") / float(
        parent_bucket.high - parent_bucket.low
    )
    return F.when(value.between(low, high), F.floor(normalized_value * resolution))
