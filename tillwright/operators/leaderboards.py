"""Top-N and bottom-N leaderboards. Each task keeps only its local top N rows, which avoids a global sort."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.operators.totals import union_by_name


@dataclass(frozen=True)
class LeaderboardSpec:
    """Defines a leaderboard: the ``size`` rows with the highest or lowest ``measure``, filtered by ``among``."""

    measure: str
    highest: bool
    size: int = 10
    among: Column | None = None


def top(measure: str, size: int = 10, among: Column | None = None) -> LeaderboardSpec:
    return LeaderboardSpec(measure, True, size, among)


def bottom(
    measure: str, size: int = 10, among: Column | None = None
) -> LeaderboardSpec:
    return LeaderboardSpec(measure, False, size, among)


def top_and_bottom_specs(*measures: str, size: int = 10) -> list[LeaderboardSpec]:
    return [
        make_spec(measure, size) for measure in measures for make_spec in (top, bottom)
    ]


def tie_break_order(columns: Iterable[str]) -> list[Column]:
    """Return the sort expressions used to break ties: ascending, nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def top_n_rows(df: DataFrame, order_by: Sequence[Column], size: int) -> DataFrame:
    """Return the first ``size`` rows by ``order_by``, with their row number in ``list_position``."""
    return (
        df.orderBy(*order_by)
        .limit(size)
        .withColumn("list_position", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_rows_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column], size: int
) -> DataFrame:
    """Return the first ``size`` rows of each group, with their row number in ``list_position``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``size`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("list_position", row_number).filter(
        F.col("list_position") <= size
    )


def build_leaderboards(
    df: DataFrame,
    keys: Sequence[str],
    specs: Iterable[LeaderboardSpec],
    amount_type: str = "double",
) -> DataFrame:
    """Build one table of leaderboards with the columns measure, direction, list_position, the keys and amount.

    Ties are broken by the keys, and rows with a null measure are excluded. ``df`` is scanned once per
    leaderboard, so it should be checkpointed.
    """

    def build_leaderboard(spec: LeaderboardSpec) -> DataFrame:
        value = F.col(spec.measure)
        is_eligible = (
            value.isNotNull() if spec.among is None else value.isNotNull() & spec.among
        )
        order_by = [
            value.desc() if spec.highest else value.asc(),
            *tie_break_order(keys),
        ]
        return top_n_rows(df.filter(is_eligible), order_by, spec.size).select(
            F.lit(spec.measure).alias("measure"),
            F.lit("top" if spec.highest else "bottom").alias("direction"),
            "list_position",
            *keys,
            value.cast(amount_type).alias("amount"),
        )

    return union_by_name(build_leaderboard(spec) for spec in specs)
