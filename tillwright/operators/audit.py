"""Checks that a table must pass before it is published."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.errors import CheckFailed
from tillwright.operators.lookups import repeated_keys
from tillwright.operators.totals import union_by_name, sum_by, build_sum_exprs


def require(holds: bool, message: str) -> None:
    if not holds:
        raise CheckFailed(message)


def require_columns(name: str, present: Sequence[str], required: Iterable[str]) -> None:
    missing = [column for column in required if column not in present]
    require(not missing, f"{name} lacks required columns: {', '.join(missing)}")


def collect_metrics(*aggregates: DataFrame) -> dict[str, Any]:
    """The values of several one-row aggregates, computed side by side in a single action."""
    values: dict[str, Any] = {}
    for row in union_by_name(aggregates).collect():
        values.update(
            {
                name: value
                for name, value in row.asDict().items()
                if values.get(name) is None
            }
        )
    return values


def control_totals(rows: DataFrame, measures: Iterable[str]) -> DataFrame:
    """One row with ``row_count`` and the sum of each measure."""
    return rows.agg(F.count("*").alias("row_count"), *build_sum_exprs(rows, measures))


def distinct_ids(rows: DataFrame, id_column: str) -> DataFrame:
    """One row with the exact number of ``distinct_ids``. Numbers that come in runs are shuffled as one bit each."""
    if dict(rows.dtypes)[id_column] != "bigint":
        return rows.agg(F.count_distinct(id_column).alias("distinct_ids"))
    # Words of 64 bits are merged in a hash table. For bitmap_construct_agg, each task would sort all its rows.
    bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.col(id_column).bitwiseAND(63).cast("int"),
    )
    bitmaps = rows.groupBy(F.shiftright(id_column, 6)).agg(
        F.bit_count(F.bit_or(bit)).alias("distinct_ids")
    )
    return bitmaps.agg(*build_sum_exprs(bitmaps, ["distinct_ids"]))


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Whether every row occurs equally often in both."""
    signed = union_by_name(
        [left.withColumn("_surplus", F.lit(1)), right.withColumn("_surplus", F.lit(-1))]
    )
    return sum_by(signed, left.columns).filter(F.col("_surplus") != 0).isEmpty()


def audit_table(
    name: str,
    rows: DataFrame,
    keys: Sequence[str],
    controls: Sequence[DataFrame] = (),
    forbidden: Mapping[str, Column] | None = None,
) -> int:
    """Check a table in one action and return its row count, or raise ``CheckFailed`` with all findings.

    No key may repeat. Each of ``controls`` is one row whose columns give what the same-named columns of
    the table must add up to; ``row_count`` gives its number of rows. ``forbidden`` maps the description
    of a fault to the condition that shows it.
    """
    faults = dict(enumerate((forbidden or {}).items()))
    controlled = [column for control in controls for column in control.columns]
    found = collect_metrics(
        repeated_keys(rows, keys).agg(F.count("*").alias("repeated_keys")),
        rows.agg(
            F.count("*").alias("row_count"),
            *build_sum_exprs(
                rows, [column for column in controlled if column != "row_count"]
            ),
            *[
                F.count_if(condition).alias(f"fault_{number}")
                for number, (_, condition) in faults.items()
            ],
        ),
        *[
            control.toDF(*[f"expected_{column}" for column in control.columns])
            for control in controls
        ],
    )

    findings = (
        [f"{found['repeated_keys']} repeated keys ({', '.join(keys)})"]
        if found["repeated_keys"]
        else []
    )
    for column in controlled:
        if found[column] != found[f"expected_{column}"]:
            findings.append(
                f"{column} adds up to {found[column]} instead of {found[f'expected_{column}']}"
            )
    for number, (fault, _) in faults.items():
        if found[f"fault_{number}"]:
            findings.append(f"{found[f'fault_{number}']} rows with {fault}")
    require(not findings, f"{name} failed its checks: {'; '.join(findings)}")
    return found["row_count"]
