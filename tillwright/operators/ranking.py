"""Global row numbers, running totals and ranks without a single-partition window over the data.

Rows are range-partitioned and numbered within each partition, then offset by the total of the preceding
partitions. Only the offsets, one per partition, are computed in a single task and broadcast. The partitioned
data is checkpointed because range bounds are sampled and could change on recomputation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import total
from tillwright.functions.columns import ColumnOrName
from tillwright.operators.lineage import checkpoint_reliably
from tillwright.operators.lookups import join_null_safe

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_PARTITION_ROW_MASK = (1 << 33) - 1


def with_position(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers from 1. ``order_by`` followed by ``ties`` must totally order the distinct rows.

    Only ``order_by`` is sampled for the range bounds, so long string columns belong in ``ties``.
    """
    local_row_number = (
        F.monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK) + 1
    )
    partitioned_df = checkpoint_reliably(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by, *ties)
        .withColumns({"_range": F.spark_partition_id(), output_col: local_row_number})
    )
    return _apply_partition_offsets(
        partitioned_df,
        output_col,
        _compute_partition_offsets(partitioned_df, F.count("*")),
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[ColumnOrName], value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value_col``, including the current row. ``order_by`` must be unique per row."""
    partitioned_df = checkpoint_reliably(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals_df = partitioned_df.withColumn(
        output_col, F.coalesce(F.sum(value_col).over(window), F.lit(0))
    )
    return _apply_partition_offsets(
        local_totals_df,
        output_col,
        _compute_partition_offsets(partitioned_df, total(value_col)),
    )


def with_ranks(df: DataFrame, *, dense: bool, **ranks: str) -> DataFrame:
    """Add a rank column for each ``name=measure``, ordered by that measure descending.

    Tied values share a rank, and dense ranks leave no gaps after ties. Only distinct values are sorted,
    so a skewed value adds no sorting cost. ``df`` should be checkpointed or materialized.
    """
    ranked_df = df
    for name, measure in ranks.items():
        distinct_values_df = df.groupBy(measure).agg(
            (F.lit(1) if dense else F.count("*")).alias("_places")
        )
        cumulative_df = with_running_total(
            distinct_values_df, [F.desc(measure)], "_places", name
        )
        ranked_df = join_null_safe(
            ranked_df,
            cumulative_df.select(
                measure, (F.col(name) - F.col("_places") + 1).alias(name)
            ),
            [measure],
        )
    return ranked_df


def _compute_partition_offsets(
    partitioned_df: DataFrame, size_expr: Column
) -> DataFrame:
    sizes_df = partitioned_df.groupBy("_range").agg(size_expr.alias("_size"))
    return sizes_df.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias(
            "_offset"
        ),
    )


def _apply_partition_offsets(
    partitioned_df: DataFrame, output_col: str, offsets_df: DataFrame
) -> DataFrame:
    adjusted_df = partitioned_df.join(F.broadcast(offsets_df), "_range").withColumn(
        output_col, F.col(output_col) + F.col("_offset")
    )
    return adjusted_df.drop("_range", "_offset")
