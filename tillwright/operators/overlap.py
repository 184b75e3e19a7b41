"""Compare the key sets of several tables with a single shuffle instead of one set operation per metric."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import total
from tillwright.operators.totals import aggregate_to_rows, union_by_name


def count_rows_by_key(
    tables: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Count each table's rows per key in a column named after the table. Merge the counts with ``sum_by``."""
    return union_by_name(
        df.groupBy(*keys).agg(F.count("*").alias(name)) for name, df in tables.items()
    )


def occurs_in(table_name: str) -> Column:
    return F.col(table_name) > 0


def compute_key_overlap(
    counts_df: DataFrame, table_pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    """Return one row per table pair with counts of distinct, shared, exclusive and duplicate keys.

    ``counts_df`` is the output of ``count_rows_by_key`` after merging with ``sum_by``.
    """
    return aggregate_to_rows(
        counts_df,
        (
            {
                "left_source": left,
                "right_source": right,
                "left_keys": F.count_if(occurs_in(left)),
                "right_keys": F.count_if(occurs_in(right)),
                "common_keys": F.count_if(occurs_in(left) & occurs_in(right)),
                "left_only": F.count_if(occurs_in(left) & ~occurs_in(right)),
                "right_only": F.count_if(~occurs_in(left) & occurs_in(right)),
                "left_repeats": total(left) - F.count_if(occurs_in(left)),
                "right_repeats": total(right) - F.count_if(occurs_in(right)),
            }
            for left, right in table_pairs
        ),
    )
