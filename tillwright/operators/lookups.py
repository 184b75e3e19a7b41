"""Skew-tolerant lookups of per-key values, for data where one key may account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the non-key columns of ``lookup_df`` to ``df`` on ``keys``, treating null keys as equal.

    Unlike a window partitioned by the key, this never needs a whole group in one task. The null-safe
    condition forces a separate shuffle on each side, even one that was just aggregated by these keys.
    Adaptive query execution therefore sees the actual size of both sides: it broadcasts ``lookup_df`` if
    it is small enough, and otherwise splits the skewed partitions.
    """
    key_aliases = {key: f"_matched_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def repeated_keys(
    df: DataFrame, keys: Sequence[str], count_column: str = "row_count"
) -> DataFrame:
    """Return the duplicate keys with their row counts."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias(count_column))
        .filter(F.col(count_column) > 1)
    )
