"""Sales, purchase and inventory totals by store, vendor, product or classification, used as input by most jobs.

Aggregation runs in two stages. Each table is first aggregated by its raw keys, which avoids string processing
and reduces hot keys on the map side. Only the resulting subtotals are then trimmed and merged across tables.
High-cardinality grains, where pre-aggregation barely reduces the row count, are trimmed first instead.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.columns import ColumnOrName, any_of, first_match
from tillwright.functions.text import trim_string_columns, trim_whitespace
from tillwright.operators.totals import union_by_name, sum_by
from tillwright.sources.datasets import (
    BEGIN_INVENTORY,
    END_INVENTORY,
    PURCHASES,
    SALES,
    Dataset,
)
from tillwright.sources.tables import Source, read_table


@dataclass(frozen=True, eq=False)
class Ledger:
    """A dataset and its additive measures, given as a mapping from output column to SQL aggregate."""

    dataset: Dataset
    measures: Mapping[str, str]

    def plus(self, **measures: str) -> "Ledger":
        return replace(self, measures={**self.measures, **measures})

    def named(self, *names: str) -> "Ledger":
        """Return a copy with the leading measures renamed to ``names`` and the rest dropped."""
        return replace(self, measures=dict(zip(names, self.measures.values())))

    def aggregates(self) -> list[Column]:
        return [
            F.expr(f"{aggregate} AS {name}")
            for name, aggregate in self.measures.items()
        ]

    def subtotals(self, df: DataFrame, *keys: ColumnOrName) -> DataFrame:
        return df.groupBy(*keys).agg(*self.aggregates())


@dataclass(frozen=True)
class Grain:
    """The grouping keys that define one result row.

    ``known_only`` drops rows whose first key is null. ``null_text`` is the fill value for null string keys.
    ``is_fine`` marks a high-cardinality grain, where trimming every row is cheaper than a second shuffle.
    """

    name: str
    keys: tuple[str, ...]
    known_only: bool = False
    null_text: str | None = None
    is_fine: bool = False

    def with_clean_keys(self, df: DataFrame) -> DataFrame:
        return trim_string_columns(
            df if self.null_text is None else df.fillna(self.null_text)
        )


SALES_LEDGER = Ledger(
    SALES,
    {"sales_quantity": "sum(sales_quantity)", "sales_revenue": "sum(sales_dollars)"},
)
PURCHASE_LEDGER = Ledger(
    PURCHASES,
    {"purchase_quantity": "sum(quantity)", "purchase_spending": "sum(dollars)"},
)
BEGIN_INVENTORY_LEDGER = Ledger(
    BEGIN_INVENTORY,
    {
        "begin_inventory_quantity": "sum(on_hand)",
        "begin_inventory_value": "sum(on_hand * price)",
    },
)
END_INVENTORY_LEDGER = Ledger(
    END_INVENTORY,
    {
        "end_inventory_quantity": "sum(on_hand)",
        "end_inventory_value": "sum(on_hand * price)",
    },
)
TRADE_LEDGERS = (SALES_LEDGER, PURCHASE_LEDGER)
TRADE_AND_INVENTORY_LEDGERS = (
    SALES_LEDGER,
    PURCHASE_LEDGER,
    BEGIN_INVENTORY_LEDGER,
    END_INVENTORY_LEDGER,
)

BUSINESS = Grain("business", ())
STORE = Grain("store", ("store_number",))
VENDOR = Grain("vendor", ("vendor_number", "vendor_name"))
PRODUCT = Grain("product", ("brand", "description", "size"))
KNOWN_STORE = replace(STORE, known_only=True)
KNOWN_VENDOR = replace(VENDOR, known_only=True, null_text="UNKNOWN")
KNOWN_PRODUCT = replace(PRODUCT, known_only=True, null_text="")
CLASSIFICATION = Grain("classification", ("classification",), known_only=True)

# Maps each generic entity column to the keys it holds when several grains share one table.
ENTITY_COLUMNS = {
    "entity_number": ("store_number", "vendor_number", "brand"),
    "entity_name": ("vendor_name", "description", "classification"),
    "size": ("size",),
}


def get_measure_names(ledgers: Sequence[Ledger]) -> list[str]:
    return [name for ledger in ledgers for name in ledger.measures]


def totals(
    spark: SparkSession, source: Source, grain: Grain, *ledgers: Ledger
) -> DataFrame:
    """Aggregate all ledgers to one row per key, with 0 for the measures of a ledger that lacks the key."""
    subtotal_dfs = []
    for ledger in ledgers:
        df = read_table(spark, source, ledger.dataset)
        if grain.known_only:
            df = df.filter(F.col(grain.keys[0]).isNotNull())
        subtotal_dfs.append(
            ledger.subtotals(
                grain.with_clean_keys(df) if grain.is_fine else df, *grain.keys
            )
        )
    subtotals = union_by_name(subtotal_dfs)
    return sum_by(
        subtotals if grain.is_fine else grain.with_clean_keys(subtotals), grain.keys
    )


def totals_by_dimension(
    spark: SparkSession, source: Source, grains: Sequence[Grain], *ledgers: Ledger
) -> DataFrame:
    """Compute ``totals`` at several grains in one scan per table, keyed by ``dimension`` and ``ENTITY_COLUMNS``."""
    keys = [key for grain in grains for key in grain.keys]
    dimension = first_match(
        (F.grouping(grain.keys[0]) == 0, grain.name) for grain in grains
    )
    subtotals = union_by_name(
        read_table(spark, source, ledger.dataset)
        .groupingSets([grain.keys for grain in grains], *keys)
        .agg(dimension.alias("dimension"), *ledger.aggregates())
        for ledger in ledgers
    )

    def build_entity_column(column: str) -> Column:
        """Return the cleaned key that maps to this entity column for each row's dimension."""
        rules = []
        for grain in grains:
            for key in set(grain.keys) & set(ENTITY_COLUMNS[column]):
                value = (
                    F.col(key)
                    if column == "entity_number"
                    else F.coalesce(trim_whitespace(key), F.lit(grain.null_text))
                )
                rules.append((F.col("dimension") == grain.name, value))
        return (first_match(rules) if rules else F.lit(None).cast("string")).alias(
            column
        )

    null_key_conditions = [
        (F.col("dimension") == grain.name) & F.isnull(grain.keys[0]) & grain.known_only
        for grain in grains
    ]
    entities_df = subtotals.filter(~any_of(null_key_conditions)).select(
        "dimension",
        *map(build_entity_column, ENTITY_COLUMNS),
        *get_measure_names(ledgers),
    )
    return sum_by(entities_df, ["dimension", *ENTITY_COLUMNS])


def totals_by_period(
    df: DataFrame, ledger: Ledger, date_column: str, **periods: Column
) -> DataFrame:
    """Aggregate by period, skipping null dates. Periods are expressions over ``date_column``, evaluated once per day."""
    daily_df = ledger.subtotals(df.filter(F.col(date_column).isNotNull()), date_column)
    return sum_by(daily_df.withColumns(periods).drop(date_column), list(periods))


def monthly_totals(df: DataFrame, ledger: Ledger, date_column: str) -> DataFrame:
    """Aggregate by ``month`` (yyyy-MM). With one row per month, the result is safe for an unpartitioned window."""
    return totals_by_period(
        df, ledger, date_column, month=F.date_format(date_column, "yyyy-MM")
    )
