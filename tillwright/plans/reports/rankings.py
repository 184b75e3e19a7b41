"""Top-N and bottom-N rankings and concentration reports for stores, vendors and products."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import (
    MONEY_TYPE,
    money_total,
    percent,
    divide_if_positive,
    total,
)
from tillwright.functions.columns import explode_records
from tillwright.operators.leaderboards import (
    LeaderboardSpec,
    top_and_bottom_specs,
    bottom,
    top_n_rows_per_group,
    build_leaderboards,
    top,
)
from tillwright.operators.lineage import checkpoint_reliably
from tillwright.operators.totals import union_by_name
from tillwright.plans.ledgers import (
    PURCHASE_LEDGER,
    CLASSIFICATION,
    ENTITY_COLUMNS,
    KNOWN_PRODUCT,
    KNOWN_STORE,
    KNOWN_VENDOR,
    PRODUCT,
    SALES_LEDGER,
    STORE,
    TRADE_LEDGERS,
    VENDOR,
    totals_by_dimension,
)
from tillwright.plans.reports.comparisons import (
    notable_gap_leaderboards,
    with_differences,
    with_unit_values,
)
from tillwright.plans.reports.inventory import (
    SNAPSHOT_LEDGERS,
    CHANGE_COLUMNS,
    with_inventory_changes,
)
from tillwright.sources.tables import Source

_TRADE_GRAINS = (KNOWN_STORE, KNOWN_VENDOR, PRODUCT)
_INVENTORY_GRAINS = (KNOWN_STORE, KNOWN_PRODUCT)
_TRADE_LEDGERS_WITH_LINE_COUNTS = (
    SALES_LEDGER.plus(sales_lines="count(*)"),
    PURCHASE_LEDGER.plus(purchase_lines="count(*)"),
)

# The grains at which the concentration of each measure is reported.
_CONCENTRATION_GRAINS = {
    "sales_revenue": (*_TRADE_GRAINS, CLASSIFICATION),
    "purchase_spending": (*_TRADE_GRAINS, CLASSIFICATION),
    "ending_value": _INVENTORY_GRAINS,
}


def concentration_shares(
    spark: SparkSession, source: Source, sizes: Sequence[int] = (3, 5, 10, 20, 50, 100)
) -> DataFrame:
    """Return the top N entities' share of revenue, spending and ending inventory value for each dimension.

    Each measure covers the entities with sales, with purchases, or in either inventory snapshot, respectively.
    A classification is included in both revenue and spending even if it has activity in only one.
    """
    group_keys = ["measure", "dimension"]
    trade_df = totals_by_dimension(
        spark,
        source,
        _CONCENTRATION_GRAINS["sales_revenue"],
        *_TRADE_LEDGERS_WITH_LINE_COUNTS
    )
    unpivoted_measures = explode_records(
        {
            "measure": measure,
            "amount": F.col(measure),
            "takes_part": _has_activity(measure),
        }
        for measure in ("sales_revenue", "purchase_spending")
    )
    trade_amounts_df = trade_df.select("dimension", unpivoted_measures).filter(
        F.col("takes_part") | (F.col("dimension") == CLASSIFICATION.name)
    )
    inventory_df = totals_by_dimension(
        spark, source, _INVENTORY_GRAINS, *SNAPSHOT_LEDGERS
    )
    inventory_amounts_df = inventory_df.select(
        "dimension",
        F.lit("ending_value").alias("measure"),
        F.col("ending_value").alias("amount"),
    )
    amounts_df = checkpoint_reliably(
        union_by_name([trade_amounts_df.drop("takes_part"), inventory_amounts_df])
    )

    top_n_df = top_n_rows_per_group(
        amounts_df, group_keys, [F.desc("amount")], max(sizes)
    )
    group_totals_df = amounts_df.groupBy(*group_keys).agg(
        F.count("*").alias("entity_count"), F.sum("amount").alias("whole")
    )
    # Add a placeholder row per group so that dimensions with no entities are still reported.
    all_groups_df = spark.range(1, numPartitions=1).select(
        explode_records(
            {"measure": measure, "dimension": grain.name}
            for measure, grains in _CONCENTRATION_GRAINS.items()
            for grain in grains
        )
    )
    top_n_sums = [
        money_total(F.when(F.col("list_position") <= size, F.col("amount")))
        for size in sizes
    ]
    summary_df = (
        union_by_name([top_n_df, group_totals_df, all_groups_df])
        .groupBy(*group_keys)
        .agg(
            total("entity_count").alias("entity_count"),
            F.sum("whole").alias("whole"),
            F.array(*top_n_sums).alias("tops"),
        )
    )
    exploded_sums = explode_records(
        {"top_n": size, "top_amount": F.col("tops")[index]}
        for index, size in enumerate(sizes)
    )
    return summary_df.select("*", exploded_sums).select(
        *group_keys,
        "top_n",
        "entity_count",
        "top_amount",
        percent("top_amount", "whole").alias("top_share_percent")
    )


def top_bottom_performers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top and bottom ten stores and vendors by revenue and by spending, plus the top products.

    Sales rankings include only entities with sales, and purchase rankings only entities with purchases.
    """
    entities_df = checkpoint_reliably(
        totals_by_dimension(
            spark, source, _TRADE_GRAINS, *_TRADE_LEDGERS_WITH_LINE_COUNTS
        )
    )

    def with_activity_filter(*specs: LeaderboardSpec) -> list[LeaderboardSpec]:
        return [replace(spec, among=_has_activity(spec.measure)) for spec in specs]

    amount_specs = with_activity_filter(
        *top_and_bottom_specs("sales_revenue", "purchase_spending")
    )
    product_specs = with_activity_filter(
        top("sales_revenue", 20),
        top("purchase_spending", 20),
        top("sales_quantity"),
        top("purchase_quantity"),
    )
    return _build_rankings(
        entities_df,
        {"store": amount_specs, "vendor": amount_specs, "product": product_specs},
        MONEY_TYPE,
    )


def weakest_products(spark: SparkSession, source: Source, size: int = 10) -> DataFrame:
    """Return delisting candidates: the bottom products by revenue and by units sold, among those with sales."""
    products_df = checkpoint_reliably(
        totals_by_dimension(spark, source, [PRODUCT], SALES_LEDGER)
    )
    return _build_rankings(
        products_df,
        {"product": [bottom("sales_revenue", size), bottom("sales_quantity", size)]},
        MONEY_TYPE,
    )


def unit_price_extremes(
    spark: SparkSession, source: Source, size: int = 10
) -> DataFrame:
    """Return the top and bottom stores, vendors and classifications by average selling and purchase price."""
    grains = (KNOWN_STORE, KNOWN_VENDOR, CLASSIFICATION)
    price_columns = {
        "average_selling_price": divide_if_positive("sales_revenue", "sales_quantity"),
        "average_purchase_price": divide_if_positive(
            "purchase_spending", "purchase_quantity"
        ),
    }
    entities_df = checkpoint_reliably(
        totals_by_dimension(spark, source, grains, *TRADE_LEDGERS).withColumns(
            price_columns
        )
    )
    return _build_rankings(
        entities_df,
        {
            grain.name: top_and_bottom_specs(*price_columns, size=size)
            for grain in grains
        },
        "double",
    )


def closing_stock_extremes(
    spark: SparkSession, source: Source, size: int = 10
) -> DataFrame:
    """Return the top and bottom stores and products by ending inventory value, among those in either snapshot."""
    inventory_df = totals_by_dimension(
        spark, source, _INVENTORY_GRAINS, *SNAPSHOT_LEDGERS
    )
    entities_df = checkpoint_reliably(
        inventory_df.select("dimension", *ENTITY_COLUMNS, "ending_value")
    )
    return _build_rankings(
        entities_df,
        {
            grain.name: top_and_bottom_specs("ending_value", size=size)
            for grain in _INVENTORY_GRAINS
        },
        MONEY_TYPE,
    )


def stock_change_extremes(
    spark: SparkSession, source: Source, size: int = 10
) -> DataFrame:
    """Return the top and bottom stores and products by change in inventory quantity and value.

    Unlike ``inventory_top_movers``, this groups by the store and product keys recorded in each snapshot rather than
    by inventory id, so rows without an id are included.
    """
    inventory_df = with_inventory_changes(
        totals_by_dimension(spark, source, _INVENTORY_GRAINS, *SNAPSHOT_LEDGERS)
    )
    entities_df = checkpoint_reliably(
        inventory_df.select("dimension", *ENTITY_COLUMNS, *CHANGE_COLUMNS)
    )
    return _build_rankings(
        entities_df,
        {
            grain.name: top_and_bottom_specs(*CHANGE_COLUMNS, size=size)
            for grain in _INVENTORY_GRAINS
        },
        MONEY_TYPE,
    )


def purchase_vs_sales_highlights(
    spark: SparkSession, source: Source, size: int = 10
) -> DataFrame:
    """Rank stores, vendors and products by the gap between units sold and purchased, and by revenue per dollar spent.

    The gap is ranked in both directions. Vendors are also ranked by the ratio of unit selling price to unit cost.
    """
    grains = (STORE, VENDOR, PRODUCT)
    comparison_df = with_unit_values(
        with_differences(
            checkpoint_reliably(
                totals_by_dimension(spark, source, grains, *TRADE_LEDGERS)
            )
        )
    )
    specs_by_dimension = {
        grain.name: notable_gap_leaderboards(size) for grain in grains
    }
    specs_by_dimension[VENDOR.name].append(top("unit_value_ratio", size))
    return _build_rankings(comparison_df, specs_by_dimension, "double")


def _has_activity(measure: str) -> Column:
    """Return whether an entity has any lines in the ledger (sales or purchases) that ``measure`` belongs to."""
    return (
        F.col("sales_lines" if measure in SALES_LEDGER.measures else "purchase_lines")
        > 0
    )


def _build_rankings(
    entities_df: DataFrame,
    specs_by_dimension: Mapping[str, Sequence[LeaderboardSpec]],
    amount_type: str,
) -> DataFrame:
    rankings_df = union_by_name(
        build_leaderboards(
            entities_df.filter(F.col("dimension") == dimension),
            ["dimension", *ENTITY_COLUMNS],
            specs,
            amount_type,
        )
        for dimension, specs in specs_by_dimension.items()
    )
    return rankings_df.select(
        "dimension", "measure", "direction", "list_position", *ENTITY_COLUMNS, "amount"
    )
