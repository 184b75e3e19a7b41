"""Reports comparing sales with purchases. Differences are sales minus purchases; a missing side is treated as 0."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import safe_divide
from tillwright.operators.leaderboards import (
    LeaderboardSpec,
    top_and_bottom_specs,
    bottom,
    build_leaderboards,
    top,
)
from tillwright.operators.lineage import checkpoint_reliably
from tillwright.operators.totals import union_by_name, sum_by, with_percent_of_total
from tillwright.plans.ledgers import (
    PURCHASE_LEDGER,
    CLASSIFICATION,
    KNOWN_VENDOR,
    PRODUCT,
    SALES_LEDGER,
    STORE,
    TRADE_LEDGERS,
    VENDOR,
    Grain,
    monthly_totals,
    totals,
)
from tillwright.reporting import log_report
from tillwright.sources.datasets import PURCHASES, SALES
from tillwright.sources.tables import Source, read_table


def monthly_purchase_vs_sales(
    spark: SparkSession,
    source: Source,
    ordered_from: date = date(2024, 1, 1),
    ordered_before: date = date(2025, 1, 1),
) -> DataFrame:
    """Compare monthly sales with purchases by order month, including only orders in the given date range."""
    in_date_range = (F.col("po_date") >= ordered_from) & (
        F.col("po_date") < ordered_before
    )
    monthly_sales = monthly_totals(
        read_table(spark, source, SALES), SALES_LEDGER, "sales_date"
    )
    monthly_purchases = monthly_totals(
        read_table(spark, source, PURCHASES).filter(in_date_range),
        PURCHASE_LEDGER,
        "po_date",
    )
    return with_differences(
        sum_by(union_by_name([monthly_sales, monthly_purchases]), ["month"])
    )


def store_purchase_vs_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Compare sales with purchases per store. Logs the largest quantity differences and highest value ratios."""
    return _compare_sales_to_purchases(spark, source, STORE, notable_gap_leaderboards())


def product_purchase_vs_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Compare sales with purchases per product. Logs the largest quantity differences and highest value ratios."""
    return _compare_sales_to_purchases(
        spark, source, PRODUCT, notable_gap_leaderboards()
    ).drop("value_difference")


def vendor_purchase_vs_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Compare sales with purchases per vendor, including rows with no vendor so totals reconcile with both ledgers.

    Logs the largest quantity differences and highest value ratios.
    """
    return _compare_sales_to_purchases(
        spark, source, VENDOR, notable_gap_leaderboards()
    )


def vendor_sales_vs_purchase(spark: SparkSession, source: Source) -> DataFrame:
    """Compare sales with purchases per vendor, excluding rows with a null vendor number.

    Logs the largest positive and negative quantity differences, and the highest and lowest value ratios.
    """
    quantity_difference = F.col("quantity_difference")
    has_spending = F.col("purchase_spending") > 0
    leaderboard_specs = [
        top("quantity_difference", among=quantity_difference > 0),
        bottom("quantity_difference", among=quantity_difference < 0),
        top("value_ratio", among=has_spending),
        bottom("value_ratio", among=has_spending),
    ]
    return _compare_sales_to_purchases(spark, source, KNOWN_VENDOR, leaderboard_specs)


def classification_sales_vs_purchase(spark: SparkSession, source: Source) -> DataFrame:
    """Compare sales with purchases per classification, with average prices and revenue share minus spending share."""
    class_totals = with_differences(
        checkpoint_reliably(totals(spark, source, CLASSIFICATION, *TRADE_LEDGERS))
    ).drop("value_difference")
    totals_with_prices = class_totals.withColumns(
        {
            "average_selling_price": safe_divide("sales_revenue", "sales_quantity"),
            "average_purchase_price": safe_divide(
                "purchase_spending", "purchase_quantity"
            ),
        }
    )
    share_difference = F.col("sales_contribution_percent") - F.col(
        "purchase_contribution_percent"
    )
    return with_trade_shares(totals_with_prices).withColumn(
        "contribution_difference_percent", share_difference
    )


def purchase_vs_sales_value(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each vendor's average sales value per unit with its average cost per unit."""
    return with_unit_values(totals(spark, source, VENDOR, *TRADE_LEDGERS))


def with_unit_values(df: DataFrame) -> DataFrame:
    """Add the unit cost, the unit sales value, and their difference and ratio."""
    unit_cost = safe_divide("purchase_spending", "purchase_quantity")
    unit_value = safe_divide("sales_revenue", "sales_quantity")
    return df.withColumns(
        {
            "purchase_unit_cost": unit_cost,
            "sales_unit_value": unit_value,
            "unit_value_difference": F.when(unit_cost != 0, unit_value - unit_cost),
            "unit_value_ratio": safe_divide(unit_value, unit_cost),
        }
    )


def with_trade_shares(df: DataFrame) -> DataFrame:
    """Add each row's percentage of total revenue and of total spending."""
    return with_percent_of_total(
        df,
        sales_contribution_percent="sales_revenue",
        purchase_contribution_percent="purchase_spending",
    )


def with_differences(df: DataFrame) -> DataFrame:
    """Add the difference and ratio of sales to purchases, by quantity and by value."""
    return df.withColumns(
        {
            "quantity_difference": F.col("sales_quantity") - F.col("purchase_quantity"),
            "quantity_ratio": safe_divide("sales_quantity", "purchase_quantity"),
            "value_ratio": safe_divide("sales_revenue", "purchase_spending"),
            "value_difference": F.col("sales_revenue") - F.col("purchase_spending"),
        }
    )


def notable_gap_leaderboards(size: int = 10) -> list[LeaderboardSpec]:
    """Return specs for the top and bottom quantity differences, and the top value ratios where spending is positive."""
    return [
        *top_and_bottom_specs("quantity_difference", size=size),
        top("value_ratio", size, F.col("purchase_spending") > 0),
    ]


def _compare_sales_to_purchases(
    spark: SparkSession,
    source: Source,
    grain: Grain,
    leaderboard_specs: Sequence[LeaderboardSpec],
) -> DataFrame:
    comparison = with_differences(
        checkpoint_reliably(totals(spark, source, grain, *TRADE_LEDGERS))
    )
    log_report(
        f"Sales against purchases by {grain.name}",
        build_leaderboards(comparison, grain.keys, leaderboard_specs),
    )
    return with_trade_shares(comparison)
