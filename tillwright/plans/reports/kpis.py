"""Business-level KPI reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import percent, safe_divide
from tillwright.operators.totals import union_by_name, sum_by
from tillwright.plans.ledgers import (
    PURCHASE_LEDGER,
    BUSINESS,
    END_INVENTORY_LEDGER,
    BEGIN_INVENTORY_LEDGER,
    PRODUCT,
    SALES_LEDGER,
    TRADE_AND_INVENTORY_LEDGERS,
    Ledger,
    totals,
)
from tillwright.plans.masters import select_distinct_values, get_vendor_names
from tillwright.sources.datasets import ACTIVITY, EXPORTS, INVENTORIES, PRICE_LIST
from tillwright.sources.tables import Source, read_table, read_tables


def overall_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row of totals, master data counts and an inventory reconciliation check.

    Inventory reconciles when beginning quantity + purchases - sales equals ending quantity.
    """
    source = read_tables(spark, source, EXPORTS)
    ledgers = (
        SALES_LEDGER.plus(sales_rows="count(*)"),
        PURCHASE_LEDGER.plus(purchase_rows="count(*)"),
        BEGIN_INVENTORY_LEDGER,
        END_INVENTORY_LEDGER,
    )
    kpis = _build_kpi_row(
        spark,
        source,
        ledgers,
        get_vendor_names(spark, source).agg(F.count("*").alias("vendor_count")),
        select_distinct_values(spark, source, [PRICE_LIST], PRODUCT.keys).agg(
            F.count("*").alias("product_count")
        ),
    )
    book_quantity = (
        F.col("begin_inventory_quantity")
        + F.col("purchase_quantity")
        - F.col("sales_quantity")
    )
    discrepancy = F.col("end_inventory_quantity") - book_quantity
    return kpis.select(
        "sales_rows",
        *SALES_LEDGER.measures,
        "purchase_rows",
        *PURCHASE_LEDGER.measures,
        "begin_inventory_quantity",
        "end_inventory_quantity",
        "begin_inventory_value",
        "end_inventory_value",
        "vendor_count",
        "store_count",
        "product_count",
        discrepancy.alias("unexplained_quantity"),
        (discrepancy == 0).alias("inventory_reconciles"),
    )


def business_health(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row of twelve health indicators derived from sales, purchases, inventory and store count."""
    kpis = _build_kpi_row(
        spark, read_tables(spark, source, ACTIVITY), TRADE_AND_INVENTORY_LEDGERS
    )
    return with_health_indicators(kpis).drop(*kpis.columns)


def with_health_indicators(kpis: DataFrame) -> DataFrame:
    """Add the twelve health indicators to an ``overall_kpis`` row."""
    quantity_change = F.col("end_inventory_quantity") - F.col(
        "begin_inventory_quantity"
    )
    value_change = F.col("end_inventory_value") - F.col("begin_inventory_value")
    indicators = {
        "sales_to_purchase_value_ratio": safe_divide(
            "sales_revenue", "purchase_spending"
        ),
        "purchase_to_sales_quantity_ratio": safe_divide(
            "purchase_quantity", "sales_quantity"
        ),
        "inventory_quantity_change": quantity_change,
        "inventory_quantity_change_percent": percent(
            quantity_change, "begin_inventory_quantity"
        ),
        "inventory_value_change": value_change,
        "inventory_value_growth_percent": percent(
            value_change, "begin_inventory_value"
        ),
        "average_sales_value_per_unit": safe_divide("sales_revenue", "sales_quantity"),
        "average_purchase_cost_per_unit": safe_divide(
            "purchase_spending", "purchase_quantity"
        ),
        "sales_purchase_value_difference": F.col("sales_revenue")
        - F.col("purchase_spending"),
        "ending_inventory_to_sales_percent": percent(
            "end_inventory_value", "sales_revenue"
        ),
        "sales_revenue_per_store": safe_divide("sales_revenue", "store_count"),
        "inventory_value_per_store": safe_divide("end_inventory_value", "store_count"),
    }
    return kpis.withColumns(indicators)


def purchase_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with the total quantity, spending and row count of all purchase lines."""
    return totals(
        spark, source, BUSINESS, PURCHASE_LEDGER.plus(purchase_rows="count(*)")
    )


def _build_kpi_row(
    spark: SparkSession,
    source: Source,
    ledgers: tuple[Ledger, ...],
    *extra_counts: DataFrame
) -> DataFrame:
    """Combine the ledger totals, the store count from the inventory snapshots and any extra counts into one row."""
    stores = select_distinct_values(spark, source, INVENTORIES, ["store_number"])
    subtotals = [
        ledger.subtotals(read_table(spark, source, ledger.dataset))
        for ledger in ledgers
    ]
    return sum_by(
        union_by_name(
            [
                *subtotals,
                stores.agg(F.count("store_number").alias("store_count")),
                *extra_counts,
            ]
        )
    )
