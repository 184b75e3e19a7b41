"""Sorted data feeds for the dashboard's API endpoints.

Feeds that read published tables refresh them first. The refresh is skipped when their inputs are unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.columns import named
from tillwright.functions.stock_risk import RiskThresholds
from tillwright.operators.leaderboards import tie_break_order
from tillwright.plans.intelligence.products import (
    build_product_table,
    build_inventory_table,
)
from tillwright.plans.intelligence.recommendations import build_recommendation_stages
from tillwright.plans.intelligence.trade import build_store_table, build_vendor_table
from tillwright.plans.ledgers import (
    PURCHASE_LEDGER,
    BUSINESS,
    END_INVENTORY_LEDGER,
    PRODUCT,
    SALES_LEDGER,
    TRADE_LEDGERS,
    TRADE_AND_INVENTORY_LEDGERS,
    VENDOR,
    get_measure_names,
    monthly_totals,
    totals,
)
from tillwright.plans.publishing import publish
from tillwright.plans.reports.forecast import build_forecast_table, build_series_table
from tillwright.sources.datasets import PURCHASES, SALES
from tillwright.sources.tables import Source, read_table
from tillwright.sources.warehouse import Warehouse

_TRADE_MEASURES = get_measure_names(TRADE_LEDGERS)
_PRODUCT_COLUMNS = ("product_key", "brand", "description", "classification")


def api_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return the six totals for the dashboard's KPI cards."""
    kpi_columns = {
        "total_sales_revenue": "sales_revenue",
        "total_sales_quantity": "sales_quantity",
        "total_purchase_spending": "purchase_spending",
        "total_purchase_quantity": "purchase_quantity",
        "beginning_inventory_quantity": "begin_inventory_quantity",
        "ending_inventory_quantity": "end_inventory_quantity",
    }
    return totals(spark, source, BUSINESS, *TRADE_AND_INVENTORY_LEDGERS).select(
        *named(kpi_columns)
    )


def api_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly units and revenue for the sales chart, sorted by month."""
    return monthly_totals(
        read_table(spark, source, SALES), SALES_LEDGER, "sales_date"
    ).orderBy("month")


def api_purchases(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly units and spending for the purchase chart, sorted by purchase order month."""
    return monthly_totals(
        read_table(spark, source, PURCHASES), PURCHASE_LEDGER, "po_date"
    ).orderBy("month")


def api_vendors(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each vendor's sales and purchases, highest revenue first."""
    vendors_df = publish(spark, source, warehouse, build_vendor_table()).select(
        *VENDOR.keys, *_TRADE_MEASURES
    )
    return vendors_df.orderBy(F.desc("sales_revenue"), *tie_break_order(VENDOR.keys))


def api_stores(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each store's sales, purchases and segment, highest revenue first."""
    stores_df = publish(spark, source, warehouse, build_store_table())
    feed_df = stores_df.select(
        "store_number", *_TRADE_MEASURES, "sales_purchase_value_ratio", "store_segment"
    )
    return feed_df.orderBy(F.desc("sales_revenue"), *tie_break_order(["store_number"]))


def api_products(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each product's sales, purchases, ending inventory and segment, highest revenue first."""
    feed_df = publish(spark, source, warehouse, build_product_table()).select(
        "product_key",
        *PRODUCT.keys,
        "classification",
        *_TRADE_MEASURES,
        *END_INVENTORY_LEDGER.measures,
        "product_segment",
    )
    return feed_df.orderBy(F.desc("sales_revenue"), "product_key")


def api_inventory(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    thresholds: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Return each product's inventory movement and risk category, highest ending inventory value first."""
    feed_df = publish(
        spark, source, warehouse, build_inventory_table(thresholds)
    ).select(
        *_PRODUCT_COLUMNS,
        "begin_inventory_quantity",
        "end_inventory_quantity",
        "begin_inventory_value",
        "end_inventory_value",
        "inventory_quantity_change",
        "inventory_value_change",
        "inventory_value_growth_percent",
        "ending_inventory_to_sales_percent",
        "risk_category",
    )
    return feed_df.orderBy(F.desc("end_inventory_value"), "product_key")


def api_recommendations(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    thresholds: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Return all recommendations in rank order."""
    ranked_df = publish(
        spark, source, warehouse, *build_recommendation_stages(thresholds)
    ).orderBy("list_position")
    return ranked_df.select(
        *_PRODUCT_COLUMNS,
        *_TRADE_MEASURES,
        *END_INVENTORY_LEDGER.measures,
        "risk_category",
        "recommendation_category",
        "recommendation_priority",
        "recommendation",
        "recommended_action",
        "recommendation_priority_score",
    )


def api_forecast(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    horizon: int = 3,
) -> DataFrame:
    """Return the trend-based revenue forecast for the next ``horizon`` months, sorted by date."""
    forecast_df = publish(
        spark, source, warehouse, build_series_table(), build_forecast_table(horizon)
    )
    return forecast_df.withColumnRenamed("forecast_date", "date").orderBy("date")
