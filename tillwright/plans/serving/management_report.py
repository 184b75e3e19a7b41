"""Extracts for the ten-page management report, published as tables and CSV files for import into a BI tool."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import money_total
from tillwright.functions.stock_risk import RiskThresholds
from tillwright.operators.totals import union_by_name
from tillwright.plans.intelligence.products import build_product_table
from tillwright.plans.intelligence.recommendations import (
    LIST_STAGE,
    build_recommendation_stages,
    summarize_products,
)
from tillwright.plans.intelligence.trade import build_store_table, build_vendor_table
from tillwright.plans.ledgers import VENDOR
from tillwright.plans.publishing import ComputedTable, DerivedTable, publish_together
from tillwright.plans.reports.forecast import (
    fit_trend,
    build_forecast_table,
    build_series_table,
)
from tillwright.plans.reports.kpis import overall_kpis, with_health_indicators
from tillwright.plans.reports.performance import (
    sales_by_city,
    vendor_purchase_performance,
)
from tillwright.plans.reports.trends import monthly_purchase_trend, with_sales_growth
from tillwright.sources.datasets import EXPORTS, INVENTORIES, PURCHASES, SALES
from tillwright.sources.tables import Source
from tillwright.sources.warehouse import Warehouse

# Report pages in order. Each page maps its extracts to their headline metric columns.
PAGES = {
    "Executive summary": {"executive_kpis": "sales_revenue"},
    "Sales": {"monthly_sales_growth": "sales_amount", "sales_by_city": "sales_amount"},
    "Purchases": {
        "monthly_purchase_trend": "purchase_amount",
        "vendor_purchase_performance": "purchase_spending",
    },
    "Vendors": {"vendor_intelligence": "sales_revenue"},
    "Stores": {"store_intelligence": "sales_revenue"},
    "Products": {"product_intelligence": "sales_revenue"},
    "Stock and risk": {
        "inventory_intelligence": "end_inventory_value",
        "risk_summary": "end_inventory_value",
    },
    "Opportunities": {
        "opportunity_intelligence": "sales_revenue",
        "opportunity_summary": "sales_revenue",
    },
    "Forecast": {
        "sales_forecast_fit": "sales_revenue",
        "sales_forecast": "forecast_sales_revenue",
    },
    "Recommendations": {
        "recommendation_engine": "sales_revenue",
        "priority_summary": "sales_revenue",
    },
}
# Maps each product summary to its grouping column in the ranked recommendations table.
_SUMMARY_DIMENSIONS = {
    "risk_summary": "risk_category",
    "opportunity_summary": "opportunity_signal",
    "priority_summary": "recommendation_priority",
}


def management_report_extracts(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    thresholds: RiskThresholds = RiskThresholds(),
    horizon: int = 3,
) -> DataFrame:
    """Publish each report extract as a table and as ``<extract>_csv``, and return a manifest.

    The manifest lists each extract's page, row count and headline column total, computed from the
    published table so that an import can be reconciled against it.
    """
    extract_names = {name for page_extracts in PAGES.values() for name in page_extracts}
    chains = [
        [*build_recommendation_stages(thresholds), *_product_summary_tables()],
        [build_series_table(), *_sales_trend_tables(), build_forecast_table(horizon)],
        *[
            [table]
            for table in (
                build_product_table(),
                build_vendor_table(),
                build_store_table(),
                *_report_tables(),
            )
        ],
    ]
    chains_with_csv = [
        [table.with_csv() if table.name in extract_names else table for table in chain]
        for chain in chains
    ]
    snapshot = publish_together(spark, source, warehouse, chains_with_csv)
    return union_by_name(
        snapshot.read(name).agg(
            F.lit(page_number).alias("page_number"),
            F.lit(page).alias("page"),
            F.lit(name).alias("extract"),
            F.count("*").alias("row_count"),
            F.lit(headline_column).alias("headline_column"),
            money_total(headline_column).alias("headline_total"),
        )
        for page_number, (page, page_extracts) in enumerate(PAGES.items(), start=1)
        for name, headline_column in page_extracts.items()
    )


def _product_summary_tables() -> list[DerivedTable]:
    return [
        DerivedTable(
            name=name,
            keys=["label"],
            reads=LIST_STAGE.name,
            derive=summarize_products,
            parameters=(dimension,),
            highest_first=["product_count"],
        )
        for name, dimension in _SUMMARY_DIMENSIONS.items()
    ]


def _sales_trend_tables() -> list[DerivedTable]:
    """Define the growth and trend tables, reusing the forecast's monthly series to avoid two extra sales scans."""

    def compute_growth(series_df: DataFrame) -> DataFrame:
        monthly_df = series_df.select(
            F.date_format("month_start", "yyyy-MM"), "sales_quantity", "sales_revenue"
        )
        return with_sales_growth(monthly_df.toDF("month", "units_sold", "sales_amount"))

    series_table_name = build_series_table().name
    return [
        DerivedTable(
            name="monthly_sales_growth",
            keys=["month"],
            reads=series_table_name,
            derive=compute_growth,
        ),
        DerivedTable(
            name="sales_forecast_fit",
            keys=["month_start"],
            reads=series_table_name,
            derive=fit_trend,
        ),
    ]


def _report_tables() -> list[ComputedTable]:
    return [
        ComputedTable(
            name="executive_kpis",
            keys=[],
            reads=EXPORTS,
            compute=lambda spark, source: with_health_indicators(
                overall_kpis(spark, source)
            ),
        ),
        ComputedTable(
            name="sales_by_city",
            keys=["city"],
            reads=(SALES, *INVENTORIES),
            compute=sales_by_city,
            highest_first=["sales_amount"],
        ),
        ComputedTable(
            name="monthly_purchase_trend",
            keys=["month"],
            reads=[PURCHASES],
            compute=monthly_purchase_trend,
        ),
        ComputedTable(
            name="vendor_purchase_performance",
            keys=VENDOR.keys,
            reads=[PURCHASES],
            compute=vendor_purchase_performance,
            highest_first=["purchase_spending"],
        ),
    ]
