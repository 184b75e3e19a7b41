"""Top-ten panels for the owner dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.columns import named
from tillwright.functions.stock_risk import RiskThresholds
from tillwright.operators.leaderboards import top_n_rows, tie_break_order
from tillwright.operators.totals import union_by_name
from tillwright.plans.intelligence.products import build_product_table
from tillwright.plans.intelligence.recommendations import build_recommendation_stages
from tillwright.plans.intelligence.trade import build_store_table, build_vendor_table
from tillwright.plans.publishing import publish_together
from tillwright.sources.tables import Source
from tillwright.sources.warehouse import Snapshot, Warehouse

_PANEL_COLUMNS = ("entity_number", "entity_name", "amount", "label")
# Maps each panel to its published table, followed by the source columns for _PANEL_COLUMNS.
_PANELS = {
    "vendors": (
        "vendor_intelligence",
        "vendor_number",
        "vendor_name",
        "sales_revenue",
        None,
    ),
    "stores": (
        "store_intelligence",
        "store_number",
        None,
        "sales_revenue",
        "store_segment",
    ),
    "products": (
        "product_intelligence",
        "brand",
        "product_key",
        "sales_revenue",
        "product_segment",
    ),
    "inventory": (
        "inventory_intelligence",
        "brand",
        "product_key",
        "end_inventory_value",
        "risk_category",
    ),
    "recommendations": (
        "recommendation_engine",
        "brand",
        "product_key",
        "sales_revenue",
        "recommendation_category",
    ),
}


def owner_dashboard_lists(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    thresholds: RiskThresholds = RiskThresholds(),
    size: int = 10,
) -> DataFrame:
    """Refresh the published tables and return the owner dashboard's five panels."""
    chains = [
        build_recommendation_stages(thresholds),
        [build_product_table()],
        [build_vendor_table()],
        [build_store_table()],
    ]
    return build_dashboard_panels(
        publish_together(spark, source, warehouse, chains), size
    )


def build_dashboard_panels(snapshot: Snapshot, size: int = 10) -> DataFrame:
    """Return the top ``size`` rows from each of the five panel tables in the snapshot."""

    def build_panel(name: str, table: str, *source_columns: str | None) -> DataFrame:
        df = snapshot.read(table)
        columns = named(
            {
                alias: column or F.lit(None).cast("string")
                for alias, column in zip(_PANEL_COLUMNS, source_columns)
            }
        )
        if "list_position" in df.columns:
            top_df = df.filter(F.col("list_position") <= size).select(
                F.col("list_position").cast("int"), *columns
            )
        else:
            top_df = top_n_rows(
                df.select(*columns),
                [F.desc("amount"), *tie_break_order(_PANEL_COLUMNS[:2])],
                size,
            )
        return top_df.select(
            F.lit(name).alias("panel"), "list_position", *_PANEL_COLUMNS
        )

    return union_by_name(build_panel(name, *spec) for name, spec in _PANELS.items())
