"""End-to-end pipeline from the exports and uploads to the dashboard tables."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import money_total
from tillwright.functions.stock_risk import RiskThresholds
from tillwright.operators.totals import union_by_name
from tillwright.plans.intelligence.products import build_product_table
from tillwright.plans.intelligence.recommendations import build_recommendation_stages
from tillwright.plans.intelligence.trade import build_store_table, build_vendor_table
from tillwright.plans.ledgers import SALES_LEDGER
from tillwright.plans.loads.refresh import run_loads
from tillwright.plans.loads.rules import TradingPeriod
from tillwright.plans.publishing import publish_together
from tillwright.plans.reports.forecast import build_forecast_table, build_series_table
from tillwright.plans.uploads.applying import append_uploaded_sales
from tillwright.plans.uploads.parsing import is_sales_upload
from tillwright.sources.datasets import PRICE_LIST, UPLOADS, Dataset
from tillwright.sources.tables import Source, conform_to_schema, read_table
from tillwright.sources.warehouse import Snapshot, Warehouse

# Maps each dashboard table with sales and purchase measures to the grouping column for its control totals.
_LABELS = {
    "vendor_intelligence": "vendor_segment",
    "store_intelligence": "store_segment",
    "product_intelligence": "product_segment",
    "inventory_intelligence": "risk_category",
    "recommendation_engine": "recommendation_category",
}


def warehouse_to_dashboard(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    uploads: Source | None = None,
    strict: bool = False,
    period: TradingPeriod = TradingPeriod(),
    thresholds: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Load the exports, append the accepted uploads and publish the six dashboard tables from the warehouse.

    Rejected rows and files are excluded from all totals. Returns the published tables' control totals by segment,
    category or forecast month. Reruns are idempotent: steps with unchanged inputs are skipped and no upload is applied
    twice. ``uploads`` is the location of the uploads and defaults to ``source``.
    """
    warehouse = warehouse or Warehouse(spark)
    run_loads(warehouse, source, strict, period, keep_uploads=True)
    append_uploaded_sales(
        warehouse,
        read_table(spark, uploads or source, UPLOADS).filter(is_sales_upload()),
    )

    # Every loaded sale has a date, so here the monthly series can also be reconciled against the sales totals.
    forecast_chain = [
        replace(build_series_table(), adds_up=[SALES_LEDGER]),
        build_forecast_table(),
    ]
    chains = [
        build_recommendation_stages(thresholds),
        [build_product_table()],
        [build_vendor_table()],
        [build_store_table()],
        forecast_chain,
    ]
    return _compute_control_totals(
        publish_together(
            spark, _WarehouseSource(warehouse.snapshot()), warehouse, chains
        )
    )


@dataclass(frozen=True)
class _WarehouseSource:
    """A source backed by a warehouse snapshot, with the product master in place of the price list."""

    tables: Snapshot

    def input_table(self, dataset: Dataset) -> DataFrame:
        df = self.tables.read(self._name(dataset))
        missing_columns = {
            name: F.lit(None) for name in dataset.columns if name not in df.columns
        }
        return conform_to_schema(df.withColumns(missing_columns), dataset)

    def input_version(self, dataset: Dataset) -> str:
        return " ".join(self.tables.paths(self._name(dataset)))

    @staticmethod
    def _name(dataset: Dataset) -> str:
        return "products" if dataset is PRICE_LIST else dataset.loaded


def _compute_control_totals(snapshot: Snapshot) -> DataFrame:
    def group_by_label(table: str, label_column: str) -> GroupedData:
        return snapshot.read(table).groupBy(
            F.lit(table).alias("table_name"), F.col(label_column).alias("label")
        )

    row_count = F.count("*").alias("row_count")
    amount_totals = [
        money_total(name).alias(name) for name in ("sales_revenue", "purchase_spending")
    ]
    forecast_total = F.sum("forecast_sales_revenue").alias("forecast_sales_revenue")
    trade_dfs = [
        group_by_label(table, label_column).agg(row_count, *amount_totals)
        for table, label_column in _LABELS.items()
    ]
    return union_by_name(
        [
            *trade_dfs,
            group_by_label("sales_forecast", "forecast_month").agg(
                row_count, forecast_total
            ),
        ]
    )
