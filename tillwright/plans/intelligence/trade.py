"""Published tables comparing sales and purchases by vendor, by store and by pair of dimensions.

Each table is reconciled with the source totals and also exported as CSV, sorted by descending revenue.
Balances are purchases minus sales, and a ratio is 0 when its denominator is not positive.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import divide_if_positive
from tillwright.functions.columns import first_match
from tillwright.functions.segments import SPLIT_MEASURES, segment
from tillwright.operators.lineage import checkpoint_reliably
from tillwright.operators.quantiles import exact_medians
from tillwright.plans.ledgers import (
    PRODUCT,
    STORE,
    TRADE_LEDGERS,
    VENDOR,
    Grain,
    totals,
)
from tillwright.plans.publishing import ComputedTable, publish
from tillwright.plans.reports.comparisons import with_trade_shares
from tillwright.sources.datasets import PURCHASES, SALES
from tillwright.sources.tables import Source
from tillwright.sources.warehouse import Warehouse

_VENDOR_IN_STORE = Grain("vendor in store", STORE.keys + VENDOR.keys, is_fine=True)
_PRODUCT_IN_STORE = Grain("product in store", STORE.keys + PRODUCT.keys, is_fine=True)
_PRODUCT_OF_VENDOR = Grain("product of vendor", VENDOR.keys + PRODUCT.keys)


def vendor_intelligence(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish each vendor's sales, purchases, shares, unit values and median-split segment."""
    return publish(spark, source, warehouse, build_vendor_table().with_csv())


def store_intelligence(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish each store's sales, purchases, shares, unit values and median-split segment.

    A store with no purchase spending has a unit cost and a balance percentage of 0, even if it received goods.
    """
    return publish(spark, source, warehouse, build_store_table().with_csv())


def cross_vendor_store(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish sales and purchases by store and vendor, with shares and a supply signal."""
    table = _build_trade_table(
        "cross_vendor_store", _VENDOR_IN_STORE, _with_supply_metrics_and_shares
    )
    return publish(spark, source, warehouse, table.with_csv())


def cross_store_product(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish sales and purchases by store and product, with a supply signal."""
    table = _build_trade_table(
        "cross_store_product", _PRODUCT_IN_STORE, _with_supply_metrics
    )
    return publish(spark, source, warehouse, table.with_csv())


def cross_vendor_product(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish sales and purchases by vendor and product, with a supply signal."""
    table = _build_trade_table(
        "cross_vendor_product", _PRODUCT_OF_VENDOR, _with_supply_metrics
    )
    return publish(spark, source, warehouse, table.with_csv())


def build_vendor_table() -> ComputedTable:
    return _build_trade_table(
        "vendor_intelligence",
        VENDOR,
        lambda vendors: _with_profile_metrics(vendors, "vendor_segment"),
    )


def build_store_table() -> ComputedTable:
    return _build_trade_table("store_intelligence", STORE, _with_store_metrics)


def quantity_balance() -> Column:
    return F.col("purchase_quantity") - F.col("sales_quantity")


def unit_ratio_columns(otherwise: float | None) -> dict[str, Column]:
    """Return columns for revenue per dollar spent, revenue per unit sold and cost per unit purchased."""
    return {
        "sales_purchase_value_ratio": divide_if_positive(
            "sales_revenue", "purchase_spending", otherwise
        ),
        "average_sales_value": divide_if_positive(
            "sales_revenue", "sales_quantity", otherwise
        ),
        "average_purchase_cost": divide_if_positive(
            "purchase_spending", "purchase_quantity", otherwise
        ),
    }


def _build_trade_table(
    name: str, grain: Grain, add_metrics: Callable[[DataFrame], DataFrame]
) -> ComputedTable:
    """Define a table of sales and purchase totals at ``grain``, plus the columns from ``add_metrics``."""
    return ComputedTable(
        name=name,
        keys=grain.keys,
        reads=(SALES, PURCHASES),
        compute=lambda spark, source: add_metrics(
            totals(spark, source, grain, *TRADE_LEDGERS)
        ),
        adds_up=TRADE_LEDGERS,
        highest_first=["sales_revenue"],
    )


def _with_profile_metrics(totals_df: DataFrame, segment_column: str) -> DataFrame:
    totals_df = checkpoint_reliably(totals_df)
    return with_trade_shares(totals_df).withColumns(
        {
            "quantity_balance": quantity_balance(),
            **unit_ratio_columns(otherwise=0.0),
            "quantity_balance_percent": _balance_percent(),
            segment_column: segment(exact_medians(totals_df, SPLIT_MEASURES)),
        }
    )


def _with_store_metrics(stores: DataFrame) -> DataFrame:
    has_spending = F.col("purchase_spending") > 0
    guarded_columns = ("average_purchase_cost", "quantity_balance_percent")
    profile_df = _with_profile_metrics(stores, "store_segment")
    return profile_df.withColumns(
        {
            name: F.when(has_spending, F.col(name)).otherwise(0.0)
            for name in guarded_columns
        }
    )


def _with_supply_metrics(pairs: DataFrame) -> DataFrame:
    return _with_cross_signal(_with_balances(pairs))


def _with_supply_metrics_and_shares(pairs: DataFrame) -> DataFrame:
    shares_df = with_trade_shares(_with_balances(checkpoint_reliably(pairs)))
    return _with_cross_signal(
        shares_df.withColumn("quantity_balance_percent", _balance_percent())
    )


def _balance_percent() -> Column:
    return divide_if_positive(quantity_balance(), "purchase_quantity", 0.0) * 100


def _with_balances(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns(
        {
            "quantity_balance": quantity_balance(),
            "value_difference": F.col("sales_revenue") - F.col("purchase_spending"),
            "sales_purchase_value_ratio": divide_if_positive(
                "sales_revenue", "purchase_spending", 0.0
            ),
        }
    )


def _with_cross_signal(pairs: DataFrame) -> DataFrame:
    sales_qty = F.col("sales_quantity")
    purchase_qty = F.col("purchase_quantity")
    rules = [
        ((purchase_qty == 0) & (sales_qty > 0), "Sales Without Purchase"),
        ((sales_qty == 0) & (purchase_qty > 0), "Purchase Without Sales"),
        (sales_qty > purchase_qty, "Sales Exceed Purchases"),
        (purchase_qty > sales_qty, "Purchases Exceed Sales"),
    ]
    return pairs.withColumn("cross_signal", first_match(rules, "Balanced Activity"))
