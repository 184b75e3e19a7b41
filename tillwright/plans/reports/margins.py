"""Gross margin on sales after cost of goods sold and excise tax."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import (
    MONEY_TYPE,
    money_total,
    divide_if_positive,
    total,
)
from tillwright.operators.lookups import join_null_safe
from tillwright.operators.totals import union_by_name
from tillwright.sources.datasets import PRICE_LIST, PURCHASES, SALES
from tillwright.sources.tables import Source, read_table

_ITEM_KEYS = ["store_number", "brand"]
_AMOUNT_COLUMNS = ["sales_quantity", "sales_dollars", "excise_tax"]


def sales_gross_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Compute gross margin per store and brand, costing each sale at the latest purchase price as of its date.

    The unit cost is the highest price in the store's latest delivery of the brand, excluding credits. It falls back
    to the brand's first price in the price list. Sales with neither are reported as ``uncosted_revenue`` and
    excluded from the margin.

    Sales and deliveries are aggregated per item and day, then prices are forward-filled in date order. The as-of
    lookup therefore needs no join, and each item has at most one row per day regardless of sales volume.
    """
    sales = read_table(spark, source, SALES).select(
        *_ITEM_KEYS, F.col("sales_date").alias("day"), *_AMOUNT_COLUMNS
    )
    deliveries = read_table(spark, source, PURCHASES).filter(F.col("quantity") > 0)
    purchase_prices = deliveries.select(
        *_ITEM_KEYS, F.col("receiving_date").alias("day"), "purchase_price"
    ).dropna()
    sum_exprs = [F.sum(name).alias(name) for name in _AMOUNT_COLUMNS]
    is_sale = F.bool_or(F.isnull("purchase_price")).alias("is_sale")
    daily_totals = (
        union_by_name([sales, purchase_prices])
        .groupBy(*_ITEM_KEYS, "day")
        .agg(*sum_exprs, is_sale, F.max("purchase_price").alias("paid"))
    )
    as_of_window = Window.partitionBy(*_ITEM_KEYS).orderBy(F.asc_nulls_first("day"))
    daily_totals = daily_totals.withColumn(
        "paid", F.last("paid", ignorenulls=True).over(as_of_window)
    )

    items = daily_totals.groupBy(*_ITEM_KEYS).agg(
        F.bool_or("is_sale").alias("is_sold"),
        money_total("sales_dollars").alias("sales_revenue"),
        money_total("excise_tax").alias("all_tax"),
        money_total(F.col("sales_quantity") * F.col("paid")).alias("paid_cost"),
        *[
            total(F.when(F.isnull("paid"), F.col(name))).alias(f"unpaid_{name}")
            for name in _AMOUNT_COLUMNS
        ],
    )
    price_list = read_table(spark, source, PRICE_LIST).dropna(
        subset=["brand", "purchase_price"]
    )
    fallback_prices = price_list.groupBy("brand").agg(
        F.min_by("purchase_price", "line_no").alias("listed")
    )
    items = join_null_safe(items.filter("is_sold"), fallback_prices, ["brand"], "left")

    uncosted_revenue, uncosted_tax = (
        F.when(F.isnull("listed"), F.col(f"unpaid_{name}")).otherwise(0)
        for name in _AMOUNT_COLUMNS[1:]
    )
    cost = F.col("paid_cost") + F.col("unpaid_sales_quantity") * F.coalesce(
        "listed", F.lit(0)
    )
    costed_revenue = F.col("sales_revenue") - uncosted_revenue
    costed_tax = F.col("all_tax") - uncosted_tax
    margin = costed_revenue - cost - costed_tax
    money_columns = {
        "uncosted_revenue": uncosted_revenue,
        "cost_of_goods": cost,
        "excise_tax": costed_tax,
        "gross_margin": margin,
    }
    return items.select(
        *_ITEM_KEYS,
        "sales_revenue",
        *[
            amount.cast(MONEY_TYPE).alias(name)
            for name, amount in money_columns.items()
        ],
        (divide_if_positive(margin, costed_revenue) * 100).alias("margin_percent"),
    )
