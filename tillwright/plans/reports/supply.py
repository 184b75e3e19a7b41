"""Vendor lead time, stock availability and replenishment reports.

Rows are pre-aggregated by date or by duration in days, so window partition sizes are bounded by the date range
regardless of how many rows a vendor or item has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import safe_divide, total
from tillwright.functions.text import trim_string_columns
from tillwright.operators.audit import collect_metrics, require
from tillwright.operators.lineage import checkpoint_reliably
from tillwright.operators.lookups import join_null_safe
from tillwright.operators.totals import union_by_name, sum_by
from tillwright.plans.loads.rules import TradingPeriod
from tillwright.sources.datasets import (
    BEGIN_INVENTORY,
    END_INVENTORY,
    INVOICES,
    PURCHASES,
    SALES,
)
from tillwright.sources.tables import Source, read_table

_STORE_BRAND_KEYS = ["store_number", "brand"]


def vendor_delivery_and_payment_times(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize order-to-receipt days (per order line) and invoice-to-payment days for each vendor number.

    Durations that are negative or missing a date are counted as unusable and excluded from the mean, exact median
    and maximum.
    """
    vendor_keys = ["vendor_number"]
    delivery_stats_df = _duration_statistics(
        _delivery_days_histogram(spark, source), vendor_keys
    )
    payment_stats_df = _duration_statistics(
        _duration_histogram(
            read_table(spark, source, INVOICES), "invoice_date", "pay_date"
        ),
        vendor_keys,
    )
    unioned_df = union_by_name(
        stats_df.toDF(
            *vendor_keys,
            valid_count_col,
            invalid_count_col,
            *[f"{stat}_{duration_type}_days" for stat in ("avg", "median", "max")],
        )
        for stats_df, valid_count_col, invalid_count_col, duration_type in (
            (delivery_stats_df, "delivery_lines", "unusable_lines", "delivery"),
            (payment_stats_df, "paid_invoices", "unusable_invoices", "payment"),
        )
    )
    merged_df = unioned_df.groupBy(*vendor_keys).agg(
        *[F.max(name).alias(name) for name in unioned_df.columns[1:]]
    )
    return merged_df.fillna(
        0, [name for name in unioned_df.columns[1:] if not name.endswith("_days")]
    )


def stock_availability(
    spark: SparkSession, source: Source, period: TradingPeriod = TradingPeriod()
) -> DataFrame:
    """Compute stockouts, average stock and turnover for each inventory id from its running balance over the period.

    An id is tracked from the beginning inventory snapshot or, if absent from it, from its first delivery or sale. It
    is out of stock on days that end with a balance of 0 or less. The balance changes only on days with a movement,
    so each such row is weighted by the days until the next one instead of generating a row per calendar day.
    """
    begin_inventory_df, purchases_df, sales_df = (
        read_table(spark, source, dataset)
        for dataset in (BEGIN_INVENTORY, PURCHASES, SALES)
    )
    movements_df = union_by_name(
        [
            begin_inventory_df.withColumn("day", F.lit(period.first_day)).selectExpr(
                "inventory_id", "day", "on_hand AS added"
            ),
            purchases_df.selectExpr(
                "inventory_id", "receiving_date AS day", "quantity AS added"
            ),
            sales_df.selectExpr(
                "inventory_id", "sales_date AS day", "sales_quantity AS sold"
            ),
        ]
    )
    movements_df = trim_string_columns(
        movements_df.filter(F.col("day").between(period.first_day, period.last_day))
    )
    daily_df = sum_by(
        movements_df.filter(F.col("inventory_id") != ""), ["inventory_id", "day"]
    )

    item_window = Window.partitionBy("inventory_id").orderBy("day")
    stock = F.col("stock")
    next_movement_date = F.coalesce(
        F.lead("day").over(item_window), F.date_add(F.lit(period.last_day), 1)
    )
    stock_levels_df = daily_df.withColumns(
        {
            "stock": F.sum(F.col("added") - F.col("sold")).over(item_window),
            "days": F.datediff(next_movement_date, "day"),
        }
    )
    # Gaps and islands: the running count of in-stock rows is constant during a stockout, so it groups that stockout's rows.
    islands = stock_levels_df.withColumn(
        "spell", F.count_if(stock > 0).over(item_window)
    ).groupBy("inventory_id", "spell")
    islands = islands.agg(
        F.sum("days").alias("days"),
        total(F.when(stock <= 0, F.col("days"))).alias("days_out"),
        total(F.when(stock > 0, stock.cast("decimal(20,0)") * F.col("days"))).alias(
            "unit_days"
        ),
        F.sum("sold").alias("sold"),
    )
    items_df = islands.groupBy("inventory_id").agg(
        F.sum("days").cast("int").alias("tracked_days"),
        F.sum("days_out").cast("int").alias("stockout_days"),
        F.count_if(F.col("days_out") > 0).cast("int").alias("stockout_spells"),
        F.max("days_out").cast("int").alias("longest_stockout_days"),
        safe_divide(F.sum("unit_days"), F.sum("days")).alias("average_stock"),
        F.sum("sold").alias("sold_quantity"),
    )
    return items_df.withColumn(
        "turnover", safe_divide("sold_quantity", "average_stock")
    )


def replenishment_orders(
    spark: SparkSession, source: Source, cover_days: int = 30
) -> DataFrame:
    """Return the order quantity and vendor per store and brand to cover the lead time plus ``cover_days``.

    Only brands in the store's ending inventory are ordered. Daily demand is the item's dated sales divided by the date
    span of the whole sales table. The vendor comes from the item's latest purchase order. The lead time is that
    vendor's median delivery time, falling back to the median of all deliveries, rounded up.
    """
    require(cover_days >= 0, "The days of cover cannot be negative")
    sales_df = read_table(spark, source, SALES).dropna(subset="sales_date")
    purchases_df = read_table(spark, source, PURCHASES)
    delivery_histogram_df = checkpoint_reliably(_delivery_days_histogram(spark, source))
    global_metrics = collect_metrics(
        sales_df.agg(
            (F.datediff(F.max("sales_date"), F.min("sales_date")) + 1).alias("span")
        ),
        _duration_statistics(delivery_histogram_df, []).select(
            F.ceil("median").alias("lead_days")
        ),
    )

    end_inventory_df = read_table(spark, source, END_INVENTORY).select(
        *_STORE_BRAND_KEYS, "on_hand", F.lit(1).alias("counts")
    )
    items_df = sum_by(
        union_by_name(
            [end_inventory_df, sales_df.select(*_STORE_BRAND_KEYS, "sales_quantity")]
        ).dropna(subset=_STORE_BRAND_KEYS),
        _STORE_BRAND_KEYS,
    )
    items_df = items_df.filter((F.col("counts") > 0) & (F.col("sales_quantity") > 0))
    latest_vendor = F.min(F.struct(-F.unix_date("po_date"), "vendor_number"))[
        "vendor_number"
    ].alias("vendor_number")
    latest_vendors_df = (
        purchases_df.dropna(subset=[*_STORE_BRAND_KEYS, "po_date", "vendor_number"])
        .groupBy(*_STORE_BRAND_KEYS)
        .agg(latest_vendor)
    )
    lead_times_df = _duration_statistics(
        delivery_histogram_df.dropna(), ["vendor_number"]
    ).select("vendor_number", "median")
    items_df = join_null_safe(
        items_df.join(latest_vendors_df, _STORE_BRAND_KEYS, "left"),
        lead_times_df,
        ["vendor_number"],
        "left",
    ).select(
        *_STORE_BRAND_KEYS,
        "vendor_number",
        F.greatest("on_hand", F.lit(0)).alias("on_hand"),
        F.col("sales_quantity").alias("sold_quantity"),
        F.coalesce(F.ceil("median"), F.lit(global_metrics["lead_days"] or 0))
        .cast("int")
        .alias("lead_days"),
    )

    span_days = global_metrics["span"] or 1
    unit_days_expr = (
        f"CAST(sold_quantity AS decimal(20, 0)) * (lead_days + {int(cover_days)})"
    )
    target_stock = F.expr(f"({unit_days_expr} + {span_days - 1}) div {span_days}")
    orders_df = items_df.withColumns(
        {
            "target_stock": target_stock,
            "order_quantity": target_stock - F.col("on_hand"),
        }
    )
    return orders_df.filter(F.col("order_quantity") > 0)


def _delivery_days_histogram(spark: SparkSession, source: Source) -> DataFrame:
    return _duration_histogram(
        read_table(spark, source, PURCHASES), "po_date", "receiving_date"
    )


def _duration_histogram(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Count rows per vendor and duration in ``days``, which is null if negative or if either date is missing."""
    days = F.datediff(F.col(end_col).cast("date"), F.col(start_col).cast("date"))
    return df.groupBy("vendor_number", F.when(days >= 0, days).alias("days")).count()


def _duration_statistics(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the valid and invalid duration counts per key, and the mean, ``median`` and maximum valid duration."""
    if "vendor_number" not in keys:
        histogram_df = sum_by(histogram_df.drop("vendor_number"), [*keys, "days"])
    valid_count = F.when(F.isnotnull("days"), F.col("count"))
    key_window = Window.partitionBy(*keys)
    cumulative_df = histogram_df.withColumns(
        {
            "passed": F.sum(valid_count).over(key_window.orderBy("days")),
            "all": F.sum(valid_count).over(key_window),
        }
    )

    def min_days_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("days")))

    midpoint_offset = 2 * F.col("passed") - F.col("all")
    return cumulative_df.groupBy(*keys).agg(
        total(valid_count),
        total(F.when(F.isnull("days"), F.col("count"))),
        safe_divide(F.sum(F.col("days") * F.col("count")), F.sum(valid_count)),
        (
            (min_days_where(midpoint_offset >= 0) + min_days_where(midpoint_offset > 0))
            / 2
        ).alias("median"),
        F.max("days"),
    )
