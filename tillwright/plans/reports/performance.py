"""Sales and purchase performance reports by store, vendor, product, classification and city.

Shares are percentages of the report's own total, and ratios are null when the denominator is 0.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import safe_divide
from tillwright.operators.leaderboards import top_and_bottom_specs, build_leaderboards
from tillwright.operators.lineage import checkpoint_reliably
from tillwright.operators.ranking import with_ranks
from tillwright.operators.totals import (
    grand_total,
    build_sum_exprs,
    with_percent_of_total,
)
from tillwright.plans.ledgers import (
    PURCHASE_LEDGER,
    CLASSIFICATION,
    KNOWN_STORE,
    KNOWN_VENDOR,
    PRODUCT,
    SALES_LEDGER,
    STORE,
    VENDOR,
    Grain,
    totals,
)
from tillwright.plans.masters import store_master
from tillwright.reporting import log_report
from tillwright.sources.tables import Source

_UNITS_AND_AMOUNT_LEDGER = SALES_LEDGER.named("units_sold", "sales_amount")


def store_sales_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Rank stores by revenue, with transaction count, average price and shares. Null stores are excluded."""
    return _rank_by_revenue(spark, source, KNOWN_STORE)


def product_sales_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products by revenue, with transaction count, average price and shares. Spelling variants are not merged."""
    return _rank_by_revenue(spark, source, PRODUCT)


def vendor_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return units and revenue per vendor number and name, including sales where either is missing."""
    return totals(spark, source, VENDOR, _UNITS_AND_AMOUNT_LEDGER)


def vendor_sales_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales, average unit value (0 if no units) and revenue share per vendor with a non-null number."""
    vendors = checkpoint_reliably(totals(spark, source, KNOWN_VENDOR, SALES_LEDGER))
    unit_value = F.coalesce(safe_divide("sales_revenue", "sales_quantity"), F.lit(0.0))
    with_unit_value = vendors.withColumn("average_selling_value", unit_value)
    return with_percent_of_total(
        with_unit_value, sales_contribution_percent="sales_revenue"
    )


def classification_sales_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales, average price and revenue share per classification. Unclassified sales are excluded."""
    classifications = checkpoint_reliably(
        totals(spark, source, CLASSIFICATION, SALES_LEDGER)
    )
    with_avg_price = classifications.withColumn(
        "average_selling_price", safe_divide("sales_revenue", "sales_quantity")
    )
    return with_percent_of_total(
        with_avg_price, sales_contribution_percent="sales_revenue"
    )


def store_quantity_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each store's quantity rank with its revenue rank, and its average price with the overall average."""
    stores = checkpoint_reliably(totals(spark, source, STORE, _UNITS_AND_AMOUNT_LEDGER))
    with_avg_prices = stores.withColumns(
        {
            "average_selling_price": safe_divide("sales_amount", "units_sold"),
            "overall_selling_price": safe_divide(
                grand_total(stores, "sales_amount"), grand_total(stores, "units_sold")
            ),
        }
    )
    ranked = with_ranks(
        with_avg_prices,
        dense=False,
        quantity_rank="units_sold",
        revenue_rank="sales_amount",
    )
    return ranked.withColumn(
        "rank_difference", F.col("quantity_rank") - F.col("revenue_rank")
    )


def sales_by_city(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales and the number of stores with sales per store master city. Unmatched sales get a null city."""
    stores = totals(spark, source, STORE, _UNITS_AND_AMOUNT_LEDGER)
    stores_with_city = stores.join(store_master(spark, source), "store_number", "left")
    store_count = F.count("store_number").alias("stores_with_sales")
    return stores_with_city.groupBy("city").agg(
        *build_sum_exprs(stores, _UNITS_AND_AMOUNT_LEDGER.measures), store_count
    )


def store_purchase_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Rank stores by spending, with transaction count, average cost and shares. Null stores are excluded."""
    return _rank_by_spending(spark, source, KNOWN_STORE)


def vendor_purchase_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Rank vendors by spending, with transaction count, average cost (0 if no units) and shares.

    Null vendor numbers are excluded.
    """
    return _rank_by_spending(spark, source, KNOWN_VENDOR).fillna(
        {"average_purchase_price": 0.0}
    )


def purchase_by_store(spark: SparkSession, source: Source) -> DataFrame:
    """Rank stores by spending, including null stores so that the totals reconcile with the ledger."""
    return _rank_by_spending(spark, source, STORE)


def purchase_by_vendor(spark: SparkSession, source: Source) -> DataFrame:
    """Rank vendors by spending, including null vendors so that the totals reconcile with the ledger."""
    return _rank_by_spending(spark, source, VENDOR)


def product_purchase_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return purchases, average cost and spending share per product."""
    return _compute_spending_shares(spark, source, PRODUCT)


def classification_purchase_performance(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Return purchases, average cost and spending share per classification. Unclassified lines are excluded."""
    return _compute_spending_shares(spark, source, CLASSIFICATION)


def purchase_price_analysis(spark: SparkSession, source: Source) -> DataFrame:
    """Return the quantity-weighted list price and number of distinct descriptions per vendor.

    Logs the top and bottom ten vendors by weighted price, and the weighted price across all purchases.
    """
    ledger = PURCHASE_LEDGER.named("purchase_quantity", "purchase_amount").plus(
        purchase_transactions="count(dollars)",
        listed_amount="sum(purchase_price * quantity)",
    )
    vendor_products = totals(
        spark, source, Grain("vendor range", (*VENDOR.keys, "description")), ledger
    )
    vendors = checkpoint_reliably(
        vendor_products.groupBy(*VENDOR.keys)
        .agg(
            *build_sum_exprs(vendor_products, ledger.measures),
            F.count("description").alias("unique_products")
        )
        .withColumn(
            "weighted_avg_purchase_price",
            safe_divide("listed_amount", "purchase_quantity"),
        )
    )
    overall_price = safe_divide(
        F.sum("listed_amount"), F.sum("purchase_quantity")
    ).alias("weighted_avg_purchase_price")
    log_report("Weighted price of all purchases", vendors.agg(overall_price))
    leaderboards = build_leaderboards(
        vendors, VENDOR.keys, top_and_bottom_specs("weighted_avg_purchase_price")
    )
    log_report("Vendors by weighted price", leaderboards)
    return with_percent_of_total(
        vendors, purchase_contribution_percent="purchase_amount"
    ).drop("listed_amount")


def _rank_by_revenue(spark: SparkSession, source: Source, grain: Grain) -> DataFrame:
    sales_totals = checkpoint_reliably(
        totals(spark, source, grain, SALES_LEDGER.plus(sales_transactions="count(*)"))
    )
    with_avg_price = sales_totals.withColumn(
        "average_selling_price", safe_divide("sales_revenue", "sales_quantity")
    )
    with_shares = with_percent_of_total(
        with_avg_price,
        sales_contribution_percent="sales_revenue",
        unit_contribution_percent="sales_quantity",
    )
    return with_ranks(with_shares, dense=True, revenue_rank="sales_revenue")


def _rank_by_spending(spark: SparkSession, source: Source, grain: Grain) -> DataFrame:
    purchase_totals = checkpoint_reliably(
        totals(
            spark,
            source,
            grain,
            PURCHASE_LEDGER.plus(purchase_transactions="count(dollars)"),
        )
    )
    with_shares = with_percent_of_total(
        purchase_totals.withColumn(
            "average_purchase_price",
            safe_divide("purchase_spending", "purchase_quantity"),
        ),
        purchase_contribution_percent="purchase_spending",
        quantity_contribution_percent="purchase_quantity",
    )
    return with_ranks(with_shares, dense=True, spending_rank="purchase_spending")


def _compute_spending_shares(
    spark: SparkSession, source: Source, grain: Grain
) -> DataFrame:
    purchase_totals = checkpoint_reliably(totals(spark, source, grain, PURCHASE_LEDGER))
    with_avg_price = purchase_totals.withColumn(
        "average_purchase_price", safe_divide("purchase_spending", "purchase_quantity")
    )
    return with_percent_of_total(
        with_avg_price, purchase_contribution_percent="purchase_spending"
    )
