"""Split vendors, stores and products into four segments. "High" means at or above the dimension's exact median."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import percent
from tillwright.functions.columns import label_by_sign, first_match
from tillwright.functions.segments import (
    SEGMENTS,
    SPLIT_MEASURES,
    purchase_scale,
    sales_scale,
    segment,
)
from tillwright.operators.leaderboards import top_n_rows_per_group, tie_break_order
from tillwright.operators.lineage import checkpoint_reliably
from tillwright.operators.quantiles import exact_medians
from tillwright.operators.totals import build_sum_exprs
from tillwright.plans.ledgers import (
    ENTITY_COLUMNS,
    KNOWN_STORE,
    KNOWN_VENDOR,
    PRODUCT,
    TRADE_LEDGERS,
    get_measure_names,
    totals,
    totals_by_dimension,
)
from tillwright.plans.reports.comparisons import with_trade_shares
from tillwright.sources.tables import Source

_GRAINS = (KNOWN_VENDOR, KNOWN_STORE, PRODUCT)


def vendor_performance_segmentation(spark: SparkSession, source: Source) -> DataFrame:
    """Segment vendors with a non-null vendor number, and label how units sold compare with units purchased."""
    vendors_df = checkpoint_reliably(
        totals(spark, source, KNOWN_VENDOR, *TRADE_LEDGERS)
    )
    medians = exact_medians(vendors_df, SPLIT_MEASURES)
    sales_qty = F.col("sales_quantity")
    purchase_qty = F.col("purchase_quantity")
    # The sign of (sales_qty / purchase_qty - 1), computed without division.
    balance_sign = F.signum(sales_qty - purchase_qty) * F.signum(purchase_qty)
    balance_label = label_by_sign(
        balance_sign, "Sales > Purchases", "Sales < Purchases", "Sales = Purchases"
    )
    return vendors_df.withColumns(
        {
            "sales_scale": sales_scale(medians),
            "purchase_scale": purchase_scale(medians),
            "segment": segment(medians),
            "balance_label": F.when(purchase_qty == 0, "No Purchase Data").otherwise(
                balance_label
            ),
        }
    )


def store_performance_segmentation(spark: SparkSession, source: Source) -> DataFrame:
    """Segment stores with a non-null store number, adding quantity difference and revenue and spending shares."""
    stores_df = checkpoint_reliably(totals(spark, source, KNOWN_STORE, *TRADE_LEDGERS))
    comparison_df = stores_df.withColumn(
        "quantity_difference", F.col("sales_quantity") - F.col("purchase_quantity")
    )
    return with_trade_shares(comparison_df).withColumn(
        "segment", segment(exact_medians(stores_df, SPLIT_MEASURES))
    )


def product_performance_segmentation(spark: SparkSession, source: Source) -> DataFrame:
    """Segment products, including the revenue and spending medians used as thresholds."""
    products_df = checkpoint_reliably(totals(spark, source, PRODUCT, *TRADE_LEDGERS))
    medians = exact_medians(products_df, SPLIT_MEASURES)
    return products_df.withColumns(
        {
            "sales_median": F.lit(medians["sales_revenue"]).cast("double"),
            "purchase_median": F.lit(medians["purchase_spending"]).cast("double"),
            "segment": segment(medians),
        }
    )


def segment_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the member count, totals and shares of each vendor, store and product segment.

    Products with a null brand are included in the totals but excluded from the member count.
    """
    entities_df = _segment_entities(spark, source)
    segment_order = (
        F.array_position(F.lit(list(SEGMENTS)), F.col("segment"))
        .cast("int")
        .alias("segment_order")
    )
    segments_df = entities_df.groupBy("dimension", "segment", segment_order).agg(
        F.count("entity_number").alias("member_count"),
        *build_sum_exprs(entities_df, get_measure_names(TRADE_LEDGERS)),
    )
    dimension_window = Window.partitionBy("dimension")
    return segments_df.withColumns(
        {
            "quantity_difference": F.col("sales_quantity") - F.col("purchase_quantity"),
            "sales_contribution_percent": percent(
                "sales_revenue", F.sum("sales_revenue").over(dimension_window)
            ),
            "purchase_contribution_percent": percent(
                "purchase_spending", F.sum("purchase_spending").over(dimension_window)
            ),
        }
    )


def segment_leaders(spark: SparkSession, source: Source, size: int = 5) -> DataFrame:
    """Return the top vendors, stores and products by revenue in each segment."""
    sort_order = [F.desc("sales_revenue"), *tie_break_order(ENTITY_COLUMNS)]
    top_n_df = top_n_rows_per_group(
        _segment_entities(spark, source), ["dimension", "segment"], sort_order, size
    )
    return top_n_df.select(
        "dimension", "segment", "list_position", *ENTITY_COLUMNS, *SPLIT_MEASURES
    )


def _segment_entities(spark: SparkSession, source: Source) -> DataFrame:
    """Segment all three dimensions, each by its own medians, using a single scan and one median computation."""
    entities_df = checkpoint_reliably(
        totals_by_dimension(spark, source, _GRAINS, *TRADE_LEDGERS)
    )
    dimension_filters = {
        grain.name: F.col("dimension") == grain.name for grain in _GRAINS
    }
    medians = exact_medians(
        entities_df,
        {
            f"{name} {measure}": F.when(dimension_filters[name], F.col(measure))
            for name in dimension_filters
            for measure in SPLIT_MEASURES
        },
    )
    segment_label = first_match(
        (
            dimension_filters[name],
            segment(
                {measure: medians[f"{name} {measure}"] for measure in SPLIT_MEASURES}
            ),
        )
        for name in dimension_filters
    )
    return entities_df.withColumn("segment", segment_label)
