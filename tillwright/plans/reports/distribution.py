"""Distribution statistics and outlier detection for individual sales lines."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import MONEY_TYPE, at_least, safe_divide, total
from tillwright.functions.columns import any_of, named, explode_records
from tillwright.functions.text import trim_string_columns, trim_whitespace
from tillwright.operators.leaderboards import top_n_rows_per_group, tie_break_order
from tillwright.operators.lineage import checkpoint_reliably
from tillwright.operators.quantiles import exact_quantiles
from tillwright.operators.totals import aggregate_to_rows
from tillwright.plans.ledgers import VENDOR
from tillwright.sources.datasets import SALES
from tillwright.sources.tables import Source, read_table

MEASURES = ("sales_quantity", "sales_dollars", "sales_price")
PERCENTILES = (25, 50, 75, 90, 95, 99)

# Merge sketches in two stages so that no single task receives a sketch from every partition of a large scan.
SKETCHES_PER_MERGE = 1000

_OUTLIER_MEASURES = ("sales_quantity", "sales_dollars")
_DETAIL_COLUMNS = ("description", "size", *MEASURES)
_LINE_COLUMNS = (
    "inventory_id",
    "store_number",
    "brand",
    *_DETAIL_COLUMNS,
    "sales_date",
    *VENDOR.keys,
)
_LINE_SORT_COLUMNS = (
    "sales_date",
    "store_number",
    "brand",
    "inventory_id",
    *_DETAIL_COLUMNS,
    *VENDOR.keys,
)


@dataclass(frozen=True)
class OutlierThresholds:
    """Per-measure thresholds. A sale exceeding either one is an outlier; the 99th percentiles are a good choice."""

    sales_quantity: int = 18
    sales_dollars: Decimal = Decimal("275.88")

    def exceeded(self, measure: str) -> Column:
        return F.col(measure) > getattr(self, measure)

    def any_exceeded(self) -> Column:
        return any_of(map(self.exceeded, _OUTLIER_MEASURES))


def sales_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact percentiles of quantity, amount and price.

    A single scan builds a frequency table, from which all statistics are derived.
    """
    sales = read_table(spark, source, SALES)
    value_counts = checkpoint_reliably(
        sales.groupingSets([[measure] for measure in MEASURES], *MEASURES).agg(
            F.count("*").alias("lines")
        )
    )
    probabilities = [percent / 100 for percent in PERCENTILES]
    quantiles = exact_quantiles(
        value_counts,
        {measure: measure for measure in MEASURES},
        probabilities,
        weight="lines",
    )
    return aggregate_to_rows(
        value_counts,
        (
            _summary_stat_columns(name, dict(zip(PERCENTILES, quantiles[name])))
            for name in MEASURES
        ),
    )


def sales_distribution_approx(
    spark: SparkSession, source: Source, sketch_size: int = 32768
) -> DataFrame:
    """Estimate percentiles of quantity, amount and price in one pass, with bounded memory at any cardinality.

    Each estimate is a value present in the data. The underlying KLL sketches are randomized; at the default size
    the normalized rank error is within 0.0001 with 99% confidence, and within 0.001 for all practical purposes.
    """
    sketches = {
        measure: F.kll_sketch_agg_double(F.col(measure).cast("double"), sketch_size)
        for measure in MEASURES
    }
    merged_sketches = (
        read_table(spark, source, SALES)
        .withColumn("merge_group", _sketch_merge_group())
        .groupBy("merge_group")
        .agg(*named(sketches))
        .agg(
            *named(
                {
                    measure: F.kll_merge_agg_double(measure, sketch_size)
                    for measure in MEASURES
                }
            )
        )
        .unpivot([], list(MEASURES), "measure", "sketch")
        .withColumn("value_count", F.kll_sketch_get_n_double("sketch"))
    )
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([percent / 100 for percent in PERCENTILES])
    )
    estimates = F.when(F.col("value_count") > 0, quantiles)
    exploded_estimates = explode_records(
        {"percent": percent, "estimate": estimates[index]}
        for index, percent in enumerate(PERCENTILES)
    )
    return merged_sketches.select("measure", exploded_estimates, "value_count").select(
        "measure", "percent", "value_count", "estimate"
    )


def sales_outliers(
    spark: SparkSession,
    source: Source,
    thresholds: OutlierThresholds = OutlierThresholds(),
    size: int = 20,
) -> DataFrame:
    """Return the top ``size`` sales above each threshold, with the total outlier count for that measure.

    The first scan reads only the two measure columns to count outliers and find each top-N cutoff.
    The second scan reads full rows and filters on those cutoffs, which enables data skipping.
    """
    sales = read_table(spark, source, SALES).select(*_LINE_COLUMNS)
    value_counts = checkpoint_reliably(
        _explode_exceeded_thresholds(sales, thresholds)
        .groupBy("measure", "amount")
        .agg(F.count("*").alias("lines"))
    )
    cutoff_filters = [
        at_least(measure, cutoff)
        for measure, cutoff in _compute_top_n_cutoffs(value_counts, size).collect()
    ]
    candidates = trim_string_columns(
        _explode_exceeded_thresholds(
            sales.filter(any_of([F.lit(False), *cutoff_filters])), thresholds
        )
    )
    top_outliers = top_n_rows_per_group(
        candidates,
        ["measure"],
        [F.desc("amount"), *tie_break_order(_LINE_SORT_COLUMNS)],
        size,
    )
    outlier_counts = value_counts.groupBy("measure").agg(
        F.sum("lines").alias("outlier_count")
    )
    return top_outliers.join(outlier_counts, "measure").select(
        "measure", "list_position", "outlier_count", *_LINE_COLUMNS
    )


def assortment_counts_approx(
    spark: SparkSession, source: Source, sketch_bits: int = 13
) -> DataFrame:
    """Estimate the number of distinct products, stores and inventory IDs in each vendor's sales.

    Theta sketches are exact up to ``2 ** sketch_bits`` distinct values and stop growing beyond that, where the
    default gives an error of about 1%. Estimates are unaffected by row order and duplicates.
    """

    def hash_trimmed(column: str) -> Column:
        """Hash the trimmed value so empty strings, which a sketch would skip, are counted. Also keeps rows narrow."""
        return F.when(F.isnotnull(column), F.xxhash64(trim_whitespace(column)))

    sketch_inputs = {
        "product_estimate": hash_trimmed("description"),
        "store_estimate": "store_number",
        "inventory_id_estimate": hash_trimmed("inventory_id"),
    }
    sketches = {name: F.theta_sketch_agg(name, sketch_bits) for name in sketch_inputs}
    estimates = {
        name: F.theta_sketch_estimate(F.theta_union_agg(name, sketch_bits))
        for name in sketch_inputs
    }
    return (
        read_table(spark, source, SALES)
        .filter(F.isnotnull("vendor_number"))
        .select(
            "vendor_number",
            _sketch_merge_group().alias("merge_group"),
            *named(sketch_inputs),
        )
        .groupBy("vendor_number", "merge_group")
        .agg(F.count("*").alias("sales_rows"), *named(sketches))
        .groupBy("vendor_number")
        .agg(F.sum("sales_rows").alias("sales_rows"), *named(estimates))
    )


def _summary_stat_columns(
    measure: str, percentiles: dict[int, Decimal | None]
) -> dict[str, Column]:
    value = F.col(measure).cast(MONEY_TYPE)
    frequency = F.col("lines")
    count = total(F.when(value.isNotNull(), frequency))
    # Center on the median to keep the sum of squares numerically stable when values are large and close together.
    centered = (value - F.lit(percentiles[50])).cast("double")
    sum_of_squares = F.sum(centered * centered * frequency) - safe_divide(
        F.sum(centered * frequency) ** 2, count
    )
    return {
        "measure": F.lit(measure),
        "value_count": count,
        "mean_value": safe_divide(F.sum(value * frequency), count),
        "std_value": F.sqrt(safe_divide(sum_of_squares, count - 1)),
        "min_value": F.min(value).cast("double"),
        **{
            f"p{percent}": F.lit(quantile).cast("double")
            for percent, quantile in percentiles.items()
        },
        "max_value": F.max(value).cast("double"),
    }


def _sketch_merge_group() -> Column:
    return F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE)


def _explode_exceeded_thresholds(
    sales: DataFrame, thresholds: OutlierThresholds
) -> DataFrame:
    """Return one row per sale and exceeded threshold, with the ``measure`` name and its ``amount``."""
    exploded_measures = explode_records(
        {
            "measure": measure,
            "amount": F.when(
                thresholds.exceeded(measure), F.col(measure).cast(MONEY_TYPE)
            ),
        }
        for measure in _OUTLIER_MEASURES
    )
    return (
        sales.filter(thresholds.any_exceeded())
        .select("*", exploded_measures)
        .filter(F.isnotnull("amount"))
    )


def _compute_top_n_cutoffs(value_counts: DataFrame, size: int) -> DataFrame:
    """Return the smallest amount in each measure's top ``size`` rows, given ``lines`` counts per measure and amount."""
    top_amounts = top_n_rows_per_group(
        value_counts, ["measure"], [F.desc("amount")], size
    )
    lines_above = F.sum("lines").over(
        Window.partitionBy("measure").orderBy(F.desc("amount"))
    ) - F.col("lines")
    within_top_n = top_amounts.withColumn("lines_above", lines_above).filter(
        F.col("lines_above") < size
    )
    return within_top_n.groupBy("measure").agg(F.min("amount"))
