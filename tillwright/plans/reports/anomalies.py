"""Detect anomalies in daily store revenue against a rolling same-weekday baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import MONEY_TYPE, money_total, safe_divide
from tillwright.operators.audit import require
from tillwright.sources.datasets import SALES
from tillwright.sources.tables import Source, read_table


def store_sales_anomalies(
    spark: SparkSession, source: Source, weeks: int = 8, deviations: int = 3
) -> DataFrame:
    """Return days on which a store's revenue is more than ``deviations`` standard deviations from its baseline mean.

    The mean and sample standard deviation use the same weekday in the previous ``weeks`` weeks. Each store's series
    runs from its first sale to its last, and days without sales have a revenue of 0. If the baseline has zero
    variance, any difference is an anomaly and ``z_score`` is null. The comparison uses integer cents, so a day
    exactly at the threshold is not flagged.
    """
    require(weeks > 1, "A deviation needs at least two weeks")
    store_window = Window.partitionBy("store_number").orderBy("sales_date")
    lag_columns = {
        f"week_{lag}": F.lag("sales_revenue", 7 * lag).over(store_window)
        for lag in range(1, weeks + 1)
    }
    daily_sales = (
        _fill_date_gaps(read_table(spark, source, SALES), store_window)
        .withColumns(lag_columns)
        .dropna(subset=list(lag_columns))
    )

    # Scale the residuals (differences from the mean) by the number of weeks so they are exact in whole cents.
    residual_columns = {
        f"off_{name}": F.col(name) * weeks - F.col("level")
        for name in ["sales_revenue", *lag_columns]
    }
    daily_sales = daily_sales.withColumn(
        "level", sum(map(F.col, lag_columns))
    ).withColumns(residual_columns)
    residual = F.col("off_sales_revenue")
    baseline_residuals = [F.col(f"off_{name}") for name in lag_columns]
    scaled_stddev = F.sqrt(
        sum(value.cast("double") ** 2 for value in baseline_residuals) / (weeks - 1)
    )
    return daily_sales.filter(
        _exceeds_deviation_threshold(
            residual, baseline_residuals, scaled_stddev, deviations
        )
    ).select(
        "store_number",
        "sales_date",
        "sales_revenue",
        safe_divide("level", F.lit(weeks)).alias("expected_revenue"),
        (scaled_stddev / weeks).alias("revenue_stddev"),
        safe_divide(residual, scaled_stddev).alias("z_score"),
        F.when(residual > 0, "spike").otherwise("drop").alias("direction"),
    )


def _fill_date_gaps(sales: DataFrame, store_window: WindowSpec) -> DataFrame:
    """Aggregate revenue to one row per store and day, filling missing dates with 0.

    This bounds each store's window partition by the number of days, regardless of sales volume.
    """
    valid_sales = sales.dropna(subset=["store_number", "sales_date"])
    daily_sales = valid_sales.groupBy("store_number", "sales_date").agg(
        money_total("sales_dollars").alias("revenue")
    )
    daily_sales = daily_sales.withColumn(
        "until",
        F.coalesce(
            F.date_sub(F.lead("sales_date").over(store_window), 1), "sales_date"
        ),
    )
    daily_sales = daily_sales.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.datediff("until", "sales_date")))
    )
    revenue = (
        F.when(F.col("step") == 0, F.col("revenue"))
        .otherwise(0)
        .cast(MONEY_TYPE)
        .alias("sales_revenue")
    )
    return daily_sales.select(
        "store_number", F.date_add("sales_date", "step").alias("sales_date"), revenue
    )


def _exceeds_deviation_threshold(
    residual: Column,
    baseline_residuals: Sequence[Column],
    stddev: Column,
    deviations: int,
) -> Column:
    """Check whether the residual exceeds the threshold by comparing squares in exact decimal arithmetic.

    Falls back to floating point only for revenues in the trillions, whose squares would overflow a decimal.
    """

    def square_in_cents(amount: Column) -> Column:
        cents = (amount * 100).cast("decimal(19,0)")
        return cents * cents

    exceeds_exact = (
        square_in_cents(residual) * (len(baseline_residuals) - 1)
        > sum(map(square_in_cents, baseline_residuals)) * deviations**2
    )
    fits_decimal = F.greatest(
        F.abs(residual), *map(F.abs, baseline_residuals)
    ) < 10**16 // (len(baseline_residuals) * max(1, deviations))
    return F.when(fits_decimal, exceeds_exact).otherwise(
        F.abs(residual) > stddev * deviations
    )
