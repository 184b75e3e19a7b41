"""Linear trend forecasts of monthly revenue. Months with sales are numbered 1 to n; gaps are not filled."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import safe_divide, total
from tillwright.functions.trend import fit_trend_line, trend_value, trend_weight
from tillwright.operators.audit import require
from tillwright.operators.lineage import checkpoint_reliably
from tillwright.plans.ledgers import SALES_LEDGER, totals_by_period
from tillwright.plans.publishing import ComputedTable, DerivedTable, publish
from tillwright.sources.datasets import SALES
from tillwright.sources.tables import Source, read_table
from tillwright.sources.warehouse import Warehouse


def sales_forecast_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Return actual and least-squares fitted revenue per month, with the slope, intercept, R2, MAE and RMSE."""
    return fit_trend(_build_monthly_series(spark, source))


def fit_trend(monthly_sales: DataFrame) -> DataFrame:
    """Compute ``sales_forecast_fit`` from a DataFrame with one ``sales_revenue`` row per ``month_start``."""
    global_window = Window.partitionBy()
    revenue = F.col("sales_revenue")
    month_number = F.col("month_number")
    month_count = F.col("months")
    series = _with_month_number(monthly_sales).withColumn(
        "months", F.count("*").over(global_window)
    )
    total_revenue = F.sum(revenue).over(global_window)
    coefficients = fit_trend_line(
        total_revenue,
        F.sum(revenue * trend_weight(month_number, month_count)).over(global_window),
        month_count,
    )
    fitted = series.withColumns(
        {
            **coefficients,
            "from_mean": safe_divide(
                revenue * month_count - total_revenue, month_count
            ),
        }
    )

    residual = revenue - trend_value(month_number)
    mse = F.avg(residual**2).over(global_window)
    return fitted.select(
        "month_start",
        "month_number",
        "sales_revenue",
        trend_value(month_number).alias("predicted_sales"),
        "slope",
        "intercept",
        (
            1 - safe_divide(mse, F.avg(F.col("from_mean") ** 2).over(global_window))
        ).alias("r2"),
        F.avg(F.abs(residual)).over(global_window).alias("mae"),
        F.sqrt(mse).alias("rmse"),
    )


def sales_forecast(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    horizon: int = 3,
) -> DataFrame:
    """Publish the revenue forecast for the ``horizon`` months after the last month with sales.

    The underlying monthly series is also published. The forecast CSV is verified by reading it back.
    """
    return publish(
        spark,
        source,
        warehouse,
        build_series_table(),
        build_forecast_table(horizon).with_csv(),
    )


def build_series_table() -> ComputedTable:
    return ComputedTable(
        name="monthly_sales_series",
        keys=["month_start"],
        reads=[SALES],
        compute=_build_monthly_series,
    )


def build_forecast_table(horizon: int = 3) -> DerivedTable:
    require(horizon > 0, "The horizon must be at least one month")
    return DerivedTable(
        name="sales_forecast",
        keys=["forecast_date"],
        reads=build_series_table().name,
        derive=_extrapolate_trend,
        parameters=(horizon,),
        forbidden={"no forecast": "forecast_sales_revenue IS NULL"},
        reads_csv_back=True,
    )


def sales_forecast_backtest(
    spark: SparkSession, source: Source, horizon: int = 3
) -> DataFrame:
    """Run an expanding-window backtest: for each k >= 2, fit on the first k months and evaluate on those that follow.

    Returns one row per k (``train_months``) and holdout month, with up to ``horizon`` holdout months per k. ``mae``
    and ``rmse`` are computed per k. The fits use running sums, so later months cannot leak into them.
    """
    require(horizon > 0, "The horizon must be at least one month")
    revenue = F.col("sales_revenue")
    month_number = F.col("month_number")
    month_window = Window.orderBy(month_number)
    running_revenue = F.sum(revenue).over(month_window)
    coefficients = fit_trend_line(
        running_revenue,
        2 * F.sum(revenue * month_number).over(month_window)
        - (month_number + 1) * running_revenue,
        month_number,
    )
    holdout = F.collect_list(F.struct("month_start", revenue)).over(
        month_window.rowsBetween(1, horizon)
    )
    cutoffs = (
        _with_month_number(_build_monthly_series(spark, source))
        .withColumns({**coefficients, "held_out": holdout})
        .filter(month_number >= 2)
    )
    holdout_rows = cutoffs.select(
        month_number, *coefficients, F.posexplode("held_out").alias("step", "month")
    )

    predicted = trend_value(month_number + F.col("step") + 1)
    cutoff_window = Window.partitionBy(month_number)
    error = F.col("month.sales_revenue") - predicted
    return holdout_rows.select(
        month_number.alias("train_months"),
        (F.col("step") + 1).alias("horizon"),
        "month.*",
        predicted.alias("predicted_sales"),
        error.alias("forecast_error"),
        F.avg(F.abs(error)).over(cutoff_window).alias("mae"),
        F.sqrt(F.avg(error**2).over(cutoff_window)).alias("rmse"),
    )


def store_product_sales_forecast(
    spark: SparkSession, source: Source, horizon: int = 3
) -> DataFrame:
    """Fit a trend and forecast per store and brand, over all months in which the business had sales.

    An initial scan reads only the date column to find those months. All series are then fitted in a single
    aggregation with map-side combining, so no series is ever collected or sorted.
    """
    sales = read_table(spark, source, SALES).filter(F.col("sales_date").isNotNull())
    month_start = F.trunc("sales_date", "month").alias("month_start")
    months = checkpoint_reliably(
        _with_month_number(sales.select(month_start).distinct())
    )
    month_count = months.count()

    # The month lookup has at most one row per calendar month, so it is safe to broadcast.
    sales_lines = sales.filter(
        F.col("store_number").isNotNull() & F.col("brand").isNotNull()
    )
    sales_lines = sales_lines.select("*", month_start).join(
        F.broadcast(months), "month_start"
    )
    # Count each series' months with a bitmap of 64-bit words to avoid the second shuffle of a distinct count.
    word_index = F.expr("month_number div 64")
    bit_mask = F.expr("shiftleft(1L, month_number % 64)")
    months_with_sales = sum(
        F.bit_count(F.bit_or(F.when(word_index == index, bit_mask).otherwise(0)))
        for index in range(month_count // 64 + 1)
    )
    weighted_revenue = F.col("sales_dollars") * trend_weight(
        F.col("month_number"), F.lit(month_count)
    )
    coefficients = fit_trend_line(
        total("sales_dollars"), total(weighted_revenue), F.lit(month_count)
    )
    trends = sales_lines.groupBy("store_number", "brand").agg(
        months_with_sales.alias("months_with_sales"),
        coefficients["slope"].alias("slope"),
        coefficients["intercept"].alias("intercept"),
    )
    forecasts = {
        f"forecast_{step}": trend_value(month_count + step)
        for step in range(1, horizon + 1)
    }
    return trends.withColumns(forecasts)


def _build_monthly_series(spark: SparkSession, source: Source) -> DataFrame:
    sales = read_table(spark, source, SALES)
    return totals_by_period(
        sales, SALES_LEDGER, "sales_date", month_start=F.trunc("sales_date", "month")
    )


def _extrapolate_trend(monthly_sales: DataFrame, horizon: int) -> DataFrame:
    last_month = fit_trend(monthly_sales).orderBy(F.desc("month_start")).limit(1)
    future_months = last_month.withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    )
    forecast_date = F.add_months("month_start", "ahead")
    return future_months.select(
        forecast_date.alias("forecast_date"),
        F.date_format(forecast_date, "MMMM yyyy").alias("forecast_month"),
        trend_value(F.col("month_number") + F.col("ahead")).alias(
            "forecast_sales_revenue"
        ),
    )


def _with_month_number(months: DataFrame) -> DataFrame:
    """Number the months chronologically. An unpartitioned window is safe with only one row per month."""
    return months.withColumn(
        "month_number", F.row_number().over(Window.orderBy("month_start"))
    )
