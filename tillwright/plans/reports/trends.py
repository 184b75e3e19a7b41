"""Sales and purchase trends over time. Rows with a null date are excluded.

Unpartitioned windows are safe here because they run over one row per month or weekday.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import percent, safe_divide
from tillwright.plans.ledgers import (
    PURCHASE_LEDGER,
    SALES_LEDGER,
    totals_by_period,
    monthly_totals,
)
from tillwright.sources.datasets import PURCHASES, SALES
from tillwright.sources.tables import Source, read_table

_SALES = SALES_LEDGER.named("units_sold", "sales_amount")
_PURCHASES = PURCHASE_LEDGER.named("purchase_quantity", "purchase_amount").plus(
    purchase_transactions="count(dollars)"
)


def monthly_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return units sold and revenue per month."""
    return monthly_totals(read_table(spark, source, SALES), _SALES, "sales_date")


def monthly_sales_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly sales with the change from the most recent earlier month that has sales."""
    return with_sales_growth(monthly_sales(spark, source))


def with_sales_growth(monthly_df: DataFrame) -> DataFrame:
    """Add month-over-month change columns to the output of ``monthly_sales``."""
    return monthly_df.withColumns(
        _month_over_month_columns("sales_amount", "previous_month_sales")
    )


def monthly_seasonality(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales per calendar month across all years, with shares and percent deviation from the monthly average."""
    monthly_df = totals_by_period(
        read_table(spark, source, SALES),
        _SALES,
        "sales_date",
        month_number=F.month("sales_date"),
        month_name=F.date_format("sales_date", "MMMM"),
    )
    total_sales = _over_global_window(F.sum("sales_amount"))
    month_count = _over_global_window(F.count("*"))
    vs_average_percent = percent(
        F.col("sales_amount") * month_count - total_sales, total_sales
    )
    return monthly_df.withColumns(
        {**_share_columns(), "vs_average_percent": vs_average_percent}
    )


def sales_by_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales, average selling price and shares per day of the week (Monday = 0)."""
    weekday_df = totals_by_period(
        read_table(spark, source, SALES),
        _SALES,
        "sales_date",
        weekday_number=F.weekday("sales_date"),
        weekday_name=F.date_format("sales_date", "EEEE"),
    )
    return weekday_df.withColumns(
        {
            "average_selling_price": safe_divide("sales_amount", "units_sold"),
            **_share_columns(),
        }
    )


def monthly_purchase_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return purchases per order month with the month-over-month change.

    The highest and lowest months are flagged, with ties broken by earliest month.
    """
    monthly_df = monthly_totals(
        read_table(spark, source, PURCHASES), _PURCHASES, "po_date"
    )
    return monthly_df.withColumns(
        {
            **_month_over_month_columns("purchase_amount", "previous_month_purchase"),
            "is_highest": F.row_number().over(
                Window.orderBy(F.desc("purchase_amount"), "month")
            )
            == 1,
            "is_lowest": F.row_number().over(Window.orderBy("purchase_amount", "month"))
            == 1,
        }
    )


def _month_over_month_columns(
    amount_col: str, previous_amount_col: str
) -> dict[str, Column]:
    previous_amount = F.lag(amount_col).over(Window.orderBy("month"))
    change = F.col(amount_col) - previous_amount
    return {
        previous_amount_col: previous_amount,
        "mom_change": change,
        "mom_growth_percent": percent(change, previous_amount),
    }


def _share_columns() -> dict[str, Column]:
    return {
        "sales_share_percent": percent(
            "sales_amount", _over_global_window(F.sum("sales_amount"))
        ),
        "units_share_percent": percent(
            "units_sold", _over_global_window(F.sum("units_sold"))
        ),
    }


def _over_global_window(agg_expr: Column) -> Column:
    return agg_expr.over(Window.partitionBy())
