"""Test approximations against exact results, forecasts against known trends, and report parameters. Data is synthetic."""

import bisect
import logging
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql
from tests.made_up import make_edge_case_tables, make_df, make_row, write_tables
from tillwright.plans.reports.comparisons import (
    monthly_purchase_vs_sales,
    store_purchase_vs_sales,
    vendor_sales_vs_purchase,
)
from tillwright.plans.reports.distribution import (
    MEASURES,
    OutlierThresholds,
    assortment_counts_approx,
    sales_distribution,
    sales_distribution_approx,
    sales_outliers,
)
from tillwright.plans.reports.distribution_sql import EXACT_ASSORTMENT_COUNTS
from tillwright.plans.reports.forecast import (
    sales_forecast,
    sales_forecast_fit,
    store_product_sales_forecast,
)
from tillwright.plans.reports.performance import purchase_price_analysis
from tillwright.sources.datasets import PURCHASES, SALES
from tillwright.sources.tables import read_table


def tables(spark, sales=(), purchases=()):
    return {
        SALES.table: make_df(
            spark, SALES, [make_row(SALES, **overrides) for overrides in sales]
        ),
        PURCHASES.table: make_df(
            spark,
            PURCHASES,
            [make_row(PURCHASES, **overrides) for overrides in purchases],
        ),
    }


def make_monthly_sales(amounts, **overrides):
    """Return one sale per month starting in January 2020, skipping months whose amount is None."""
    return [
        {
            "sales_date": date(2020 + month // 12, month % 12 + 1, 15),
            "sales_dollars": Decimal(amount),
            **overrides,
        }
        for month, amount in enumerate(amounts)
        if amount is not None
    ]


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    double_columns = [F.col(name).cast("double") for name in MEASURES]
    sales = (
        read_table(spark, data_dir / "sf0.1", SALES).select(*double_columns).toArrow()
    )
    estimates = sales_distribution_approx(spark, data_dir / "sf0.1").collect()
    assert len(estimates) == 18
    for measure in MEASURES:
        values = sorted(sales[measure].drop_null().to_pylist())
        for _, percent, count, estimate in (
            row for row in estimates if row.measure == measure
        ):
            count_below = bisect.bisect_left(values, estimate)
            count_at_or_below = bisect.bisect_right(values, estimate)
            assert count == len(values) and count_below < count_at_or_below
            assert (
                count_below <= (percent / 100 + 0.001) * count
                and count_at_or_below >= (percent / 100 - 0.001) * count
            )


def test_approx_percentiles_are_null_for_empty_input(spark):
    assert [
        row[2:] for row in sales_distribution_approx(spark, tables(spark)).collect()
    ] == [(0, None)] * 18


def test_small_assortments_are_counted_exactly(spark, tmp_path):
    vendor_only_row = dict.fromkeys(SALES.columns) | {"vendor_number": 99}
    input_dir = write_tables(
        tmp_path, {SALES: [*make_edge_case_tables(seed=7)[SALES], vendor_only_row]}
    )
    assert_matches_sql(
        assortment_counts_approx(spark, input_dir), EXACT_ASSORTMENT_COUNTS, input_dir
    )


def test_large_assortment_estimates_are_accurate_and_ignore_duplicates(spark):
    generated_columns = {
        "vendor_number": F.col("id") % 3,
        "description": F.col("id") % 90_000,
        "store_number": F.col("id") % 30_000,
        "inventory_id": F.col("id"),
    }
    sales_df = spark.range(600_000).withColumns(
        dict.fromkeys(SALES.columns, F.lit(None)) | generated_columns
    )
    estimates = sorted(
        assortment_counts_approx(spark, {SALES.table: sales_df})
        .drop("sales_rows")
        .collect()
    )
    assert [row[1:] for row in estimates] == [
        pytest.approx((30_000, 10_000, 200_000), rel=0.05)
    ] * 3
    with_duplicates_df = assortment_counts_approx(
        spark, {SALES.table: sales_df.union(sales_df).repartition(5)}
    )
    assert sorted(with_duplicates_df.drop("sales_rows").collect()) == estimates


def test_stddev_is_numerically_stable_for_large_close_values(spark):
    sales = [
        {"sales_dollars": 10**15 + Decimal(cents) / 100, "sales_price": None}
        for cents in (1, 2, 3)
    ]
    sales[0]["sales_price"] = Decimal(4)
    stddev_by_measure = dict(
        sales_distribution(spark, tables(spark, sales))
        .select("measure", "std_value")
        .collect()
    )
    assert stddev_by_measure == {
        "sales_quantity": 0.0,
        "sales_dollars": pytest.approx(0.01),
        "sales_price": None,
    }


def test_outlier_thresholds_are_configurable_and_exclusive(spark):
    source = tables(
        spark, [{"sales_quantity": quantity} for quantity in (3, 4, 5, 5, None)]
    )
    outliers_df = sales_outliers(
        spark, source, OutlierThresholds(sales_quantity=3), size=2
    )
    assert sorted(
        outliers_df.select("list_position", "outlier_count", "sales_quantity").collect()
    ) == [(1, 3, 5), (2, 3, 5)]


def test_forecast_extrapolates_linear_trend_across_missing_months(spark, warehouse):
    source = tables(spark, make_monthly_sales([30, 20, *[None] * 8, 10]))
    sales_forecast(spark, source, warehouse, horizon=2)
    assert warehouse.read("sales_forecast_csv").collect() == [
        (date(2020, 12, 1), "December 2020", 0.0),
        (date(2021, 1, 1), "January 2021", -10.0),
    ]
    assert sales_forecast_fit(spark, source).first()[4:] == (-10.0, 40.0, 1.0, 0.0, 0.0)


@pytest.mark.parametrize("months", [1, 3])
def test_constant_revenue_has_zero_slope_and_null_r2(spark, months):
    fit = sales_forecast_fit(
        spark, tables(spark, make_monthly_sales(["0.10"] * months))
    ).first()
    assert (fit.slope, fit.intercept, fit.r2) == (0.0, pytest.approx(0.1), None)


def test_multi_year_forecasts_match_numpy(spark):
    series = {
        1: [month % 7 * 13 for month in range(130)],
        2: [month if month % 9 == 1 else None for month in range(130)],
    }
    sales = [
        sale
        for brand, amounts in series.items()
        for sale in make_monthly_sales(amounts, brand=brand)
    ]
    forecasts = store_product_sales_forecast(spark, tables(spark, sales * 2)).collect()
    assert len(forecasts) == len(series)
    for forecast in forecasts:
        amounts = series[forecast.brand]
        coefficients = np.polyfit(
            range(1, 131), [2 * (amount or 0) for amount in amounts], 1
        )
        assert forecast.months_with_sales == sum(
            amount is not None for amount in amounts
        )
        assert forecast[3:] == pytest.approx(
            (*coefficients, *np.polyval(coefficients, [131, 132, 133]))
        )


def test_order_date_range_is_configurable_and_half_open(spark):
    source = tables(
        spark, purchases=[{"po_date": date(2023, month, 1)} for month in (1, 2, 3)]
    )
    comparison_df = monthly_purchase_vs_sales(
        spark, source, date(2023, 2, 1), date(2023, 3, 1)
    )
    assert [row.month for row in comparison_df.collect()] == ["2023-02"]


def test_highlights_are_logged(spark, caplog):
    caplog.set_level(logging.INFO, "tillwright")
    sales = [
        {"store_number": number, "vendor_number": number, "sales_quantity": 2}
        for number in (1, 2, 3)
    ]
    purchases = [
        {"store_number": number, "vendor_number": number, "quantity": number + 1}
        for number in (1, 2)
    ]
    source = tables(spark, sales, purchases)

    def capture_log_lines(report):
        caplog.clear()
        report(spark, source)
        return caplog.text.splitlines()

    assert sorted(
        line
        for line in capture_log_lines(vendor_sales_vs_purchase)
        if line.startswith("quantity_difference")
    ) == [
        "quantity_difference | bottom | 1 | 2 | ACME | -1.0",
        "quantity_difference | top | 1 | 3 | ACME | 2.0",
    ]
    assert (
        sum(
            line.startswith("value_ratio | top")
            for line in capture_log_lines(store_purchase_vs_sales)
        )
        == 2
    )
    assert "10.0" in capture_log_lines(purchase_price_analysis)
