"""DuckDB SQL for the linear trend forecasts, using its built-in regression aggregates."""

from tillwright.plans.ledgers_sql import money

_DATED_SALES = "(SELECT *, date_trunc('month', sales_date)::DATE AS month_start FROM raw_sales WHERE sales_date IS NOT NULL)"
_MONTHLY_SALES = f"""
SELECT month_start, (row_number() OVER (ORDER BY month_start))::INT AS month_number,
       {money("sales_dollars")} AS sales_revenue
FROM {_DATED_SALES} GROUP BY month_start"""

SALES_FORECAST_FIT = f"""
SELECT month_start, month_number, sales_revenue, intercept + slope * month_number AS predicted_sales, slope, intercept,
       CASE WHEN min(sales_revenue) OVER () < max(sales_revenue) OVER ()
            THEN regr_r2(sales_revenue, month_number) OVER () END AS r2,
       avg(abs(sales_revenue - predicted_sales)) OVER () AS mae,
       sqrt(avg((sales_revenue - predicted_sales) ** 2) OVER ()) AS rmse
FROM (SELECT *, if(count(*) OVER () = 1, 0, regr_slope(sales_revenue, month_number) OVER ()) AS slope,
             avg(sales_revenue) OVER () - slope * avg(month_number) OVER () AS intercept
      FROM ({_MONTHLY_SALES}))"""

SALES_FORECAST = f"""
SELECT (month_start + to_months(ahead))::DATE AS forecast_date, strftime(forecast_date, '%B %Y') AS forecast_month,
       intercept + slope * (month_number + ahead) AS forecast_sales_revenue
FROM (SELECT *, unnest([1, 2, 3]) AS ahead FROM (FROM ({SALES_FORECAST_FIT}) ORDER BY month_start DESC LIMIT 1))"""

STORE_PRODUCT_SALES_FORECAST = f"""
WITH months AS ({_MONTHLY_SALES}),
points AS (
    SELECT store_number, brand, month_number, {money("sales_dollars")} AS revenue
    FROM {_DATED_SALES} JOIN months USING (month_start) WHERE store_number IS NOT NULL AND brand IS NOT NULL GROUP BY ALL),
every_month AS (
    SELECT store_number, brand, unnest((SELECT list(month_number) FROM months)) AS month_number
    FROM (SELECT DISTINCT store_number, brand FROM points))
SELECT store_number, brand, count(revenue)::INT AS months_with_sales,
       if(count(*) = 1, 0, regr_slope(coalesce(revenue, 0), month_number)) AS slope,
       avg(coalesce(revenue, 0)) - slope * avg(month_number) AS intercept,
       intercept + slope * (count(*) + 1) AS forecast_1, intercept + slope * (count(*) + 2) AS forecast_2,
       intercept + slope * (count(*) + 3) AS forecast_3
FROM every_month LEFT JOIN points USING (store_number, brand, month_number) GROUP BY store_number, brand"""

SALES_FORECAST_BACKTEST = f"""
WITH months AS ({_MONTHLY_SALES}),
fits AS (
    SELECT k.month_number AS train_months, regr_slope(m.sales_revenue, m.month_number) AS slope,
           regr_intercept(m.sales_revenue, m.month_number) AS intercept
    FROM months k JOIN months m ON m.month_number <= k.month_number WHERE k.month_number >= 2 GROUP BY 1)
SELECT train_months, month_number - train_months AS horizon, month_start, sales_revenue,
       intercept + slope * month_number AS predicted_sales, sales_revenue - predicted_sales AS forecast_error,
       avg(abs(forecast_error)) OVER (PARTITION BY train_months) AS mae,
       sqrt(avg(forecast_error ** 2) OVER (PARTITION BY train_months)) AS rmse
FROM fits JOIN months ON month_number - train_months BETWEEN 1 AND 3"""
