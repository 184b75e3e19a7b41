"""DuckDB SQL for the sales and purchase trend reports."""

from tillwright.plans.ledgers_sql import money, ratio, share, units

UNITS_AND_AMOUNT = (
    f"{units('sales_quantity')} AS units_sold, {money('sales_dollars')} AS sales_amount"
)
_DATED_SALES_TOTALS = (
    f"{UNITS_AND_AMOUNT} FROM raw_sales WHERE sales_date IS NOT NULL GROUP BY ALL"
)
_SHARE_COLUMNS = f"{share('sales_amount')} AS sales_share_percent, {share('units_sold')} AS units_share_percent"

MONTHLY_SALES = f"SELECT strftime(sales_date, '%Y-%m') AS month, {_DATED_SALES_TOTALS}"

MONTHLY_SALES_GROWTH = f"""
SELECT *, lag(sales_amount) OVER (ORDER BY month) AS previous_month_sales,
       sales_amount - previous_month_sales AS mom_change,
       100 * {ratio("mom_change", "previous_month_sales")} AS mom_growth_percent
FROM ({MONTHLY_SALES})"""

MONTHLY_SEASONALITY = f"""
SELECT *, {_SHARE_COLUMNS},
       100 * {ratio("sales_amount - avg(sales_amount) OVER ()", "avg(sales_amount) OVER ()")} AS vs_average_percent
FROM (SELECT month(sales_date)::INT AS month_number, monthname(sales_date) AS month_name, {_DATED_SALES_TOTALS})"""

SALES_BY_WEEKDAY = f"""
SELECT *, {ratio("sales_amount", "units_sold")} AS average_selling_price, {_SHARE_COLUMNS}
FROM (SELECT (isodow(sales_date) - 1)::INT AS weekday_number, dayname(sales_date) AS weekday_name, {_DATED_SALES_TOTALS})"""

MONTHLY_PURCHASE_TREND = f"""
SELECT *, lag(purchase_amount) OVER (ORDER BY month) AS previous_month_purchase,
       purchase_amount - previous_month_purchase AS mom_change,
       100 * {ratio("mom_change", "previous_month_purchase")} AS mom_growth_percent,
       month = first(month) OVER (ORDER BY purchase_amount DESC, month) AS is_highest,
       month = first(month) OVER (ORDER BY purchase_amount, month) AS is_lowest
FROM (SELECT strftime(po_date, '%Y-%m') AS month, {units("quantity")} AS purchase_quantity,
             {money("dollars")} AS purchase_amount, count(dollars) AS purchase_transactions
      FROM raw_purchases WHERE po_date IS NOT NULL GROUP BY 1)"""
