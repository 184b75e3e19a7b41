"""DuckDB SQL for the reports comparing sales with purchases."""

from tillwright.plans.ledgers_sql import (
    CLASSIFICATION_TRADE,
    KNOWN_VENDOR_TRADE,
    PRODUCT_KEYS,
    TRADE_SHARES,
    VENDOR_KEYS,
    ratio,
    trade_totals_by,
)

_RATIOS = f"""sales_quantity - purchase_quantity AS quantity_difference,
    {ratio("sales_quantity", "purchase_quantity")} AS quantity_ratio,
    {ratio("sales_revenue", "purchase_spending")} AS value_ratio"""
_DIFFERENCES = f"{_RATIOS}, sales_revenue - purchase_spending AS value_difference"
_MONTHLY_TRADE = trade_totals_by(
    "month",
    "(SELECT *, strftime(sales_date, '%Y-%m') AS month FROM raw_sales WHERE sales_date IS NOT NULL)",
    "(SELECT *, strftime(po_date, '%Y-%m') AS month FROM raw_purchases WHERE year(po_date) = 2024)",
)

MONTHLY_PURCHASE_VS_SALES = f"SELECT *, {_DIFFERENCES} FROM {_MONTHLY_TRADE}"
STORE_PURCHASE_VS_SALES = (
    f"SELECT *, {_DIFFERENCES}, {TRADE_SHARES} FROM {trade_totals_by('store_number')}"
)
PRODUCT_PURCHASE_VS_SALES = (
    f"SELECT *, {_RATIOS}, {TRADE_SHARES} FROM {trade_totals_by(PRODUCT_KEYS)}"
)
VENDOR_PURCHASE_VS_SALES = (
    f"SELECT *, {_DIFFERENCES}, {TRADE_SHARES} FROM {trade_totals_by(VENDOR_KEYS)}"
)
VENDOR_SALES_VS_PURCHASE = (
    f"SELECT *, {_DIFFERENCES}, {TRADE_SHARES} FROM {KNOWN_VENDOR_TRADE}"
)

CLASSIFICATION_SALES_VS_PURCHASE = f"""
SELECT *, {_RATIOS}, {ratio("sales_revenue", "sales_quantity")} AS average_selling_price,
       {ratio("purchase_spending", "purchase_quantity")} AS average_purchase_price, {TRADE_SHARES},
       sales_contribution_percent - purchase_contribution_percent AS contribution_difference_percent
FROM {CLASSIFICATION_TRADE}"""

PURCHASE_VS_SALES_VALUE = f"""
SELECT *, {ratio("purchase_spending", "purchase_quantity")} AS purchase_unit_cost,
       {ratio("sales_revenue", "sales_quantity")} AS sales_unit_value,
       sales_unit_value - nullif(purchase_unit_cost, 0) AS unit_value_difference,
       {ratio("sales_unit_value", "purchase_unit_cost")} AS unit_value_ratio
FROM {trade_totals_by(VENDOR_KEYS)}"""
