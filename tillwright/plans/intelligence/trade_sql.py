"""DuckDB SQL queries for the vendor, store and cross-dimension tables."""

from tillwright.plans.ledgers_sql import (
    PRODUCT_KEYS,
    TRADE_SHARES,
    VENDOR_KEYS,
    positive_ratio,
    segment,
    trade_totals_by,
)

_QUANTITY_BALANCE = "purchase_quantity - sales_quantity AS quantity_balance"
_VALUE_RATIO = f"{positive_ratio('sales_revenue', 'purchase_spending', '0')} AS sales_purchase_value_ratio"
_BALANCE_PERCENT = (
    f"100 * {positive_ratio('quantity_balance', 'purchase_quantity', '0')}"
)
_SUPPLY_METRICS = f"{_QUANTITY_BALANCE}, sales_revenue - purchase_spending AS value_difference, {_VALUE_RATIO}"
_CROSS_SIGNAL = """CASE WHEN purchase_quantity = 0 AND sales_quantity > 0 THEN 'Sales Without Purchase'
    WHEN sales_quantity = 0 AND purchase_quantity > 0 THEN 'Purchase Without Sales'
    WHEN quantity_balance < 0 THEN 'Sales Exceed Purchases' WHEN quantity_balance > 0 THEN 'Purchases Exceed Sales'
    ELSE 'Balanced Activity' END AS cross_signal"""


def _profile_sql(keys: str, dimension: str, has_costs: str) -> str:
    return f"""
    WITH members AS {trade_totals_by(keys)}
    SELECT *, {TRADE_SHARES}, {_QUANTITY_BALANCE}, {_VALUE_RATIO},
           {positive_ratio("sales_revenue", "sales_quantity", "0")} AS average_sales_value,
           if({has_costs}, {positive_ratio("purchase_spending", "purchase_quantity", "0")}, 0) AS average_purchase_cost,
           if({has_costs}, {_BALANCE_PERCENT}, 0) AS quantity_balance_percent,
           {segment("members")} AS {dimension}_segment
    FROM members"""


VENDOR_INTELLIGENCE = _profile_sql(VENDOR_KEYS, "vendor", "true")
STORE_INTELLIGENCE = _profile_sql("store_number", "store", "purchase_spending > 0")

CROSS_VENDOR_STORE = f"""
SELECT *, {_SUPPLY_METRICS}, {TRADE_SHARES}, {_BALANCE_PERCENT} AS quantity_balance_percent, {_CROSS_SIGNAL}
FROM {trade_totals_by(f"store_number, {VENDOR_KEYS}")}"""

CROSS_STORE_PRODUCT = f"SELECT *, {_SUPPLY_METRICS}, {_CROSS_SIGNAL} FROM {trade_totals_by(f'store_number, {PRODUCT_KEYS}')}"
CROSS_VENDOR_PRODUCT = f"SELECT *, {_SUPPLY_METRICS}, {_CROSS_SIGNAL} FROM {trade_totals_by(f'{VENDOR_KEYS}, {PRODUCT_KEYS}')}"
