"""DuckDB SQL for the dashboard feeds."""

from tillwright.plans.intelligence.products_sql import (
    INVENTORY_INTELLIGENCE,
    PRODUCT_INTELLIGENCE,
)
from tillwright.plans.intelligence.recommendations_sql import RECOMMENDATION_ENGINE
from tillwright.plans.intelligence.trade_sql import STORE_INTELLIGENCE
from tillwright.plans.ledgers_sql import (
    PURCHASE_AGGREGATES,
    PRODUCT_KEYS,
    SALES_AGGREGATES,
    TRADE_MEASURES,
    VENDOR_KEYS,
    trade_totals_by,
)
from tillwright.plans.reports.forecast_sql import SALES_FORECAST
from tillwright.plans.reports.kpis_sql import OVERALL_KPIS

API_KPIS = f"""
SELECT sales_revenue AS total_sales_revenue, sales_quantity AS total_sales_quantity,
       purchase_spending AS total_purchase_spending, purchase_quantity AS total_purchase_quantity,
       begin_inventory_quantity AS beginning_inventory_quantity, end_inventory_quantity AS ending_inventory_quantity
FROM ({OVERALL_KPIS})"""

API_SALES = f"""
SELECT strftime(sales_date, '%Y-%m') AS month, {SALES_AGGREGATES}
FROM raw_sales WHERE sales_date IS NOT NULL GROUP BY 1 ORDER BY 1"""

API_PURCHASES = f"""
SELECT strftime(po_date, '%Y-%m') AS month, {PURCHASE_AGGREGATES}
FROM raw_purchases WHERE po_date IS NOT NULL GROUP BY 1 ORDER BY 1"""

API_VENDORS = f"SELECT * FROM {trade_totals_by(VENDOR_KEYS)} ORDER BY sales_revenue DESC, {VENDOR_KEYS}"

API_STORES = f"""
SELECT store_number, {TRADE_MEASURES}, sales_purchase_value_ratio, store_segment
FROM ({STORE_INTELLIGENCE}) ORDER BY sales_revenue DESC, store_number"""

API_PRODUCTS = f"""
SELECT product_key, {PRODUCT_KEYS}, classification, {TRADE_MEASURES}, end_inventory_quantity, end_inventory_value, product_segment
FROM ({PRODUCT_INTELLIGENCE}) ORDER BY sales_revenue DESC, product_key"""

API_INVENTORY = f"""
SELECT product_key, brand, description, classification, begin_inventory_quantity, end_inventory_quantity,
       begin_inventory_value, end_inventory_value, inventory_quantity_change, inventory_value_change,
       inventory_value_growth_percent, ending_inventory_to_sales_percent, risk_category
FROM ({INVENTORY_INTELLIGENCE}) ORDER BY end_inventory_value DESC, product_key"""

API_RECOMMENDATIONS = f"""
SELECT product_key, brand, description, classification, {TRADE_MEASURES}, end_inventory_quantity, end_inventory_value,
       risk_category, recommendation_category, recommendation_priority, recommendation, recommended_action,
       recommendation_priority_score
FROM ({RECOMMENDATION_ENGINE}) ORDER BY list_position"""

API_FORECAST = (
    f"SELECT * RENAME (forecast_date AS date) FROM ({SALES_FORECAST}) ORDER BY 1"
)
