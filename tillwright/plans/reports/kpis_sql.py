"""DuckDB SQL for the business-level KPI reports."""

from tillwright.plans.ledgers_sql import (
    PURCHASE_AGGREGATES,
    INVENTORY_VALUE,
    money,
    ratio,
    units,
)
from tillwright.plans.loads.master_tables_sql import (
    LOAD_PRODUCT_MASTER,
    LOAD_STORE_MASTER,
    LOAD_VENDOR_MASTER,
)

OVERALL_KPIS = f"""
SELECT *,
       end_inventory_quantity - begin_inventory_quantity - purchase_quantity + sales_quantity AS unexplained_quantity,
       unexplained_quantity = 0 AS inventory_reconciles
FROM (SELECT (SELECT count(*) FROM raw_sales) AS sales_rows,
             (SELECT {units("sales_quantity")} FROM raw_sales) AS sales_quantity,
             (SELECT {money("sales_dollars")} FROM raw_sales) AS sales_revenue,
             (SELECT count(*) FROM raw_purchases) AS purchase_rows,
             (SELECT {units("quantity")} FROM raw_purchases) AS purchase_quantity,
             (SELECT {money("dollars")} FROM raw_purchases) AS purchase_spending,
             (SELECT {units("on_hand")} FROM begin_inventory) AS begin_inventory_quantity,
             (SELECT {units("on_hand")} FROM end_inventory) AS end_inventory_quantity,
             (SELECT {money(INVENTORY_VALUE)} FROM begin_inventory) AS begin_inventory_value,
             (SELECT {money(INVENTORY_VALUE)} FROM end_inventory) AS end_inventory_value,
             (SELECT count(*) FROM ({LOAD_VENDOR_MASTER})) AS vendor_count,
             (SELECT count(*) FROM ({LOAD_STORE_MASTER})) AS store_count,
             (SELECT count(*) FROM ({LOAD_PRODUCT_MASTER})) AS product_count)"""

BUSINESS_HEALTH = f"""
SELECT {ratio("sales_revenue", "purchase_spending")} AS sales_to_purchase_value_ratio,
       {ratio("purchase_quantity", "sales_quantity")} AS purchase_to_sales_quantity_ratio,
       end_inventory_quantity - begin_inventory_quantity AS inventory_quantity_change,
       100 * {ratio("inventory_quantity_change", "begin_inventory_quantity")} AS inventory_quantity_change_percent,
       end_inventory_value - begin_inventory_value AS inventory_value_change,
       100 * {ratio("inventory_value_change", "begin_inventory_value")} AS inventory_value_growth_percent,
       {ratio("sales_revenue", "sales_quantity")} AS average_sales_value_per_unit,
       {ratio("purchase_spending", "purchase_quantity")} AS average_purchase_cost_per_unit,
       sales_revenue - purchase_spending AS sales_purchase_value_difference,
       100 * {ratio("end_inventory_value", "sales_revenue")} AS ending_inventory_to_sales_percent,
       {ratio("sales_revenue", "store_count")} AS sales_revenue_per_store,
       {ratio("end_inventory_value", "store_count")} AS inventory_value_per_store
FROM ({OVERALL_KPIS})"""

PURCHASE_KPIS = (
    f"SELECT {PURCHASE_AGGREGATES}, count(*) AS purchase_rows FROM raw_purchases"
)
