"""DuckDB SQL queries for product signals, opportunities and recommendations."""

from tillwright.plans.intelligence.playbook import (
    ACTIVE_DECLINING_ADVICE,
    RECOMMENDATION_RULES,
)
from tillwright.plans.intelligence.products_sql import INVENTORY_INTELLIGENCE
from tillwright.plans.ledgers_sql import (
    PRODUCT_KEYS,
    TRADE_MEASURES,
    money,
    quantile,
    segment,
    union_all,
)

_MEDIAN_REVENUE = quantile("sales_revenue", "stock", "0.5")
_MEDIAN_UNITS = quantile("sales_quantity", "stock", "0.5")
_MEDIAN_INVENTORY_VALUE = quantile(
    "end_inventory_value", "stock WHERE end_inventory_present", "0.5"
)
_SIGNAL_COLUMNS = """business_scale_segment, sales_velocity_signal, inventory_exposure_signal, quantity_balance_signal,
    inventory_movement_signal"""

_RECOMMENDATIONS = f"""(
WITH stock AS ({INVENTORY_INTELLIGENCE}),
screened AS (
    SELECT *, {segment("stock")} AS business_scale_segment,
           CASE WHEN sales_quantity = 0 THEN 'No Sales'
                WHEN sales_quantity >= {_MEDIAN_UNITS} THEN 'Higher Sales Quantity'
                ELSE 'Lower Sales Quantity' END AS sales_velocity_signal,
           CASE WHEN NOT end_inventory_present THEN 'No Ending Inventory Evidence'
                WHEN end_inventory_value = 0 THEN 'Zero Ending Inventory'
                WHEN end_inventory_value >= {_MEDIAN_INVENTORY_VALUE} THEN 'Higher Inventory Exposure'
                ELSE 'Lower Inventory Exposure' END AS inventory_exposure_signal,
           CASE WHEN purchase_quantity = 0 AND sales_quantity > 0 THEN 'Sales Without Purchase Data'
                WHEN purchase_quantity = 0 THEN 'No Purchase Activity'
                WHEN quantity_balance > 0 THEN 'Purchases Exceed Sales'
                WHEN quantity_balance < 0 THEN 'Sales Exceed Purchases'
                ELSE 'Balanced Quantity' END AS quantity_balance_signal,
           CASE sign(inventory_quantity_change) WHEN 1 THEN 'Inventory Increased' WHEN -1 THEN 'Inventory Decreased'
                WHEN 0 THEN 'Inventory Unchanged' ELSE 'Incomplete Inventory History' END AS inventory_movement_signal,
           CASE WHEN sales_quantity > 0 AND end_inventory_present AND end_inventory_value = 0 THEN 1
                WHEN sales_revenue >= {_MEDIAN_REVENUE} AND sales_quantity > 0 AND inventory_quantity_change < 0 THEN 2
                WHEN sales_revenue < {_MEDIAN_REVENUE} AND end_inventory_present
                     AND end_inventory_value >= {_MEDIAN_INVENTORY_VALUE} THEN 3
                WHEN purchase_quantity > sales_quantity AND inventory_quantity_change > 0 THEN 4
                WHEN risk_signal_count >= 3 THEN 5 WHEN risk_signal_count > 0 THEN 6
                WHEN sales_revenue > 0 THEN 7 ELSE 8 END AS play
    FROM stock)
SELECT *, {[rule.signal for rule in RECOMMENDATION_RULES]}[play] AS opportunity_signal,
       {[rule.review for rule in RECOMMENDATION_RULES]}[play] AS opportunity_priority,
       {[rule.category for rule in RECOMMENDATION_RULES]}[play] AS recommendation_category,
       {[rule.priority for rule in RECOMMENDATION_RULES]}[play] AS recommendation_priority,
       if(play = 7 AND inventory_quantity_change < 0, '{ACTIVE_DECLINING_ADVICE}',
          {[rule.advice for rule in RECOMMENDATION_RULES]}[play]) AS recommendation,
       {[rule.action for rule in RECOMMENDATION_RULES]}[play] AS recommended_action,
       [3, 3, 2, 2, 3, 2, 1, 0][play] AS recommendation_priority_score
FROM screened)"""

PRODUCT_ACTIVITY_SIGNALS = (
    f"SELECT product_key, {_SIGNAL_COLUMNS} FROM {_RECOMMENDATIONS}"
)
RECOMMENDATION_ADVICE = f"SELECT product_key, recommendation FROM {_RECOMMENDATIONS}"

OPPORTUNITY_INTELLIGENCE = f"""
SELECT product_key, sales_revenue, end_inventory_value, risk_signal_count, opportunity_signal, opportunity_priority
FROM {_RECOMMENDATIONS}"""

RECOMMENDATION_INTELLIGENCE = f"""
SELECT product_key, recommendation_category, recommendation_priority, recommendation_priority_score, recommended_action
FROM {_RECOMMENDATIONS}"""

RECOMMENDATION_ENGINE = f"""
SELECT product_key, {PRODUCT_KEYS}, classification, {TRADE_MEASURES}, end_inventory_quantity, end_inventory_value, risk_category,
       {_SIGNAL_COLUMNS}, opportunity_signal, opportunity_priority, recommendation_category, recommendation_priority,
       recommendation, recommended_action, recommendation_priority_score,
       row_number() OVER (ORDER BY recommendation_priority_score DESC, sales_revenue DESC, product_key) AS list_position
FROM {_RECOMMENDATIONS}"""

RECOMMENDATION_SUMMARY = f"WITH advised AS {_RECOMMENDATIONS} " + union_all(
    f"""SELECT '{column}' AS breakdown, {column} AS label, count(*) AS product_count,
               {money("sales_revenue")} AS sales_revenue, {money("end_inventory_value")} AS end_inventory_value
        FROM advised GROUP BY {column}"""
    for column in (
        "risk_category",
        "opportunity_signal",
        "opportunity_priority",
        "recommendation_category",
        "recommendation_priority",
    )
)

REVIEW_FIRST_PRODUCTS = f"""
SELECT (row_number() OVER (ORDER BY sales_revenue DESC, end_inventory_value DESC, product_key))::INT AS list_position,
       product_key, {PRODUCT_KEYS}, {TRADE_MEASURES}, end_inventory_quantity, end_inventory_value, opportunity_signal
FROM {_RECOMMENDATIONS} WHERE opportunity_priority = 'Review First' QUALIFY list_position <= 10"""
