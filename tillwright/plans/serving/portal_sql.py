"""DuckDB SQL for the vendor portal."""

from tillwright.plans.intelligence.recommendations_sql import RECOMMENDATION_ENGINE
from tillwright.plans.ledgers_sql import (
    PRODUCT_KEYS,
    SALES,
    TRADE_MEASURES,
    VENDOR_KEYS,
    null_safe_join_condition,
    trade_totals_by,
)

VENDOR_PORTAL_METRICS = f"""
SELECT user_id, {VENDOR_KEYS}, {TRADE_MEASURES} FROM app_users JOIN {trade_totals_by(VENDOR_KEYS)} USING (vendor_number)
WHERE user_role = 'vendor'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY sales_revenue DESC, vendor_name) = 1"""

VENDOR_PORTAL_RECOMMENDATIONS = f"""
SELECT DISTINCT user_id, product_key, r.brand, r.description, r.size, recommendation, recommendation_category,
       recommendation_priority
FROM app_users JOIN (SELECT DISTINCT vendor_number, {PRODUCT_KEYS} FROM {SALES}) s USING (vendor_number)
JOIN ({RECOMMENDATION_ENGINE}) r ON {null_safe_join_condition(PRODUCT_KEYS, "s", "r")}
WHERE user_role = 'vendor' AND NOT (r.brand IS NULL AND r.description IS NULL AND r.size IS NULL)"""

VENDOR_PORTAL_SERVING = f"""
SELECT user_id,
       CASE WHEN user_role <> 'vendor' THEN 'Vendor access required' WHEN m.vendor_number IS NOT NULL THEN 'success'
            ELSE 'Vendor data not found' END AS metrics_status,
       m.vendor_number, vendor_name, {TRADE_MEASURES},
       CASE WHEN user_role <> 'vendor' THEN 'Vendor access required' WHEN s.vendor_number IS NOT NULL THEN 'success'
            ELSE 'No products found for vendor' END AS recommendations_status,
       CASE WHEN recommendations_status = 'success' THEN coalesce(advised, 0) END AS recommendation_count
FROM app_users u LEFT JOIN ({VENDOR_PORTAL_METRICS}) m USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS advised FROM ({VENDOR_PORTAL_RECOMMENDATIONS}) GROUP BY 1) USING (user_id)
LEFT JOIN (SELECT DISTINCT vendor_number FROM raw_sales) s ON s.vendor_number = u.vendor_number"""
