"""DuckDB SQL for gross margins, using an as-of join from each sale to its purchase price."""

from tillwright.plans.ledgers_sql import money, positive_ratio

SALES_GROSS_MARGIN = f"""
WITH paid AS (
    SELECT store_number, brand, receiving_date, max(purchase_price) AS paid FROM raw_purchases
    WHERE quantity > 0 AND purchase_price IS NOT NULL GROUP BY ALL),
listed AS (SELECT brand, arg_min(purchase_price, line_no) AS listed FROM purchase_prices GROUP BY brand),
costed AS (
    SELECT s.* RENAME (excise_tax AS tax), coalesce(paid, listed) AS cost
    FROM raw_sales s
    ASOF LEFT JOIN paid p ON s.store_number = p.store_number AND s.brand = p.brand AND sales_date >= receiving_date
    LEFT JOIN listed l ON s.brand = l.brand)
SELECT store_number, brand, {money("sales_dollars")} AS sales_revenue,
       {money("if(cost IS NULL, sales_dollars, 0)")} AS uncosted_revenue,
       {money("sales_quantity::DECIMAL(20, 0) * cost")} AS cost_of_goods,
       {money("if(cost IS NULL, 0, tax)")} AS excise_tax,
       sales_revenue - uncosted_revenue - cost_of_goods - excise_tax AS gross_margin,
       100 * {positive_ratio("gross_margin", "sales_revenue - uncosted_revenue")} AS margin_percent
FROM costed GROUP BY store_number, brand"""
