"""DuckDB SQL for lead times, stock availability and replenishment, using row-level data and a full daily calendar."""

from tillwright.plans.ledgers_sql import BEGIN_INVENTORY, PURCHASES, SALES, ratio, units


def _durations_query(table: str, start_col: str, end_col: str) -> str:
    days_expr = f"({end_col}::DATE - {start_col}::DATE)::INT"
    return f"(SELECT vendor_number, CASE WHEN {days_expr} >= 0 THEN {days_expr} END AS days FROM {table})"


def _vendor_stats_query(subquery: str, duration_type: str) -> str:
    return f"""(
        SELECT vendor_number, count(days) AS usable, count(*) - count(days) AS unusable, avg(days) AS avg_{duration_type}_days,
               median(days)::DOUBLE AS median_{duration_type}_days, max(days) AS max_{duration_type}_days
        FROM {subquery} GROUP BY vendor_number)"""


_DELIVERY_DURATIONS = _durations_query("raw_purchases", "po_date", "receiving_date")

VENDOR_DELIVERY_AND_PAYMENT_TIMES = f"""
SELECT coalesce(d.vendor_number, p.vendor_number) AS vendor_number,
       coalesce(d.usable, 0) AS delivery_lines, coalesce(d.unusable, 0) AS unusable_lines,
       avg_delivery_days, median_delivery_days, max_delivery_days,
       coalesce(p.usable, 0) AS paid_invoices, coalesce(p.unusable, 0) AS unusable_invoices,
       avg_payment_days, median_payment_days, max_payment_days
FROM {_vendor_stats_query(_DELIVERY_DURATIONS, "delivery")} d
FULL JOIN {_vendor_stats_query(_durations_query("vendor_invoices", "invoice_date", "pay_date"), "payment")} p
  ON d.vendor_number IS NOT DISTINCT FROM p.vendor_number"""

STOCK_AVAILABILITY = f"""
WITH moves AS (
    FROM (SELECT inventory_id, DATE '2024-01-01' AS day, on_hand AS change, 0 AS sold FROM {BEGIN_INVENTORY}
          UNION ALL SELECT inventory_id, receiving_date, quantity, 0 FROM {PURCHASES}
          UNION ALL SELECT inventory_id, sales_date, -sales_quantity, sales_quantity FROM {SALES})
    WHERE inventory_id <> '' AND year(day) = 2024),
calendar AS (
    SELECT inventory_id, unnest(generate_series(min(day), DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM moves GROUP BY inventory_id),
days AS (
    SELECT inventory_id, day, sum({units("change")}) OVER (PARTITION BY inventory_id ORDER BY day) AS stock,
           {units("sold")} AS sold
    FROM calendar LEFT JOIN moves USING (inventory_id, day) GROUP BY inventory_id, day),
spells AS (
    SELECT inventory_id, count(*) AS length
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY inventory_id ORDER BY day))::INT AS spell
          FROM days WHERE stock <= 0)
    GROUP BY inventory_id, spell)
SELECT inventory_id, count(*)::INT AS tracked_days, (count(*) FILTER (stock <= 0))::INT AS stockout_days,
       coalesce(any_value(spell_count), 0)::INT AS stockout_spells,
       coalesce(any_value(longest), 0)::INT AS longest_stockout_days, avg(greatest(stock, 0)) AS average_stock,
       {units("sold")} AS sold_quantity, {ratio("sold_quantity", "average_stock")} AS turnover
FROM days
LEFT JOIN (SELECT inventory_id, count(*) AS spell_count, max(length) AS longest FROM spells GROUP BY 1)
USING (inventory_id) GROUP BY inventory_id"""

REPLENISHMENT_ORDERS = f"""
WITH counted AS (
    SELECT store_number, brand, greatest({units("on_hand")}, 0) AS on_hand FROM end_inventory GROUP BY 1, 2),
sold AS (
    SELECT store_number, brand, {units("sales_quantity")} AS sold_quantity FROM raw_sales
    WHERE sales_date IS NOT NULL GROUP BY 1, 2),
suppliers AS (
    SELECT store_number, brand, vendor_number FROM raw_purchases WHERE po_date IS NOT NULL AND vendor_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_number, brand ORDER BY po_date DESC, vendor_number) = 1),
items AS (
    SELECT store_number, brand, vendor_number, on_hand, sold_quantity,
           ceil(coalesce(median_delivery_days, (SELECT median(days) FROM {_DELIVERY_DURATIONS}), 0))::INT AS lead_days,
           (SELECT max(sales_date) - min(sales_date) + 1 FROM raw_sales) AS span
    FROM counted JOIN sold USING (store_number, brand) LEFT JOIN suppliers USING (store_number, brand)
    LEFT JOIN {_vendor_stats_query(_DELIVERY_DURATIONS, "delivery")} USING (vendor_number))
SELECT * EXCLUDE (span), ((sold_quantity::HUGEINT * (lead_days + 30) + span - 1) // span)::BIGINT AS target_stock,
       target_stock - on_hand AS order_quantity
FROM items WHERE sold_quantity > 0 AND order_quantity > 0"""
