"""DuckDB SQL for store sales anomalies, self-joining each day to the same weekday in the previous eight weeks."""

from tillwright.plans.ledgers_sql import money

STORE_SALES_ANOMALIES = f"""
WITH calendar AS (
    SELECT store_number, unnest(generate_series(min(sales_date), max(sales_date), INTERVAL 1 DAY))::DATE AS sales_date
    FROM raw_sales WHERE store_number IS NOT NULL GROUP BY store_number),
days AS (
    SELECT store_number, sales_date, {money("sales_dollars")} AS revenue, (revenue * 100)::HUGEINT AS cents
    FROM calendar LEFT JOIN raw_sales USING (store_number, sales_date) GROUP BY store_number, sales_date)
SELECT d.store_number, d.sales_date, d.revenue AS sales_revenue, avg(e.revenue) AS expected_revenue,
       if(min(e.revenue) = max(e.revenue), 0, stddev_samp(e.revenue)) AS revenue_stddev,
       (d.revenue - expected_revenue) / nullif(revenue_stddev, 0) AS z_score,
       if(8 * d.cents > sum(e.cents), 'spike', 'drop') AS direction
FROM days d JOIN days e
  ON d.store_number = e.store_number AND d.sales_date - e.sales_date IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY d.store_number, d.sales_date, d.revenue, d.cents
HAVING count(*) = 8 AND 7 * (8 * d.cents - sum(e.cents)) * (8 * d.cents - sum(e.cents))
                        > 72 * (8 * sum(e.cents * e.cents) - sum(e.cents) * sum(e.cents))"""
