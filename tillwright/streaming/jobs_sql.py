"""DuckDB reference queries for each stream's expected output after all input has been processed."""

from tillwright.plans.ledgers_sql import (
    BEGIN_INVENTORY,
    PURCHASES,
    SALES,
    SALES_AGGREGATES,
    units,
)
from tillwright.plans.uploads.applying_sql import ACCEPTED_ROWS

STREAM_UPLOADED_SALES = ACCEPTED_ROWS

STREAM_MONTHLY_SALES = f"""
SELECT strftime(sales_date, '%Y-%m') AS month, count(*) AS sales_rows, {SALES_AGGREGATES}
FROM raw_sales WHERE sales_date IS NOT NULL GROUP BY 1"""

STREAM_SALES_OUTLIER_ALERTS = f"""
SELECT inventory_id, store_number, brand, vendor_number, sales_date, sales_quantity, sales_dollars,
       coalesce(sales_quantity > 18, false) AS high_quantity, coalesce(sales_dollars > 275.88, false) AS high_dollars
FROM {SALES} WHERE high_quantity OR high_dollars"""

STREAM_STOCK_BALANCE = f"""
SELECT inventory_id, {units("opening")} AS begin_quantity, {units("bought")} AS purchased_quantity,
       {units("sold")} AS sold_quantity, begin_quantity + purchased_quantity - sold_quantity AS book_quantity
FROM (SELECT inventory_id, on_hand AS opening FROM {BEGIN_INVENTORY}
      UNION ALL BY NAME SELECT inventory_id, quantity AS bought FROM {PURCHASES}
      UNION ALL BY NAME SELECT inventory_id, sales_quantity AS sold FROM {SALES})
WHERE inventory_id <> '' GROUP BY inventory_id"""
