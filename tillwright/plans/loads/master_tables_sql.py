"""DuckDB SQL queries for the vendor, store and product master tables."""

from tillwright.plans.ledgers_sql import (
    END_INVENTORY,
    INVOICES,
    BEGIN_INVENTORY,
    PRICES,
    PRODUCT_KEYS,
    PURCHASES,
    VENDOR_KEYS,
)

LOAD_VENDOR_MASTER = f"""
SELECT 1 AS business_id, {VENDOR_KEYS}, count(*) OVER (PARTITION BY vendor_number) > 1 AS name_conflict
FROM (SELECT {VENDOR_KEYS} FROM {PURCHASES} UNION SELECT {VENDOR_KEYS} FROM {INVOICES} UNION SELECT {VENDOR_KEYS} FROM {PRICES})
WHERE vendor_number IS NOT NULL AND vendor_name IS NOT NULL"""

STORE_CITIES = f"""
SELECT DISTINCT store_number, CASE WHEN city NOT IN ('', 'nan', 'None') THEN city END AS city
FROM (SELECT store_number, city FROM {BEGIN_INVENTORY} UNION SELECT store_number, city FROM {END_INVENTORY})
WHERE store_number IS NOT NULL"""

LOAD_STORE_MASTER = f"""
SELECT 1 AS business_id, store_number, min(city) AS city, count(DISTINCT city) AS city_count,
       count(DISTINCT city) > 1 AS city_conflict
FROM ({STORE_CITIES}) GROUP BY store_number"""

LOAD_PRODUCT_MASTER = f"""
SELECT 1 AS business_id, {PRODUCT_KEYS}, volume, classification, line_no
FROM (SELECT * REPLACE (row_number() OVER (ORDER BY line_no) AS line_no) FROM {PRICES})
QUALIFY row_number() OVER (PARTITION BY {PRODUCT_KEYS} ORDER BY line_no) = 1"""

CLEAN_PURCHASE_PRICES = f"SELECT * FROM {PRICES}"
