"""DuckDB SQL for vendor and store identity conflicts and vendor alias groups."""

from tillwright.plans.ledgers_sql import TRIMMED_TABLES, VENDOR_KEYS, union_all
from tillwright.plans.loads.master_tables_sql import STORE_CITIES

_VENDOR_TABLES = ("raw_sales", "raw_purchases", "vendor_invoices", "purchase_prices")

DQ_VENDOR_NAME_CONFLICTS = union_all(
    f"""SELECT '{table}' AS source, {VENDOR_KEYS}, count(*) OVER (PARTITION BY vendor_number) AS name_count,
               count(*) AS row_count
        FROM {TRIMMED_TABLES[table]} WHERE vendor_number IS NOT NULL AND vendor_name IS NOT NULL
        GROUP BY {VENDOR_KEYS} QUALIFY name_count > 1"""
    for table in _VENDOR_TABLES
)

DQ_STORE_CITY_CONFLICTS = f"""
SELECT *, count(*) OVER (PARTITION BY store_number) AS city_count
FROM ({STORE_CITIES}) WHERE city IS NOT NULL QUALIFY city_count > 1"""

VENDOR_ALIAS_GROUPS = f"""
WITH RECURSIVE pairs AS (
    SELECT DISTINCT vendor_number, nullif(vendor_name, '') AS vendor_name
    FROM ({union_all(f"SELECT {VENDOR_KEYS} FROM {TRIMMED_TABLES[table]}" for table in _VENDOR_TABLES)})
    WHERE vendor_number IS NOT NULL),
reachable (origin, vendor_number) AS (
    SELECT vendor_number, vendor_number FROM pairs
    UNION
    SELECT origin, other.vendor_number
    FROM reachable JOIN pairs USING (vendor_number) JOIN pairs other USING (vendor_name))
SELECT origin AS vendor_number, min(pairs.vendor_number) AS group_number,
       count(DISTINCT pairs.vendor_number) AS group_size, count(DISTINCT vendor_name) AS group_names
FROM reachable JOIN pairs USING (vendor_number) GROUP BY origin"""
