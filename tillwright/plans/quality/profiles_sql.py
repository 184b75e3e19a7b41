"""DuckDB SQL for profiling the exports."""

from tillwright.plans.ledgers_sql import (
    PRICES,
    PRODUCT_KEYS,
    INVENTORY_VALUE,
    TRIMMED_TABLES,
    money,
    union_all,
    units,
)
from tillwright.plans.loads.facts_sql import REQUIRED_COLUMNS
from tillwright.sources.datasets import EXPORTS

EDA_PROFILE = union_all(
    f"""WITH repeats AS MATERIALIZED (
            SELECT count(*) - count(DISTINCT ({", ".join(field.name for field in dataset.csv_fields)}))
            FROM {dataset.table}) """
    + union_all(
        f"""SELECT '{dataset.table}' AS source, '{field.name}' AS column_name, '{field.kind}' AS data_type,
                   count(*) AS row_count, count(*) - count({field.name}) AS null_count, (FROM repeats) AS duplicate_rows
            FROM {dataset.table}"""
        for field in dataset.csv_fields
    )
    for dataset in EXPORTS
)

EDA_DATE_RANGES = union_all(
    f"""SELECT '{table}' AS source, '{column}' AS column_name, count(*) - count({column}) AS invalid_dates,
               min({column}::DATE) AS min_date, max({column}::DATE) AS max_date FROM {table}"""
    for table, columns in (
        ("raw_sales", "sales_date"),
        ("raw_purchases", "po_date receiving_date invoice_date pay_date"),
        ("vendor_invoices", "invoice_date po_date pay_date"),
        ("begin_inventory", "start_date"),
        ("end_inventory", "end_date"),
    )
    for column in columns.split()
)

EDA_KEY_OVERLAP = union_all(
    f"""WITH l AS (SELECT {key} AS k FROM {left} WHERE k IS NOT NULL),
             r AS (SELECT {key} AS k FROM {right} WHERE k IS NOT NULL)
        SELECT '{left}' AS left_source, '{right}' AS right_source,
               (SELECT count(DISTINCT k) FROM l) AS left_keys, (SELECT count(DISTINCT k) FROM r) AS right_keys,
               (SELECT count(*) FROM (FROM l INTERSECT FROM r)) AS common_keys,
               (SELECT count(*) FROM (FROM l EXCEPT FROM r)) AS left_only,
               (SELECT count(*) FROM (FROM r EXCEPT FROM l)) AS right_only,
               (SELECT count(*) - count(DISTINCT k) FROM l) AS left_repeats,
               (SELECT count(*) - count(DISTINCT k) FROM r) AS right_repeats"""
    for key, left, right in (
        ("inventory_id", "begin_inventory", "end_inventory"),
        ("inventory_id", "raw_sales", "begin_inventory"),
        ("inventory_id", "raw_sales", "end_inventory"),
        ("inventory_id", "raw_purchases", "begin_inventory"),
        ("inventory_id", "raw_purchases", "end_inventory"),
        ("po_number", "raw_purchases", "vendor_invoices"),
    )
)

EDA_BRAND_CARDINALITY = f"""
SELECT brand, count(*) AS row_count, count(DISTINCT description) AS description_count,
       count(DISTINCT size) AS size_count,
       count(DISTINCT vendor_number) AS vendor_count,
       count(DISTINCT (description, size)) FILTER (entries > 1 AND description || size IS NOT NULL) AS repeated_products
FROM (SELECT *, count(*) OVER (PARTITION BY {PRODUCT_KEYS}) AS entries FROM {PRICES}) WHERE brand IS NOT NULL
GROUP BY brand HAVING description_count > 1 OR size_count > 1 OR vendor_count > 1 OR repeated_products > 0"""

DQ_NULL_COUNTS = union_all(
    f"""SELECT '{table}' AS source, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count FROM {table}"""
    for table, columns in REQUIRED_COLUMNS.items()
    for column in columns.split()
)

DQ_DUPLICATE_KEYS = union_all(
    f"""SELECT '{table}' AS source, '{key}' AS key_column, {key}::VARCHAR AS key_value, count(*) AS row_count
        FROM {TRIMMED_TABLES[table]} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""
    for table, key in (
        ("begin_inventory", "inventory_id"),
        ("end_inventory", "inventory_id"),
        ("vendor_invoices", "po_number"),
    )
)

DQ_INCOMPLETE_PRODUCTS = union_all(
    f"""SELECT '{table}' AS source, {PRODUCT_KEYS}, count(*) AS row_count, {units(quantity)} AS quantity_total,
               {money(value)} AS value_total
        FROM {TRIMMED_TABLES[table]} WHERE brand IS NULL OR description IS NULL OR size IS NULL GROUP BY {PRODUCT_KEYS}"""
    for table, quantity, value in (
        ("raw_sales", "sales_quantity", "sales_dollars"),
        ("raw_purchases", "quantity", "dollars"),
        ("begin_inventory", "on_hand", INVENTORY_VALUE),
        ("end_inventory", "on_hand", INVENTORY_VALUE),
    )
)
