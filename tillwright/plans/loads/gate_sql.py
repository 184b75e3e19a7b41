"""DuckDB SQL query for the pre-load data quality checks."""

from tillwright.plans.ledgers_sql import TRIMMED_TABLES, union_all
from tillwright.plans.loads.facts_sql import REQUIRED_COLUMNS

_CHECKS = [
    *[(table, "not_empty", "count(*) = 0") for table in TRIMMED_TABLES],
    *[
        (
            table,
            "required_null",
            f"count(*) FILTER ({' OR '.join(f'{column} IS NULL' for column in columns.split())})",
        )
        for table, columns in REQUIRED_COLUMNS.items()
    ],
    ("raw_purchases", "blank_id", "count(*) FILTER (inventory_id = '')"),
    ("begin_inventory", "blank_id", "count(*) FILTER (inventory_id = '')"),
    ("end_inventory", "blank_id", "count(*) FILTER (inventory_id = '')"),
    (
        "begin_inventory",
        "repeated_key",
        "count(inventory_id) - count(DISTINCT inventory_id)",
    ),
    (
        "end_inventory",
        "repeated_key",
        "count(inventory_id) - count(DISTINCT inventory_id)",
    ),
    ("vendor_invoices", "repeated_key", "count(po_number) - count(DISTINCT po_number)"),
    ("raw_sales", "date_range", "count(*) FILTER (year(sales_date) <> 2024)"),
    (
        "begin_inventory",
        "date_range",
        "count(*) FILTER (start_date <> DATE '2024-01-01')",
    ),
    ("end_inventory", "date_range", "count(*) FILTER (end_date <> DATE '2024-12-31')"),
]

LOAD_GATE_CHECKS = union_all(
    f"""SELECT '{table}' AS source, '{check_name}' AS check_name, ({violations_expr})::BIGINT AS violations, violations = 0 AS passed
    FROM {TRIMMED_TABLES[table]}"""
    for table, check_name, violations_expr in _CHECKS
)
