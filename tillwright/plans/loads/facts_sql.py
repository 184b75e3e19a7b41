"""DuckDB SQL queries for loaded and rejected rows. Surrogate keys are omitted, since they only need to be unique."""

from tillwright.plans.ledgers_sql import (
    END_INVENTORY,
    INVOICES,
    BEGIN_INVENTORY,
    PURCHASES,
    SALES,
    union_all,
)

REQUIRED_COLUMNS = {
    "raw_sales": "inventory_id store_number brand sales_quantity sales_dollars sales_price sales_date vendor_number",
    "raw_purchases": (
        "inventory_id store_number brand vendor_number vendor_name po_number po_date receiving_date "
        "invoice_date pay_date purchase_price quantity dollars classification"
    ),
    "vendor_invoices": "po_number",
    "begin_inventory": "inventory_id store_number brand description on_hand price start_date",
    "end_inventory": "inventory_id store_number brand description on_hand price end_date",
}


def _null_column_cases(columns: str) -> str:
    return " ".join(
        f"WHEN {column} IS NULL THEN '{column}'" for column in columns.split()
    )


VALIDATED_SALES = f"""
SELECT 1 AS business_id, *, CASE {_null_column_cases(REQUIRED_COLUMNS["raw_sales"])} END AS reject_reason FROM {SALES}"""

VALIDATED_PURCHASES = f"""
SELECT 1 AS business_id, *,
       CASE WHEN inventory_id = '' THEN 'inventory_id' {_null_column_cases(REQUIRED_COLUMNS["raw_purchases"])} END AS reject_reason
FROM {PURCHASES}"""

LOAD_VENDOR_INVOICES = f"""
SELECT 1 AS business_id, *,
       CASE WHEN po_number IS NULL THEN 'po_number'
            WHEN count(*) OVER (PARTITION BY po_number) > 1 THEN 'repeated_po' END AS reject_reason
FROM {INVOICES}"""

LOAD_INVENTORY_SNAPSHOTS = union_all(
    f"""
    SELECT '{snapshot}' AS snapshot, 1 AS business_id, *,
           CASE WHEN inventory_id = '' THEN 'inventory_id'
                {_null_column_cases("inventory_id store_number brand description on_hand price snapshot_date")}
                WHEN snapshot_date <> DATE '{expected_date}' THEN 'wrong_date'
                WHEN count(*) OVER (PARTITION BY inventory_id) > 1 THEN 'repeated_id' END AS reject_reason
    FROM (SELECT * RENAME ({date_column} AS snapshot_date) FROM {table})"""
    for snapshot, table, date_column, expected_date in (
        ("begin", BEGIN_INVENTORY, "start_date", "2024-01-01"),
        ("end", END_INVENTORY, "end_date", "2024-12-31"),
    )
)
