"""DuckDB SQL queries for the control totals of a full refresh."""

from tillwright.plans.ledgers_sql import INVENTORY_VALUE, money, union_all, units
from tillwright.plans.loads.facts_sql import (
    LOAD_INVENTORY_SNAPSHOTS,
    LOAD_VENDOR_INVOICES,
    VALIDATED_PURCHASES,
    VALIDATED_SALES,
)
from tillwright.plans.loads.master_tables_sql import (
    LOAD_PRODUCT_MASTER,
    LOAD_STORE_MASTER,
    LOAD_VENDOR_MASTER,
)

_FACTS = {
    "sales": (VALIDATED_SALES, "sales_quantity", "sales_dollars"),
    "purchases": (VALIDATED_PURCHASES, "quantity", "dollars"),
    "vendor_invoices": (LOAD_VENDOR_INVOICES, "quantity", "dollars"),
    "begin_inventory": (
        f"FROM ({LOAD_INVENTORY_SNAPSHOTS}) WHERE snapshot = 'begin'",
        "on_hand",
        INVENTORY_VALUE,
    ),
    "end_inventory": (
        f"FROM ({LOAD_INVENTORY_SNAPSHOTS}) WHERE snapshot = 'end'",
        "on_hand",
        INVENTORY_VALUE,
    ),
}
_MASTERS = {
    "vendors": LOAD_VENDOR_MASTER,
    "stores": LOAD_STORE_MASTER,
    "products": LOAD_PRODUCT_MASTER,
}

WAREHOUSE_FULL_REFRESH = union_all(
    [f"""SELECT '{name}' AS table_name, count(*) - count(reject_reason) AS loaded_rows,
                   count(reject_reason) AS rejected_rows,
                   {units(f"if(reject_reason IS NULL, {quantity}, 0)")} AS total_quantity,
                   {money(f"if(reject_reason IS NULL, {value}, 0)")} AS total_value
            FROM ({query})""" for name, (query, quantity, value) in _FACTS.items()]
    + [
        f"SELECT '{name}', count(*), 0, NULL, NULL FROM ({query})"
        for name, query in _MASTERS.items()
    ]
)

SQL_DATABASE_SYNC = f"SELECT * EXCLUDE (rejected_rows) FROM ({WAREHOUSE_FULL_REFRESH})"
