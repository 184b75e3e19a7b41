"""DuckDB SQL for reconciling inventory, invoices and report totals."""

from tillwright.plans.ledgers_sql import (
    END_INVENTORY,
    BEGIN_INVENTORY,
    PURCHASES,
    SALES,
    INVENTORY_VALUE,
    TRIMMED_TABLES,
    money,
    outer_join,
    ratio,
    union_all,
    units,
)

STOCK_RECONCILIATION = f"""
SELECT nullif(id, '') AS inventory_id, {units("opening")} AS begin_quantity, {units("bought")} AS purchased_quantity,
       {units("sold")} AS sold_quantity, {units("closing")} AS end_quantity,
       end_quantity - begin_quantity - purchased_quantity + sold_quantity AS unexplained_quantity
FROM (SELECT inventory_id AS id, on_hand AS opening FROM {BEGIN_INVENTORY}
      UNION ALL BY NAME SELECT inventory_id AS id, quantity AS bought FROM {PURCHASES}
      UNION ALL BY NAME SELECT inventory_id AS id, sales_quantity AS sold FROM {SALES}
      UNION ALL BY NAME SELECT inventory_id AS id, on_hand AS closing FROM {END_INVENTORY})
GROUP BY 1 HAVING unexplained_quantity <> 0"""

_PO_INVOICE_TOTALS = outer_join(
    *(
        f"""SELECT po_number, count(*) AS {prefix}_count, {units("quantity")} AS {prefix}_quantity,
                   {money("dollars")} AS {prefix}_dollars FROM {table} WHERE po_number IS NOT NULL GROUP BY po_number"""
        for prefix, table in (("line", "raw_purchases"), ("invoice", "vendor_invoices"))
    ),
    keys="po_number",
    measures="line_count, line_quantity, line_dollars, invoice_count, invoice_quantity, invoice_dollars",
)

PO_INVOICE_RECONCILIATION = f"""
SELECT *, CASE WHEN invoice_count = 0 THEN 'no_invoice' WHEN line_count = 0 THEN 'no_lines'
               WHEN invoice_count > 1 THEN 'repeated_invoice'
               WHEN line_quantity <> invoice_quantity THEN 'quantity_differs'
               WHEN abs(line_dollars - invoice_dollars) >= 0.01 THEN 'dollars_differ' ELSE 'matched' END AS status
FROM {_PO_INVOICE_TOTALS}"""


def _unattributed_query(
    table: str, quantity_col: str, value_expr: str, key: str
) -> str:
    missing_predicate = (
        "coalesce(inventory_id, '') = ''" if key == "inventory_id" else f"{key} IS NULL"
    )
    return f"""
    SELECT *, 100 * {ratio("value_total", "source_value")} AS value_percent
    FROM (SELECT '{table}' AS source, '{key}' AS missing_key, count(*) AS row_count,
                 {units(quantity_col)} AS quantity_total, {money(value_expr)} AS value_total,
                 (SELECT {money(value_expr)} FROM {table}) AS source_value
          FROM {TRIMMED_TABLES[table]} WHERE {missing_predicate})"""


UNATTRIBUTED_AMOUNTS = union_all(
    _unattributed_query(table, quantity_col, value_expr, key)
    for table, quantity_col, value_expr, keys in (
        (
            "raw_sales",
            "sales_quantity",
            "sales_dollars",
            "sales_date store_number vendor_number classification",
        ),
        (
            "raw_purchases",
            "quantity",
            "dollars",
            "po_date store_number vendor_number classification po_number",
        ),
        (
            "begin_inventory",
            "on_hand",
            INVENTORY_VALUE,
            "inventory_id store_number brand",
        ),
        (
            "end_inventory",
            "on_hand",
            INVENTORY_VALUE,
            "inventory_id store_number brand",
        ),
    )
    for key in keys.split()
)
