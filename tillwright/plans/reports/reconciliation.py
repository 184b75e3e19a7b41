"""Reconcile inventory against stock movements, purchase orders against invoices, and reports against ledgers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import money_total, percent, total
from tillwright.functions.columns import first_match, named
from tillwright.functions.text import empty_as_null, trim_whitespace
from tillwright.operators.totals import aggregate_to_rows, union_by_name, sum_by
from tillwright.plans.ledgers import (
    PURCHASE_LEDGER,
    END_INVENTORY_LEDGER,
    BEGIN_INVENTORY_LEDGER,
    SALES_LEDGER,
    Grain,
    Ledger,
    totals,
)
from tillwright.sources.datasets import INVOICES, PURCHASES
from tillwright.sources.tables import Source, read_table

_STOCK_MOVEMENTS = (
    BEGIN_INVENTORY_LEDGER.named("begin_quantity"),
    PURCHASE_LEDGER.named("purchased_quantity"),
    SALES_LEDGER.named("sold_quantity"),
    END_INVENTORY_LEDGER.named("end_quantity"),
)
_PO_GRAIN = Grain("order", ("po_number",), known_only=True)
_PO_LINE_MEASURES = Ledger(
    PURCHASES,
    {
        "line_count": "count(*)",
        "line_quantity": "sum(quantity)",
        "line_dollars": "sum(dollars)",
    },
)
_INVOICE_MEASURES = Ledger(
    INVOICES,
    {
        "invoice_count": "count(*)",
        "invoice_quantity": "sum(quantity)",
        "invoice_dollars": "sum(dollars)",
    },
)
# Key columns per ledger. Some reports exclude rows where one of these is missing.
_REPORT_KEYS = {
    SALES_LEDGER: ("sales_date", "store_number", "vendor_number", "classification"),
    PURCHASE_LEDGER: (
        "po_date",
        "store_number",
        "vendor_number",
        "classification",
        "po_number",
    ),
    BEGIN_INVENTORY_LEDGER: ("inventory_id", "store_number", "brand"),
    END_INVENTORY_LEDGER: ("inventory_id", "store_number", "brand"),
}


def stock_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return the inventory ids whose ending quantity differs from beginning quantity + purchases - sales.

    A negative difference means missing stock. Rows with a null or blank id are reconciled as one group, so the
    differences sum to the overall discrepancy.
    """
    normalized_id = empty_as_null(trim_whitespace("inventory_id")).alias("inventory_id")
    movements_df = union_by_name(
        ledger.subtotals(read_table(spark, source, ledger.dataset), normalized_id)
        for ledger in _STOCK_MOVEMENTS
    )
    item_totals_df = sum_by(movements_df, ["inventory_id"])
    expected_quantity = (
        F.col("begin_quantity") + F.col("purchased_quantity") - F.col("sold_quantity")
    )
    differences_df = item_totals_df.withColumn(
        "unexplained_quantity", F.col("end_quantity") - expected_quantity
    )
    return differences_df.filter(F.col("unexplained_quantity") != 0)


def po_invoice_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each purchase order's lines with its invoices, reporting the first failed check as its status."""
    status = first_match(
        [
            (F.col("invoice_count") == 0, "no_invoice"),
            (F.col("line_count") == 0, "no_lines"),
            (F.col("invoice_count") > 1, "repeated_invoice"),
            (F.col("line_quantity") != F.col("invoice_quantity"), "quantity_differs"),
            (F.col("line_dollars") != F.col("invoice_dollars"), "dollars_differ"),
        ],
        "matched",
    )
    return totals(
        spark, source, _PO_GRAIN, _PO_LINE_MEASURES, _INVOICE_MEASURES
    ).withColumn("status", status)


def unattributed_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count, quantity and value of the records missing each report key, per source table.

    These amounts explain why a report sums to less than the overall totals. For example, monthly sales plus the row
    for raw_sales and sales_date equal total revenue.
    """

    def is_missing(key: str) -> Column:
        return F.isnull(
            empty_as_null(trim_whitespace(key)) if key == "inventory_id" else key
        )

    def summarize_missing_keys(ledger: Ledger, keys: tuple[str, ...]) -> DataFrame:
        df = read_table(spark, source, ledger.dataset)
        summary_ledger = ledger.named("units", "value").plus(lines="count(*)")
        return aggregate_to_rows(
            summary_ledger.subtotals(
                df, *named({key: is_missing(key) for key in keys})
            ),
            (
                {
                    "source": ledger.dataset.table,
                    "missing_key": key,
                    "row_count": total(F.when(F.col(key), F.col("lines"))),
                    "quantity_total": total(F.when(F.col(key), F.col("units"))),
                    "value_total": money_total(F.when(F.col(key), F.col("value"))),
                    "source_value": money_total("value"),
                }
                for key in keys
            ),
        )

    unattributed_df = union_by_name(
        summarize_missing_keys(ledger, keys) for ledger, keys in _REPORT_KEYS.items()
    )
    return unattributed_df.withColumn(
        "value_percent", percent("value_total", "source_value")
    )
