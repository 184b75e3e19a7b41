"""Test that the reports reconcile with each other, even on synthetic edge-case data."""

import pytest

from tests.made_up import make_edge_case_tables, write_tables
from tillwright.catalog import all_jobs
from tillwright.plans.reports.kpis import overall_kpis
from tillwright.plans.reports.reconciliation import (
    stock_reconciliation,
    unattributed_amounts,
)

HEADLINE_METRICS = {
    "raw_sales": "sales_revenue",
    "raw_purchases": "purchase_spending",
    "end_inventory": "end_inventory_value",
}

# (report, amount column, source table, required key). The report excludes rows where the required key is missing.
REPORTS = [
    ("sales_by_city", "sales_amount", "raw_sales", None),
    ("sales_by_weekday", "sales_amount", "raw_sales", "sales_date"),
    ("store_sales_performance", "sales_revenue", "raw_sales", "store_number"),
    ("vendor_sales_performance", "sales_revenue", "raw_sales", "vendor_number"),
    (
        "classification_sales_performance",
        "sales_revenue",
        "raw_sales",
        "classification",
    ),
    ("product_purchase_vs_sales", "purchase_spending", "raw_purchases", None),
    ("monthly_purchase_trend", "purchase_amount", "raw_purchases", "po_date"),
    (
        "vendor_purchase_performance",
        "purchase_spending",
        "raw_purchases",
        "vendor_number",
    ),
    ("po_invoice_reconciliation", "line_dollars", "raw_purchases", "po_number"),
    ("inventory_begin_vs_end", "ending_value", "end_inventory", "inventory_id"),
    ("store_inventory_analysis", "ending_value", "end_inventory", "store_number"),
    ("product_inventory_analysis", "ending_value", "end_inventory", "brand"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=9)
    )


@pytest.fixture(scope="module")
def kpis(spark, folder):
    return overall_kpis(spark, folder).first()


@pytest.fixture(scope="module")
def unattributed(spark, folder):
    return {
        (row.source, row.missing_key): row.value_total
        for row in unattributed_amounts(spark, folder).collect()
    }


@pytest.mark.parametrize(("report", "column", "table", "key"), REPORTS)
def test_report_total_plus_unattributed_amount_matches_kpi(
    spark, folder, kpis, unattributed, report, column, table, key
):
    report_df = all_jobs()[report](spark, folder)
    rows = report_df.collect()
    unattributed_amount = unattributed[table, key] if key else 0
    assert (
        sum(row[column] for row in rows) + unattributed_amount
        == kpis[HEADLINE_METRICS[table]]
    )
    for share_column in (
        name
        for name in report_df.columns
        if name.endswith(("contribution_percent", "share_percent"))
    ):
        assert sum(row[share_column] for row in rows) == pytest.approx(100)


def test_unexplained_stock_per_item_sums_to_overall_kpi(spark, folder, kpis):
    items = stock_reconciliation(spark, folder).collect()
    assert (
        sum(item.unexplained_quantity for item in items)
        == kpis.unexplained_quantity
        != 0
    )
