"""Tests for the published tables and the recommendation pipeline, using synthetic products with known outcomes."""

import csv
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import LARGE_DATA_CONF, assert_same_rows
from tests.made_up import make_row, write_tables
from tillwright.errors import CheckFailed, MissingInput
from tillwright.functions.stock_risk import RiskThresholds
from tillwright.plans.intelligence import recommendations, trade
from tillwright.plans.intelligence.products import (
    inventory_intelligence,
    product_intelligence,
)
from tillwright.plans.intelligence.recommendations import (
    OPPORTUNITY_STAGE,
    RECOMMENDATION_STAGE,
    opportunity_intelligence,
    recommendation_engine,
    recommendation_intelligence,
)
from tillwright.plans.reports.inventory import compute_risk_thresholds
from tillwright.plans.reports.kpis import overall_kpis
from tillwright.plans.serving.management_report import management_report_extracts
from tillwright.sources.datasets import BEGIN_INVENTORY, END_INVENTORY, PURCHASES, SALES

# Brand n is built to match the nth rule. Values: units sold, revenue, units purchased, beginning and ending units, price.
# The median revenue is 75 and the median ending inventory value is 50.
PRODUCTS = {
    1: (5, 50, 0, 5, 0, 10),
    2: (9, 900, 0, 14, 5, 10),
    3: (1, 10, 0, 51, 50, 10),
    4: (2, 200, 6, 1, 5, 10),
    5: (3, 300, 0, 0, 1876, 50),
    6: (0, 0, 0, 0, 0, 10),
    7: (4, 100, 4, None, None, 10),
    8: (0, 0, 0, 7, None, 10),
}


@pytest.fixture
def folder(tmp_path):
    tables = {SALES: [], PURCHASES: [], BEGIN_INVENTORY: [], END_INVENTORY: []}
    for brand, (
        units_sold,
        revenue,
        units_purchased,
        begin_units,
        end_units,
        price,
    ) in PRODUCTS.items():
        tables[SALES].append(
            make_row(
                SALES,
                brand=brand,
                sales_quantity=units_sold,
                sales_dollars=Decimal(revenue),
            )
        )
        tables[PURCHASES].append(
            make_row(PURCHASES, brand=brand, quantity=units_purchased)
        )
        for dataset, on_hand in (
            (BEGIN_INVENTORY, begin_units),
            (END_INVENTORY, end_units),
        ):
            if on_hand is not None:
                tables[dataset].append(
                    make_row(
                        dataset, brand=brand, on_hand=on_hand, price=Decimal(price)
                    )
                )
    return write_tables(tmp_path / "tables", tables)


def read_csv_rows(warehouse, table_name):
    """Read the table's CSV part files in file name order, as an external consumer would."""
    (path,) = warehouse.snapshot().paths(f"{table_name}_csv")
    part_files = sorted(Path(path).glob("*.csv"))
    return [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines(keepends=True))
    ]


def test_each_rule_produces_expected_recommendation(spark, folder):
    ranked_products = (
        recommendation_engine(spark, folder).orderBy("list_position").collect()
    )
    columns = (
        "opportunity_signal",
        "opportunity_priority",
        "recommendation_category",
        "recommendation_priority",
    )
    assert [
        (product.product_key[0], *[product[column] for column in columns])
        for product in ranked_products
    ] == [
        (
            "2",
            "High Sales With Declining Inventory",
            "Review First",
            "Inventory Replenishment",
            "High",
        ),
        (
            "5",
            "Multiple Inventory Risk Signals",
            "Review",
            "Risk Investigation",
            "High",
        ),
        (
            "1",
            "Potential Replenishment Signal",
            "Review First",
            "Replenishment",
            "High",
        ),
        ("4", "Increasing Supply Exposure", "Review", "Purchasing Review", "Medium"),
        (
            "3",
            "Lower Sales With Higher Inventory",
            "Review",
            "Inventory Optimization",
            "Medium",
        ),
        ("6", "Inventory Risk Signal", "Monitor", "Risk Monitoring", "Medium"),
        (
            "7",
            "Active Product",
            "Normal Monitoring",
            "Performance Monitoring",
            "Normal",
        ),
        ("8", "Limited Activity", "Low Activity", "Low Activity Review", "Low"),
    ]


def test_product_missing_from_end_inventory_is_not_out_of_stock(spark, folder):
    products = {
        product.product_key[0]: product
        for product in inventory_intelligence(spark, folder).collect()
    }
    assert (products["6"].risk_category, products["6"].inventory_quantity_change) == (
        "Zero Ending Inventory",
        0,
    )
    assert (products["8"].risk_category, products["8"].inventory_quantity_change) == (
        "No Major Risk Signal",
        None,
    )


def test_computed_thresholds_override_defaults(spark, folder, warehouse):
    def get_large_decrease_brands(thresholds):
        flagged_df = inventory_intelligence(
            spark, folder, warehouse, thresholds
        ).filter("large_quantity_decrease")
        return [product.product_key[0] for product in flagged_df.collect()]

    computed_thresholds = compute_risk_thresholds(spark, folder)
    # Seven products have inventory records, so the 1st percentile is interpolated 6% of the way from -9 to -7.
    assert computed_thresholds.quantity_decrease == Decimal("-8.88")
    assert (
        get_large_decrease_brands(RiskThresholds()),
        get_large_decrease_brands(computed_thresholds),
    ) == ([], ["2"])


def test_pipeline_resumes_after_last_completed_stage(
    spark, folder, warehouse, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(recommendations, "with_position", raise_interrupted)
        recommendation_engine(spark, folder, warehouse)
    committed_tables = warehouse.snapshot().tables
    assert (
        "recommendation_intelligence" in committed_tables
        and "recommendation_engine" not in committed_tables
    )

    assert recommendation_engine(spark, folder, warehouse).count() == len(PRODUCTS)
    assert all(
        warehouse.snapshot().tables[name] == table
        for name, table in committed_tables.items()
    )
    assert (
        recommendation_engine(
            spark, write_tables(folder, {SALES: [make_row(SALES)]}), warehouse
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    ("damage", "finding"),
    [
        (
            lambda df: df.drop("risk_signal_count"),
            "lacks required columns: risk_signal_count",
        ),
        (lambda df: df.union(df), "8 repeated keys"),
        (lambda df: df.replace("1|GIN|750ml", None), "1 rows with a null product_key"),
    ],
)
def test_stage_rejects_invalid_input(spark, folder, warehouse, damage, finding):
    with warehouse.change() as txn:
        txn.replace(
            "inventory_intelligence", damage(inventory_intelligence(spark, folder))
        )
    with pytest.raises(CheckFailed, match=finding):
        OPPORTUNITY_STAGE.publish(warehouse)
    with pytest.raises(MissingInput, match="opportunity_intelligence"):
        RECOMMENDATION_STAGE.publish(warehouse)


def test_table_is_not_published_when_revenue_reconciliation_fails(
    spark, folder, warehouse, monkeypatch
):
    original_totals = trade.totals
    monkeypatch.setattr(
        trade,
        "totals",
        lambda *args: original_totals(*args).filter(F.col("brand") != 2),
    )
    with pytest.raises(
        CheckFailed, match="sales_revenue adds up to 660.00 instead of 1560.00"
    ):
        trade.cross_store_product(spark, folder, warehouse)
    assert warehouse.snapshot().tables == {}


def test_csv_files_are_complete_and_sorted(spark, data_dir, warehouse, with_settings):
    with_settings(LARGE_DATA_CONF)
    stages = (
        recommendation_engine,
        inventory_intelligence,
        opportunity_intelligence,
        recommendation_intelligence,
    )
    for publish in (trade.vendor_intelligence, product_intelligence, *stages):
        publish(spark, data_dir / "sf0.001", warehouse)
    sort_columns_by_table = {
        "vendor_intelligence": ["sales_revenue"],
        "product_intelligence": ["sales_revenue", "purchase_spending"],
        "inventory_intelligence": ["risk_signal_count", "end_inventory_value"],
        "recommendation_intelligence": [
            "recommendation_priority_score",
            "risk_signal_count",
            "sales_revenue",
            "end_inventory_value",
        ],
        "recommendation_engine": ["recommendation_priority_score", "sales_revenue"],
    }
    for name, sort_columns in sort_columns_by_table.items():
        sort_keys = [
            [Decimal(row[column]) for column in sort_columns]
            for row in read_csv_rows(warehouse, name)
        ]
        assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys, reverse=True)
        assert_same_rows(
            warehouse.read(f"{name}_csv").collect(), warehouse.read(name).collect()
        )
    column_counts = {
        "inventory_intelligence": 34,
        "opportunity_intelligence": 41,
        "recommendation_intelligence": 46,
    }
    assert {
        name: len(read_csv_rows(warehouse, name)[0]) for name in column_counts
    } == column_counts


def test_csv_is_written_on_demand_and_stays_in_sync_with_table(
    spark, folder, warehouse
):
    recommendation_engine(spark, folder, warehouse)
    inventory_paths = warehouse.snapshot().paths("inventory_intelligence")
    assert "inventory_intelligence_csv" not in warehouse.snapshot()

    inventory_intelligence(spark, folder, warehouse)
    assert warehouse.snapshot().paths("inventory_intelligence") == inventory_paths
    assert len(read_csv_rows(warehouse, "inventory_intelligence")) == len(PRODUCTS)

    recommendation_engine(
        spark, write_tables(folder, {SALES: [make_row(SALES)]}), warehouse
    )
    assert len(read_csv_rows(warehouse, "inventory_intelligence")) == 1


def test_management_report_reconciles_with_overall_kpis(spark, data_dir, warehouse):
    source_dir = data_dir / "sf0.001"
    extracts = {
        entry.extract: entry
        for entry in management_report_extracts(spark, source_dir, warehouse).collect()
    }
    assert {entry.page_number for entry in extracts.values()} == set(range(1, 11))
    assert all(
        len(read_csv_rows(warehouse, name)) == entry.row_count > 0
        for name, entry in extracts.items()
    )

    kpis = overall_kpis(spark, source_dir).first()
    revenue_extracts = [
        name
        for name, entry in extracts.items()
        if entry.headline_column == "sales_revenue" and entry.page != "Forecast"
    ]
    assert {
        extracts[name].headline_total for name in [*revenue_extracts, "sales_by_city"]
    } == {kpis.sales_revenue}
    assert extracts["risk_summary"].headline_total == kpis.end_inventory_value
    assert extracts["inventory_intelligence"].headline_total == kpis.end_inventory_value

    published_tables = warehouse.snapshot().tables
    management_report_extracts(spark, source_dir, warehouse)
    assert warehouse.snapshot().tables == published_tables
