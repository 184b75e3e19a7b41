"""Tests for business rules that differ between similar jobs, using hand-computed results. All data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tests.made_up import make_source
from tillwright.catalog import all_jobs
from tillwright.sources.datasets import (
    BEGIN_INVENTORY,
    END_INVENTORY,
    PRICE_LIST,
    PURCHASES,
    SALES,
)


@pytest.fixture
def results(spark):
    """Return a function that runs a job on the given rows and collects the selected columns as a set of tuples."""

    def run_job(job_name, tables, columns, condition="true"):
        result_df = all_jobs()[job_name](spark, make_source(spark, tables))
        return {
            tuple(row)
            for row in result_df.filter(condition).select(*columns.split()).collect()
        }

    return run_job


def test_top_movers_populate_only_their_dimension_key_columns(results):
    tables = {
        BEGIN_INVENTORY: [{"description": "GIN"}],
        END_INVENTORY: [{"on_hand": 4}],
    }
    columns = "dimension inventory_id store_number brand description size amount"
    assert results(
        "inventory_top_movers", tables, columns, "measure = 'quantity_change'"
    ) == {
        ("item", "1_ELM_1", None, None, None, None, 3),
        ("product", None, None, 1, "Gin", "750mL", 3),
        ("store", None, 1, None, None, None, 3),
    }


def test_item_attributes_come_from_one_end_inventory_row_including_nulls(results):
    end_inventory = [
        {"store_number": None},
        {"store_number": 3},
        {"store_number": 2, "brand": None},
    ]
    tables = {BEGIN_INVENTORY: [{}], END_INVENTORY: end_inventory}
    assert results(
        "inventory_begin_vs_end", tables, "store_number brand quantity_change"
    ) == {(2, None, 2)}


def test_zero_cost_purchases_count_in_vendor_balance_percent_but_not_store(results):
    tables = {SALES: [{}], PURCHASES: [{"quantity": 4, "dollars": Decimal(0)}]}
    columns = "quantity_balance quantity_balance_percent sales_purchase_value_ratio"
    assert results("vendor_intelligence", tables, columns) == {(3, 75.0, 0.0)}
    assert results("store_intelligence", tables, columns) == {(3, 0.0, 0.0)}
    assert results("inventory_universe", tables, columns) == {(3, 75.0, None)}
    assert results("product_intelligence", tables, columns) == {(3, 300.0, None)}
    assert results(
        "store_purchase_vs_sales", tables, "quantity_difference value_ratio"
    ) == {(-3, None)}


def test_only_product_universe_fills_null_attributes_from_sales_per_column(results):
    sales = [
        {"volume": "9", "classification": "1"},
        {"volume": "750", "classification": "2", "description": "GIN"},
    ]
    price_list = [
        {"line_no": 2},
        {"line_no": 1, "volume": None, "classification": None},
    ]
    tables = {SALES: sales, PRICE_LIST: price_list}
    columns = "description volume classification"
    assert results("product_universe", tables, columns) == {("Gin", "750", "1")}
    assert results("inventory_universe", tables, columns) == {("Gin", None, None)}


def test_tied_stores_use_dense_rank_or_rank_depending_on_job(results):
    tables = {
        SALES: [{"store_number": number} for number in (1, 1, 2, 2, 3, None, None)]
    }
    columns = "store_number revenue_rank"
    assert results("store_sales_performance", tables, columns) == {
        (1, 1),
        (2, 1),
        (3, 2),
    }
    assert results("store_quantity_revenue", tables, columns) == {
        (1, 1),
        (2, 1),
        (None, 1),
        (3, 4),
    }


def test_sales_concentration_counts_purchase_only_classifications_but_not_stores(
    results,
):
    tables = {SALES: [{}], PURCHASES: [{"store_number": 2, "classification": "2"}]}
    entity_counts = results(
        "concentration_shares",
        tables,
        "dimension entity_count",
        "measure = 'sales_revenue'",
    )
    assert entity_counts == {
        ("store", 1),
        ("vendor", 1),
        ("product", 1),
        ("classification", 2),
    }


def test_null_brand_product_adds_to_segment_revenue_but_not_member_count(results):
    tables = {SALES: [{}, {"brand": None, "store_number": None}]}
    assert results(
        "segment_summary", tables, "dimension member_count sales_revenue"
    ) == {
        ("product", 1, 20),
        ("store", 1, 10),
        ("vendor", 1, 20),
    }


def test_vendor_balance_label_uses_ratio_when_net_purchases_are_negative(results):
    tables = {
        SALES: [{"vendor_name": None}],
        PURCHASES: [{"vendor_name": "UNKNOWN", "quantity": -2}],
    }
    actual = results(
        "vendor_performance_segmentation", tables, "vendor_name balance_label"
    )
    assert actual == {("UNKNOWN", "Sales < Purchases")}


def test_growth_skips_missing_months_and_min_max_ties_use_earliest_month(results):
    tables = {
        PURCHASES: [{"po_date": date(2023, 12, 5)}, {"po_date": date(2024, 4, 5)}]
    }
    assert results(
        "monthly_purchase_trend",
        tables,
        "month mom_growth_percent is_highest is_lowest",
    ) == {
        ("2023-12", None, True, True),
        ("2024-04", 0.0, False, False),
    }


def test_null_price_lowers_weighted_average_price(results):
    tables = {
        PURCHASES: [
            {},
            {
                "purchase_price": None,
                "quantity": 3,
                "dollars": None,
                "description": " ",
            },
        ]
    }
    columns = "weighted_avg_purchase_price purchase_transactions unique_products"
    assert results("purchase_price_analysis", tables, columns) == {(2.5, 1, 2)}
