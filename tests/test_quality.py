"""Test the data quality jobs on synthetic, adversarial rows."""

import logging

from tests.made_up import make_source
from tillwright.plans.quality.matching import (
    dq_match_candidates,
    dq_product_match_normalized,
    dq_product_match_raw,
)
from tillwright.plans.quality.profiles import eda_profile
from tillwright.sources.datasets import PRICE_LIST, PURCHASES, SALES


def test_rows_with_same_text_in_different_columns_are_not_duplicates(spark):
    text_pairs = [
        ("ab", None),
        (None, "ab"),
        ("a", "b"),
        ("ab", ""),
        ("", "ab"),
        ("b", "a"),
        (None, None),
        (None, None),
    ]
    sales = [
        {"description": description, "size": size} for description, size in text_pairs
    ]
    profile_df = eda_profile(spark, make_source(spark, {SALES: sales}))
    (size_profile,) = profile_df.filter(
        "source = 'raw_sales' AND column_name = 'size'"
    ).collect()
    assert (
        size_profile.row_count,
        size_profile.null_count,
        size_profile.duplicate_rows,
    ) == (8, 3, 1)


def test_rows_with_colliding_hashes_are_not_duplicates(spark):
    padding = "x" * 24
    colliding_descriptions = [
        f"!!!A}}LT!{padding}!!!!g!a8{padding}",
        f'5#j!!!!"{padding}!!!!!1!!{padding}',
    ]
    source = make_source(
        spark,
        {
            SALES: [
                {"description": description} for description in colliding_descriptions
            ]
        },
    )
    assert {row.duplicate_rows for row in eda_profile(spark, source).collect()} == {0}


def test_match_candidates_are_first_price_list_entries_with_same_brand_and_size(spark):
    gin_entries = [
        {"line_no": 20 - i, "description": f"Gin {i}", "size": ".75 L"}
        for i in range(8)
    ]
    other_entries = [
        {"line_no": 1, "brand": 2},
        {"line_no": 2, "size": "1L"},
        {"line_no": 30, "description": "Rum"},
    ]
    tables = {
        PRICE_LIST: gin_entries + other_entries,
        SALES: [{"description": "Gin"}, {"description": "RUM!"}],
    }
    candidates_df = dq_match_candidates(spark, make_source(spark, tables))
    assert sorted(
        candidates_df.select(
            "source_description", "candidate_no", "master_description"
        ).collect()
    ) == [
        ("Gin", candidate_no, f"Gin {8 - candidate_no}") for candidate_no in range(1, 6)
    ]


def test_match_jobs_publish_unmatched_products(spark, warehouse, caplog):
    caplog.set_level(logging.INFO, "tillwright")
    sales = [{"description": "GIN"}, {"description": "Rum"}]
    source = make_source(spark, {PRICE_LIST: [{}], SALES: sales, PURCHASES: [{}]})
    dq_product_match_raw(spark, source, warehouse)
    dq_product_match_normalized(spark, source, warehouse)
    assert sorted(
        warehouse.read("unmatched_spellings").select("side", "description").collect()
    ) == [
        ("master_only", "Gin"),
        ("source_only", "GIN"),
        ("source_only", "Rum"),
    ]
    assert warehouse.read("unmatched_products").select(
        "source", "description"
    ).collect() == [("raw_sales", "Rum")]
    assert warehouse.snapshot().paths("unmatched_products")[0] in caplog.text
