"""Data quality checks that match sales, purchase and inventory products against the product master (the price list)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.columns import any_of, explode_records
from tillwright.functions.product_keys import complete_product_key, normalize_size_loose
from tillwright.functions.text import (
    empty_as_null,
    trim_string_columns,
    trim_whitespace,
)
from tillwright.operators.leaderboards import top_n_rows_per_group
from tillwright.operators.lineage import checkpoint_reliably
from tillwright.operators.lookups import join_null_safe, repeated_keys
from tillwright.operators.overlap import (
    occurs_in,
    compute_key_overlap,
    count_rows_by_key,
)
from tillwright.operators.totals import aggregate_to_rows, sum_by
from tillwright.plans.ledgers import PRODUCT
from tillwright.plans.masters import select_distinct_values, product_master
from tillwright.reporting import log
from tillwright.sources.datasets import ACTIVITY, PRICE_LIST, PURCHASES, SALES
from tillwright.sources.tables import Source, read_tables
from tillwright.sources.warehouse import Warehouse

_MASTER_TABLE = PRICE_LIST.table
_TRADE_TABLES = (SALES.table, PURCHASES.table)
_ACTIVITY_TABLES = tuple(dataset.table for dataset in ACTIVITY)
_MATCH_COLUMN_RENAMES = {
    "left_source": "source",
    "left_keys": "source_products",
    "right_keys": "master_products",
    "common_keys": "matched",
    "left_only": "source_only",
    "right_only": "master_only",
}


def dq_master_missing_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return master products with an incomplete match key, flagging which key columns are missing."""
    missing_flags = {
        "missing_brand": F.isnull("brand"),
        "missing_description": F.isnull("description"),
        "missing_size": empty_as_null("size").isNull(),
    }
    return (
        product_master(spark, source)
        .drop("line_no")
        .withColumns(missing_flags)
        .filter(any_of(missing_flags))
    )


def dq_master_key_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Return master products whose normalized match key is not unique. Null keys are treated as equal."""
    products = select_distinct_values(spark, source, [PRICE_LIST], PRODUCT.keys)
    keyed_products = checkpoint_reliably(
        products.withColumn("match_key", complete_product_key())
    )
    return join_null_safe(
        keyed_products,
        repeated_keys(keyed_products, ["match_key"], "products_with_key"),
        ["match_key"],
    )


def dq_product_match_raw(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count the sales and purchase products that match the master after trimming only.

    Also publishes the result of ``dq_unmatched_spellings`` as unmatched_spellings.
    """
    variant_counts = checkpoint_reliably(_count_by_variant(spark, source))
    _publish_unmatched(
        warehouse or Warehouse(spark),
        "unmatched_spellings",
        _find_unmatched_variants(variant_counts),
    )
    return _compute_match_counts(variant_counts, _TRADE_TABLES)


def dq_unmatched_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Return product variants found only in sales or purchases (source_only) or only in the master (master_only)."""
    return _find_unmatched_variants(_count_by_variant(spark, source))


def dq_product_match_normalized(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count the products in each table that match the master after normalizing description and size.

    Also publishes the result of ``dq_unmatched_products`` as unmatched_products.
    """
    variant_counts = checkpoint_reliably(_count_variants_with_match_key(spark, source))
    _publish_unmatched(
        warehouse or Warehouse(spark),
        "unmatched_products",
        _find_unmatched_products(variant_counts),
    )
    return _compute_match_counts(_count_by_match_key(variant_counts), _ACTIVITY_TABLES)


def dq_unmatched_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return each table's products whose normalized match key is not in the master, with their row counts."""
    return _find_unmatched_products(
        checkpoint_reliably(_count_variants_with_match_key(spark, source))
    )


def dq_match_candidates(
    spark: SparkSession, source: Source, suggestions: int = 5
) -> DataFrame:
    """For each unmatched product, return the first-listed master products with the same brand and normalized size.

    Candidates are limited per brand and size before the join to avoid a row explosion on very large brands.
    """
    join_keys = ["brand", "size_key"]
    master = product_master(spark, source).withColumn(
        "size_key", normalize_size_loose()
    )
    candidates = top_n_rows_per_group(
        master, join_keys, [F.asc("line_no")], suggestions
    ).select(
        *join_keys,
        F.col("list_position").alias("candidate_no"),
        F.col("description").alias("master_description"),
        F.col("size").alias("master_size"),
    )
    unmatched = dq_unmatched_products(spark, source).select(
        "source",
        "brand",
        F.col("description").alias("source_description"),
        F.col("size").alias("source_size"),
        normalize_size_loose().alias("size_key"),
    )
    return join_null_safe(unmatched, candidates, join_keys).drop("size_key")


def dq_product_union(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct match keys, and those missing from the master, per table, across activity tables and overall."""
    has_activity = any_of(occurs_in(table) for table in _ACTIVITY_TABLES)
    populations = {
        table: occurs_in(table) for table in (*_ACTIVITY_TABLES, _MASTER_TABLE)
    } | {"activity": has_activity, "all": F.lit(True)}
    return aggregate_to_rows(
        _count_by_match_key(
            checkpoint_reliably(_count_variants_with_match_key(spark, source))
        ),
        (
            {
                "population": population,
                "key_count": F.count_if(in_population),
                "not_in_master": F.count_if(in_population & ~occurs_in(_MASTER_TABLE)),
            }
            for population, in_population in populations.items()
        ),
    )


def dq_price_match(spark: SparkSession, source: Source) -> DataFrame:
    """Return each purchased (brand, vendor) pair, whether it is in the price list, and the overall match rate."""
    key_columns = ["brand", "vendor_number"]
    has_complete_key = F.isnotnull("brand") & F.isnotnull("vendor_number")
    is_purchase = F.isnotnull(PURCHASES.table)
    pairs = checkpoint_reliably(
        count_rows_by_key(
            read_tables(spark, source, (PURCHASES, PRICE_LIST)),
            [*key_columns, "vendor_name"],
        )
        .filter(has_complete_key)
        .groupBy(*key_columns)
        .agg(
            F.min(F.when(is_purchase, trim_whitespace("vendor_name"))).alias(
                "vendor_name"
            ),
            F.bool_or(~is_purchase).alias("in_price_list"),
            F.bool_or(is_purchase).alias("purchased"),
        )
        .filter("purchased")
        .drop("purchased")
    )
    return pairs.withColumn(
        "match_percent",
        pairs.agg(F.avg(F.col("in_price_list").cast("int")) * 100).scalar(),
    )


def _publish_unmatched(warehouse: Warehouse, table_name: str, df: DataFrame) -> None:
    with warehouse.change() as change:
        change.replace(table_name, df)
    log.info("%s: listed in %s", table_name, *change.paths(table_name))


def _count_by_variant(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows per table and trimmed product variant. Rows with a null brand are grouped as one product."""
    counts = count_rows_by_key(
        read_tables(spark, source, (SALES, PURCHASES, PRICE_LIST)), PRODUCT.keys
    )
    trimmed_columns = {
        column: F.when(F.isnotnull("brand"), trim_whitespace(column))
        for column in ("description", "size")
    }
    return sum_by(counts.withColumns(trimmed_columns), PRODUCT.keys)


def _count_variants_with_match_key(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows per table and trimmed product variant, and add the normalized ``match_key``."""
    counts = count_rows_by_key(
        read_tables(spark, source, (*ACTIVITY, PRICE_LIST)), PRODUCT.keys
    )
    return sum_by(trim_string_columns(counts), PRODUCT.keys).withColumn(
        "match_key", complete_product_key()
    )


def _count_by_match_key(variant_counts: DataFrame) -> DataFrame:
    return sum_by(
        variant_counts.filter(F.isnotnull("match_key")).drop(*PRODUCT.keys),
        ["match_key"],
    )


def _compute_match_counts(counts: DataFrame, tables: Sequence[str]) -> DataFrame:
    overlap = compute_key_overlap(counts, [(table, _MASTER_TABLE) for table in tables])
    return overlap.select(*_MATCH_COLUMN_RENAMES).withColumnsRenamed(
        _MATCH_COLUMN_RENAMES
    )


def _find_unmatched_variants(variant_counts: DataFrame) -> DataFrame:
    per_source = variant_counts.select(
        "*",
        explode_records(
            {"source": table, "traded": occurs_in(table)} for table in _TRADE_TABLES
        ),
    )
    side = F.when(F.col("traded"), "source_only").otherwise("master_only")
    return per_source.filter(F.col("traded") != occurs_in(_MASTER_TABLE)).select(
        "source", side.alias("side"), *PRODUCT.keys
    )


def _find_unmatched_products(variant_counts: DataFrame) -> DataFrame:
    keyed_variants = variant_counts.filter(F.isnotnull("match_key"))
    master_keys = (
        keyed_variants.filter(occurs_in(_MASTER_TABLE)).select("match_key").distinct()
    )
    unmatched = join_null_safe(
        keyed_variants.filter(~occurs_in(_MASTER_TABLE)),
        master_keys,
        ["match_key"],
        "left_anti",
    )
    per_source = unmatched.select(
        "*",
        explode_records(
            {"source": table, "row_count": F.col(table)} for table in _ACTIVITY_TABLES
        ),
    )
    return per_source.filter(F.col("row_count") > 0).select(
        "source", *PRODUCT.keys, "match_key", "row_count"
    )
