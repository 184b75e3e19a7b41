"""Vendor, store and product master data derived from the source exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.text import trim_string_columns
from tillwright.operators.lookups import join_null_safe
from tillwright.operators.totals import union_by_name
from tillwright.plans.ledgers import PRODUCT, VENDOR
from tillwright.sources.datasets import (
    INVENTORIES,
    INVOICES,
    PRICE_LIST,
    PURCHASES,
    Dataset,
)
from tillwright.sources.tables import Source, read_table

# Placeholder values that the inventory snapshots use for a missing city.
MISSING_CITY_VALUES = ("", "nan", "None")


def select_distinct_values(
    spark: SparkSession,
    source: Source,
    datasets: Sequence[Dataset],
    columns: Sequence[str],
) -> DataFrame:
    """Return the distinct combinations of ``columns`` across the datasets, after trimming strings."""
    return trim_string_columns(
        union_by_name(
            read_table(spark, source, dataset).select(*columns) for dataset in datasets
        )
    ).distinct()


def get_vendor_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct non-null vendor number and name pairs from purchases, invoices and the price list."""
    vendors_df = select_distinct_values(
        spark, source, (PURCHASES, INVOICES, PRICE_LIST), VENDOR.keys
    )
    return vendors_df.filter(
        F.col("vendor_number").isNotNull() & F.col("vendor_name").isNotNull()
    )


def vendor_master(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per vendor number and name. A number with multiple names keeps them all, flagged as a conflict."""
    names_df = get_vendor_names(spark, source)
    conflicts_df = names_df.groupBy("vendor_number").agg(
        (F.count("*") > 1).alias("name_conflict")
    )
    return join_null_safe(names_df, conflicts_df, ["vendor_number"])


def store_cities(spark: SparkSession, source: Source) -> DataFrame:
    """Return store and city pairs from the inventory snapshots. Placeholder cities become null; other pairs are distinct."""
    cities_df = select_distinct_values(
        spark, source, INVENTORIES, ["store_number", "city"]
    )
    city = F.when(~F.col("city").isin(*MISSING_CITY_VALUES), F.col("city"))
    return cities_df.filter(F.col("store_number").isNotNull()).withColumn("city", city)


def store_master(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per store in the inventory snapshots. With multiple cities, keep the first in sort order and flag a conflict."""
    grouped_by_store = store_cities(spark, source).groupBy("store_number")
    master_df = grouped_by_store.agg(
        F.min("city").alias("city"), F.count("city").alias("city_count")
    )
    return master_df.withColumn("city_conflict", F.col("city_count") > 1)


def product_master(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the price list by product, keeping the volume and classification of the first record."""
    prices_df = trim_string_columns(read_table(spark, source, PRICE_LIST))
    first_record = F.min_by(F.struct("volume", "classification", "line_no"), "line_no")
    return (
        prices_df.groupBy(*PRODUCT.keys)
        .agg(first_record.alias("first"))
        .select(*PRODUCT.keys, "first.*")
    )
