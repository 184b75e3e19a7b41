"""Data profiling for the exports: row counts, nulls, duplicates, date ranges and key overlap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import total
from tillwright.functions.text import trim_string_columns
from tillwright.operators.lookups import repeated_keys
from tillwright.operators.overlap import compute_key_overlap, count_rows_by_key
from tillwright.operators.sieve import prefilter_by_hash
from tillwright.operators.totals import aggregate_to_rows, union_by_name, sum_by
from tillwright.plans.ledgers import PRODUCT, TRADE_AND_INVENTORY_LEDGERS, Ledger
from tillwright.plans.loads.rules import ALL_RULES
from tillwright.sources.datasets import (
    BEGIN_INVENTORY,
    END_INVENTORY,
    EXPORTS,
    INVENTORIES,
    INVOICES,
    PRICE_LIST,
    PURCHASES,
    SALES,
    Dataset,
)
from tillwright.sources.tables import Source, read_table

_TABLE_PAIRS_BY_JOIN_KEY = {
    "inventory_id": [
        (BEGIN_INVENTORY, END_INVENTORY),
        *[
            (transactions, inventory)
            for transactions in (SALES, PURCHASES)
            for inventory in INVENTORIES
        ],
    ],
    "po_number": [(PURCHASES, INVOICES)],
}


def eda_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return each exported column's type and null count, with its table's row count and duplicate row count.

    Rows are compared by value, without trimming. Only rows with a duplicate hash are compared, which avoids
    shuffling the full tables.
    """

    def profile_dataset(dataset: Dataset) -> DataFrame:
        columns = [field.name for field in dataset.csv_fields]
        df = read_table(spark, source, dataset).withColumn(
            "row_hash", F.xxhash64(*columns)
        )
        duplicate_candidates = prefilter_by_hash(
            df, repeated_keys(df, ["row_hash"]), "row_hash"
        )
        duplicate_count = (
            repeated_keys(duplicate_candidates, columns)
            .agg(total(F.col("row_count") - 1))
            .scalar()
        )
        column_stats = (
            {
                "source": dataset.table,
                "column_name": field.name,
                "data_type": field.kind,
                "row_count": F.count("*"),
                "null_count": F.count_if(F.isnull(field.name)),
            }
            for field in dataset.csv_fields
        )
        return aggregate_to_rows(df, column_stats).withColumn(
            "duplicate_rows", duplicate_count
        )

    return union_by_name(profile_dataset(dataset) for dataset in EXPORTS)


def eda_date_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Return the min date, max date and count of null or invalid values for every date and timestamp column."""
    date_columns_by_dataset = {
        dataset: [
            field.name
            for field in dataset.fields
            if field.kind in ("date", "timestamp_ntz")
        ]
        for dataset in EXPORTS
    }
    return union_by_name(
        aggregate_to_rows(
            read_table(spark, source, dataset),
            (
                {
                    "source": dataset.table,
                    "column_name": column,
                    "invalid_dates": F.count_if(F.isnull(column)),
                    "min_date": F.min(column).cast("date"),
                    "max_date": F.max(column).cast("date"),
                }
                for column in columns
            ),
        )
        for dataset, columns in date_columns_by_dataset.items()
        if columns
    )


def eda_key_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicates within, and overlap between, the exports for untrimmed inventory IDs and PO numbers."""

    def compute_overlap(key: str, pairs: list[tuple[Dataset, Dataset]]) -> DataFrame:
        datasets = dict.fromkeys(dataset for pair in pairs for dataset in pair)
        tables = {
            dataset.table: read_table(spark, source, dataset).filter(F.isnotnull(key))
            for dataset in datasets
        }
        return compute_key_overlap(
            sum_by(count_rows_by_key(tables, [key]), [key]),
            [(left.table, right.table) for left, right in pairs],
        )

    return union_by_name(
        compute_overlap(key, pairs) for key, pairs in _TABLE_PAIRS_BY_JOIN_KEY.items()
    )


def eda_brand_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Return price list brands that have multiple descriptions, sizes or vendors, or duplicate product entries."""
    price_list = trim_string_columns(
        read_table(spark, source, PRICE_LIST).filter(F.isnotnull("brand"))
    )
    attributes = {
        "description_count": "description",
        "size_count": "size",
        "vendor_count": "vendor_number",
    }
    variants = price_list.groupingSets(
        [PRODUCT.keys, *[("brand", column) for column in attributes.values()]],
        "brand",
        *attributes.values(),
    ).agg(
        F.count("*").alias("entries"),
        (F.grouping("description") + F.grouping("size") == 0).alias("is_product"),
    )
    is_product = F.col("is_product")
    is_duplicate = (
        is_product
        & F.isnotnull("description")
        & F.isnotnull("size")
        & (F.col("entries") > 1)
    )
    brand_stats = variants.groupBy("brand").agg(
        total(F.when(is_product, F.col("entries"))).alias("row_count"),
        *[
            F.count_if(~is_product & F.isnotnull(column)).alias(name)
            for name, column in attributes.items()
        ],
        F.count_if(is_duplicate).alias("repeated_products"),
    )
    return brand_stats.filter(
        (F.greatest(*attributes) > 1) | (F.col("repeated_products") > 0)
    )


def dq_null_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls in every column required by a load, to show which columns cause rows to be rejected."""
    return union_by_name(
        aggregate_to_rows(
            read_table(spark, source, rules.dataset),
            (
                {
                    "source": rules.dataset.table,
                    "column_name": column,
                    "row_count": F.count("*"),
                    "null_count": F.count_if(F.isnull(column)),
                }
                for column in rules.required
            ),
        )
        for rules in ALL_RULES
    )


def dq_duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate inventory IDs in each inventory snapshot and duplicate PO numbers in the invoices."""

    def find_duplicates(dataset: Dataset, key: str) -> DataFrame:
        keys = trim_string_columns(
            read_table(spark, source, dataset).select(key).filter(F.isnotnull(key))
        )
        return repeated_keys(keys, [key]).select(
            F.lit(dataset.table).alias("source"),
            F.lit(key).alias("key_column"),
            F.col(key).cast("string").alias("key_value"),
            "row_count",
        )

    return union_by_name(
        find_duplicates(rules.dataset, rules.unique)
        for rules in ALL_RULES
        if rules.unique
    )


def dq_incomplete_products(spark: SparkSession, source: Source) -> DataFrame:
    """Sum quantity and value per table and product for rows with a null brand, description or size."""
    is_incomplete = F.isnull("brand") | F.isnull("description") | F.isnull("size")

    def compute_subtotals(ledger: Ledger) -> DataFrame:
        incomplete_df = read_table(spark, source, ledger.dataset).filter(is_incomplete)
        measures = ledger.named("quantity_total", "value_total").measures
        ledger_with_count = Ledger(
            ledger.dataset, {"row_count": "count(*)", **measures}
        )
        return ledger_with_count.subtotals(incomplete_df, *PRODUCT.keys).withColumn(
            "source", F.lit(ledger.dataset.table)
        )

    return sum_by(
        trim_string_columns(
            union_by_name(
                compute_subtotals(ledger) for ledger in TRADE_AND_INVENTORY_LEDGERS
            )
        ),
        ["source", *PRODUCT.keys],
    )
