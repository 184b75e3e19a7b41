"""Product-level tables that combine the price list, sales, purchases and inventory on a normalized product key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import count_true, divide_if_positive
from tillwright.functions.columns import first_match, named
from tillwright.functions.product_keys import loose_product_key, strict_product_key
from tillwright.functions.segments import SPLIT_MEASURES, segment
from tillwright.functions.stock_risk import RiskThresholds, risk_flags
from tillwright.functions.text import trim_string_columns
from tillwright.operators.lineage import checkpoint_reliably
from tillwright.operators.quantiles import exact_medians
from tillwright.operators.totals import (
    union_by_name,
    build_sum_exprs,
    with_percent_of_total,
)
from tillwright.plans.intelligence.trade import quantity_balance, unit_ratio_columns
from tillwright.plans.ledgers import (
    PURCHASE_LEDGER,
    END_INVENTORY_LEDGER,
    BEGIN_INVENTORY_LEDGER,
    PRODUCT,
    SALES_LEDGER,
    TRADE_AND_INVENTORY_LEDGERS,
    Ledger,
    get_measure_names,
)
from tillwright.plans.masters import select_distinct_values
from tillwright.plans.publishing import ComputedTable, publish
from tillwright.plans.resuming import RunInputs
from tillwright.sources.datasets import ACTIVITY, PRICE_LIST, SALES
from tillwright.sources.tables import Source, read_table
from tillwright.sources.warehouse import Warehouse

PRODUCT_ATTRIBUTES = (*PRODUCT.keys, "volume", "classification")
PRODUCT_SOURCES = (*ACTIVITY, PRICE_LIST)
_LEDGERS_WITH_ROW_COUNTS = (
    SALES_LEDGER,
    PURCHASE_LEDGER,
    BEGIN_INVENTORY_LEDGER.plus(opening_rows="count(*)"),
    END_INVENTORY_LEDGER.plus(closing_rows="count(*)"),
)

# The risk category of each flag, in order of precedence.
RISK_CATEGORIES = {
    "zero_ending_inventory": "Zero Ending Inventory",
    "large_quantity_decrease": "Large Quantity Decrease",
    "large_quantity_increase": "Large Quantity Increase",
    "large_value_decrease": "Large Value Decrease",
    "large_value_increase": "Large Value Increase",
    "high_ending_inventory_value": "High Inventory Value",
}
MULTIPLE_RISK_THRESHOLD = 3


def product_match_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Map each product spelling variant to its loose key, which normalizes case, punctuation and size units."""
    return select_distinct_values(
        spark, source, PRODUCT_SOURCES, PRODUCT.keys
    ).withColumn("product_key", loose_product_key())


def inventory_match_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Map each product spelling variant to the strict key used for inventory risk and recommendations."""
    return select_distinct_values(
        spark, source, PRODUCT_SOURCES, PRODUCT.keys
    ).withColumn("product_key", strict_product_key())


def product_universe(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales, purchases and inventory by loose product key.

    Attributes come from the key's first price-list entry. A missing attribute falls back to its minimum value
    among the key's sales rows with a non-null brand.
    """
    return _merge_by_product_key(
        spark,
        source,
        loose_product_key(),
        TRADE_AND_INVENTORY_LEDGERS,
        fill_from_sales=True,
    )


def product_intelligence(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish ``product_universe`` with shares, ratios and a median-split segment. Missing inventory counts as 0."""
    return publish(spark, source, warehouse, build_product_table().with_csv())


def build_product_table() -> ComputedTable:
    return ComputedTable(
        name="product_intelligence",
        keys=["product_key"],
        reads=PRODUCT_SOURCES,
        starts_from=_aggregate_by_variant,
        compute=_build_product_profiles,
        adds_up=TRADE_AND_INVENTORY_LEDGERS,
        highest_first=["sales_revenue", "purchase_spending"],
    )


def inventory_universe(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales, purchases and inventory movement by strict product key.

    Attributes come from the key's first price-list entry. A product missing from an inventory snapshot is not
    assumed to have zero stock: metrics derived from that snapshot are null.
    """
    products_df = _merge_by_product_key(
        spark,
        source,
        strict_product_key(),
        _LEDGERS_WITH_ROW_COUNTS,
        fill_from_sales=False,
    )
    has_begin_inventory = F.col("opening_rows") > 0
    has_end_inventory = F.col("closing_rows") > 0
    return products_df.withColumns(
        {
            "begin_inventory_present": has_begin_inventory,
            "end_inventory_present": has_end_inventory,
            "inventory_present": has_begin_inventory | has_end_inventory,
            **{
                name: F.when(has_begin_inventory & has_end_inventory, change)
                for name, change in _inventory_change_columns().items()
            },
            "quantity_balance": quantity_balance(),
            "quantity_balance_percent": divide_if_positive(
                quantity_balance(), "purchase_quantity"
            )
            * 100,
            **unit_ratio_columns(otherwise=None),
            "ending_inventory_to_sales_percent": F.when(
                has_end_inventory, _inventory_to_sales_percent()
            ),
        }
    ).drop("opening_rows", "closing_rows")


def inventory_intelligence(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    thresholds: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Publish ``inventory_universe`` with six risk flags and a risk category. The CSV is sorted by descending risk."""
    return publish(
        spark, source, warehouse, build_inventory_table(thresholds).with_csv()
    )


def build_inventory_table(
    thresholds: RiskThresholds = RiskThresholds(),
) -> ComputedTable:
    large_change_predicate = " OR ".join(
        flag for flag in RISK_CATEGORIES if flag.startswith("large_")
    )
    return ComputedTable(
        name="inventory_intelligence",
        keys=["product_key"],
        reads=PRODUCT_SOURCES,
        starts_from=_aggregate_by_variant,
        compute=lambda spark, source, risk_thresholds: with_inventory_risk(
            inventory_universe(spark, source), risk_thresholds
        ),
        parameters=(thresholds,),
        adds_up=TRADE_AND_INVENTORY_LEDGERS,
        forbidden={
            "a risk flag but no closing count": "risk_signal_count > 0 AND NOT end_inventory_present",
            "a flagged change but no opening count": f"({large_change_predicate}) AND NOT begin_inventory_present",
        },
        highest_first=["risk_signal_count", "end_inventory_value"],
    )


def with_inventory_risk(
    products_df: DataFrame, thresholds: RiskThresholds
) -> DataFrame:
    """Add the risk flags, risk signal count and risk category to the output of ``inventory_universe``."""
    has_end_inventory = F.col("end_inventory_present")
    flags = risk_flags(
        thresholds,
        ending_quantity=F.when(has_end_inventory, F.col("end_inventory_quantity")),
        ending_value=F.when(has_end_inventory, F.col("end_inventory_value")),
        quantity_change=F.col("inventory_quantity_change"),
        value_change=F.col("inventory_value_change"),
    )
    signal_count = count_true(flags)
    rules = [(signal_count >= MULTIPLE_RISK_THRESHOLD, "Multiple Risk Signals")]
    rules += [(F.col(flag), category) for flag, category in RISK_CATEGORIES.items()]
    return products_df.withColumns(flags).withColumns(
        {
            "risk_signal_count": signal_count,
            "risk_category": first_match(rules, "No Major Risk Signal"),
        }
    )


def _aggregate_by_variant(
    spark: SparkSession,
    source: Source,
    ledgers: Sequence[Ledger] = _LEDGERS_WITH_ROW_COUNTS,
    fill_from_sales: bool = True,
) -> DataFrame:
    """Union the price list with each table's subtotals by spelling variant, then trim the string columns.

    With the default arguments, the result supports both the loose and the strict product key.
    """
    dfs = [read_table(spark, source, PRICE_LIST).select(*PRODUCT_ATTRIBUTES, "line_no")]
    for ledger in ledgers:
        df = read_table(spark, source, ledger.dataset)
        provides_attributes = fill_from_sales and ledger.dataset is SALES
        subtotals_df = ledger.subtotals(
            df, *(PRODUCT_ATTRIBUTES if provides_attributes else PRODUCT.keys)
        )
        dfs.append(
            subtotals_df.withColumn(
                "fills_gaps", F.lit(provides_attributes) & F.col("brand").isNotNull()
            )
        )
    return trim_string_columns(union_by_name(dfs))


def _merge_by_product_key(
    spark: SparkSession,
    source: Source,
    key_expr: Column,
    ledgers: Sequence[Ledger],
    fill_from_sales: bool,
) -> DataFrame:
    """Pre-aggregate each table by spelling variant, compute the key once per variant, and merge in one more shuffle."""
    precomputed_df = (
        source.subtotals.get(_aggregate_by_variant)
        if isinstance(source, RunInputs)
        else None
    )
    variants_df = (
        precomputed_df or _aggregate_by_variant(spark, source, ledgers, fill_from_sales)
    ).withColumn("product_key", key_expr)

    price_list_entry = F.min_by(F.struct(*PRODUCT_ATTRIBUTES), "line_no")
    attributes = {name: price_list_entry[name] for name in PRODUCT_ATTRIBUTES}
    if fill_from_sales:
        sales_attributes = {
            name: F.min(F.when(F.col("fills_gaps"), F.col(name)))
            for name in PRODUCT_ATTRIBUTES
        }
        attributes = {
            name: F.coalesce(price_list_entry[name], sales_attributes[name])
            for name in PRODUCT_ATTRIBUTES
        }
    return variants_df.groupBy("product_key").agg(
        *named(attributes), *build_sum_exprs(variants_df, get_measure_names(ledgers))
    )


def _build_product_profiles(spark: SparkSession, source: Source) -> DataFrame:
    products_df = checkpoint_reliably(product_universe(spark, source))
    shares = {
        "sales_contribution_percent": "sales_revenue",
        "purchase_contribution_percent": "purchase_spending",
        "inventory_value_contribution_percent": "end_inventory_value",
    }
    with_shares_df = with_percent_of_total(products_df, **shares).fillna(
        0.0, list(shares)
    )
    return with_shares_df.withColumns(
        {
            "quantity_balance": quantity_balance(),
            **unit_ratio_columns(otherwise=None),
            "quantity_balance_percent": divide_if_positive(
                quantity_balance(), "sales_quantity"
            )
            * 100,
            **_inventory_change_columns(),
            "inventory_to_sales_percent": _inventory_to_sales_percent(),
            "product_segment": segment(exact_medians(products_df, SPLIT_MEASURES)),
        }
    )


def _inventory_change_columns() -> dict[str, Column]:
    value_change = F.col("end_inventory_value") - F.col("begin_inventory_value")
    return {
        "inventory_quantity_change": F.col("end_inventory_quantity")
        - F.col("begin_inventory_quantity"),
        "inventory_value_change": value_change,
        "inventory_value_growth_percent": divide_if_positive(
            value_change, "begin_inventory_value"
        )
        * 100,
    }


def _inventory_to_sales_percent() -> Column:
    return divide_if_positive("end_inventory_value", "sales_revenue") * 100
