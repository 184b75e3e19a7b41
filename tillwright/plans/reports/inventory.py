"""Inventory movement between the beginning and ending snapshots. Stock missing from a snapshot counts as 0."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import MONEY_TYPE, count_true
from tillwright.functions.columns import label_by_sign, first_match
from tillwright.functions.stock_risk import RiskThresholds, risk_flags
from tillwright.functions.text import trim_string_columns
from tillwright.operators.leaderboards import (
    top_and_bottom_specs,
    bottom,
    build_leaderboards,
    top,
)
from tillwright.operators.lineage import checkpoint_reliably
from tillwright.operators.quantiles import exact_quantiles
from tillwright.operators.totals import (
    aggregate_to_rows,
    union_by_name,
    sum_by,
    build_sum_exprs,
    with_percent_of_total,
)
from tillwright.plans.ledgers import (
    END_INVENTORY_LEDGER,
    KNOWN_PRODUCT,
    KNOWN_STORE,
    BEGIN_INVENTORY_LEDGER,
    PRODUCT,
    Grain,
    totals,
)
from tillwright.reporting import log, log_report
from tillwright.sources.datasets import BEGIN_INVENTORY, END_INVENTORY, Dataset
from tillwright.sources.tables import Source, read_table

SNAPSHOT_LEDGERS = (
    BEGIN_INVENTORY_LEDGER.named("beginning_quantity", "beginning_value"),
    END_INVENTORY_LEDGER.named("ending_quantity", "ending_value"),
)
CHANGE_COLUMNS = ("quantity_change", "value_change")

_MOVEMENT_COLUMNS = (
    "beginning_quantity",
    "ending_quantity",
    "quantity_change",
    "beginning_value",
    "ending_value",
    "value_change",
)
_ITEM = Grain("item", ("inventory_id",))
_ITEM_ATTRIBUTES = ("store_number", *PRODUCT.keys)
_BREAKDOWN_COLUMNS = ("status", "quantity_movement", "value_movement")


def inventory_begin_vs_end(spark: SparkSession, source: Source) -> DataFrame:
    """Compare beginning and ending inventory for each non-blank inventory id.

    Store and product attributes come from a single row per id. Ending snapshot rows take precedence, and ties
    are broken by the attributes in ascending order, nulls last.
    """
    items = _compute_item_movement(spark, source)
    attributes = [F.col(f"described_by.{name}") for name in _ITEM_ATTRIBUTES]
    return items.select(
        "inventory_id", *attributes, *_MOVEMENT_COLUMNS, *_BREAKDOWN_COLUMNS
    )


def inventory_movement_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize inventory id counts and stock totals by snapshot presence and by direction of movement."""
    items = _compute_item_movement(spark, source)
    subtotals = sum_by(
        items.select(
            *_BREAKDOWN_COLUMNS, F.lit(1).alias("id_count"), *_MOVEMENT_COLUMNS
        ),
        _BREAKDOWN_COLUMNS,
    )
    unpivoted = subtotals.unpivot(
        ["id_count", *_MOVEMENT_COLUMNS], list(_BREAKDOWN_COLUMNS), "breakdown", "label"
    )
    return sum_by(unpivoted, ["breakdown", "label"])


def inventory_change_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up movement per inventory id to product and store level.

    Unlike in ``product_inventory_analysis``, an id whose spelling changed between snapshots remains one product.
    """
    return _roll_up_items(inventory_begin_vs_end(spark, source), _MOVEMENT_COLUMNS)


def inventory_top_movers(
    spark: SparkSession, source: Source, size: int = 10
) -> DataFrame:
    """Return the inventory ids, products and stores with the largest increases and decreases in quantity and value.

    Each row populates only the key columns of its own dimension; the other key columns are null.
    """
    items = checkpoint_reliably(
        inventory_begin_vs_end(spark, source).select(
            "inventory_id", *_ITEM_ATTRIBUTES, *CHANGE_COLUMNS
        )
    )
    rollups = checkpoint_reliably(_roll_up_items(items, CHANGE_COLUMNS))

    def rank_movers(grain: Grain) -> DataFrame:
        changes = (
            items
            if grain is _ITEM
            else rollups.filter(F.col("dimension") == grain.name)
        )
        leaderboards = build_leaderboards(
            changes,
            grain.keys,
            top_and_bottom_specs(*CHANGE_COLUMNS, size=size),
            MONEY_TYPE,
        )
        return leaderboards.withColumn("dimension", F.lit(grain.name))

    direction = (
        F.when(F.col("direction") == "top", "increase")
        .otherwise("decrease")
        .alias("direction")
    )
    return union_by_name(map(rank_movers, (_ITEM, PRODUCT, KNOWN_STORE))).select(
        "dimension",
        "measure",
        direction,
        "list_position",
        "inventory_id",
        *_ITEM_ATTRIBUTES,
        "amount",
    )


def store_inventory_analysis(spark: SparkSession, source: Source) -> DataFrame:
    """Return inventory movement and share of ending value per store. Log the top and bottom ten by ending value."""
    stores = checkpoint_reliably(_compute_movement(spark, source, KNOWN_STORE))
    leaderboards = build_leaderboards(
        stores, KNOWN_STORE.keys, top_and_bottom_specs("ending_value"), MONEY_TYPE
    )
    log_report("Stores by closing stock value", leaderboards)
    return with_percent_of_total(stores, value_contribution_percent="ending_value")


def product_inventory_analysis(spark: SparkSession, source: Source) -> DataFrame:
    """Return inventory movement across all stores and share of ending value per product with a non-null brand."""
    return with_percent_of_total(
        checkpoint_reliably(_compute_movement(spark, source, KNOWN_PRODUCT)),
        value_contribution_percent="ending_value",
    )


def inventory_risk_analysis(spark: SparkSession, source: Source) -> DataFrame:
    """Flag products whose stock or stock change falls in the 1% tails across all products. Log the thresholds."""
    products = checkpoint_reliably(_compute_movement(spark, source, KNOWN_PRODUCT))
    return _with_risk_flags(products, _derive_thresholds(products))


def compute_risk_thresholds(spark: SparkSession, source: Source) -> RiskThresholds:
    """Compute the thresholds used by ``inventory_risk_analysis``, for passing to ``inventory_intelligence``."""
    return _derive_thresholds(
        checkpoint_reliably(_compute_movement(spark, source, KNOWN_PRODUCT))
    )


def inventory_risk_thresholds(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five measured thresholds with their default values and the number of products each one flags."""
    flag_by_threshold = {
        "quantity_decrease": "large_quantity_decrease",
        "quantity_increase": "large_quantity_increase",
        "value_decrease": "large_value_decrease",
        "value_increase": "large_value_increase",
        "high_ending_value": "high_ending_inventory_value",
    }
    products = checkpoint_reliably(_compute_movement(spark, source, KNOWN_PRODUCT))
    measured_thresholds = _derive_thresholds(products)
    return aggregate_to_rows(
        _with_risk_flags(products, measured_thresholds),
        (
            {
                "threshold": name,
                "measured_value": F.lit(getattr(measured_thresholds, name)).cast(
                    "double"
                ),
                "standing_value": float(default_value),
                "flagged_products": F.count_if(flag_by_threshold[name]),
            }
            for name, default_value in asdict(RiskThresholds()).items()
        ),
    )


def inventory_risk_watchlists(
    spark: SparkSession, source: Source, size: int = 20
) -> DataFrame:
    """Return the ``size`` most extreme flagged products for each flag in ``inventory_risk_analysis``."""
    spec_by_flag = {
        "zero_ending_inventory": top("beginning_quantity", size),
        "large_quantity_decrease": bottom("quantity_change", size),
        "large_quantity_increase": top("quantity_change", size),
        "high_ending_inventory_value": top("ending_value", size),
        "large_value_decrease": bottom("value_change", size),
        "large_value_increase": top("value_change", size),
        "multiple_signals": top("risk_signal_count", size),
    }
    flagged = checkpoint_reliably(
        inventory_risk_analysis(spark, source).filter(F.col("risk_signal_count") > 0)
    )
    return union_by_name(
        build_leaderboards(
            flagged.filter(flag), PRODUCT.keys, [spec], MONEY_TYPE
        ).select(F.lit(flag).alias("flag"), "*")
        for flag, spec in spec_by_flag.items()
    ).drop("direction")


def with_inventory_changes(inventory_totals: DataFrame) -> DataFrame:
    """Add the ``CHANGE_COLUMNS`` to totals aggregated from ``SNAPSHOT_LEDGERS``."""
    return inventory_totals.withColumns(
        {
            "quantity_change": F.col("ending_quantity") - F.col("beginning_quantity"),
            "value_change": F.col("ending_value") - F.col("beginning_value"),
        }
    )


def _compute_movement(spark: SparkSession, source: Source, grain: Grain) -> DataFrame:
    return with_inventory_changes(
        totals(spark, source, grain, *SNAPSHOT_LEDGERS)
    ).select(*grain.keys, *_MOVEMENT_COLUMNS)


def _compute_item_movement(spark: SparkSession, source: Source) -> DataFrame:
    def read_snapshot(dataset: Dataset, prefix: str) -> DataFrame:
        return read_table(spark, source, dataset).select(
            "inventory_id",
            *_ITEM_ATTRIBUTES,
            F.lit(dataset is BEGIN_INVENTORY).alias("is_opening"),
            F.col("on_hand").alias(f"{prefix}_quantity"),
            (F.col("on_hand") * F.col("price")).alias(f"{prefix}_value"),
        )

    snapshots = trim_string_columns(
        union_by_name(
            [
                read_snapshot(BEGIN_INVENTORY, "beginning"),
                read_snapshot(END_INVENTORY, "ending"),
            ]
        )
    )
    nulls_last_keys = [
        key
        for name in _ITEM_ATTRIBUTES
        for key in (F.isnull(name).alias(f"lacks_{name}"), name)
    ]
    status = first_match(
        [
            (F.bool_and("is_opening"), "Beginning only"),
            (F.bool_or("is_opening"), "Present in both"),
        ],
        "Ending only",
    )
    items = snapshots.groupBy("inventory_id").agg(
        status.alias("status"),
        *build_sum_exprs(
            snapshots,
            [measure for ledger in SNAPSHOT_LEDGERS for measure in ledger.measures],
        ),
        F.min(F.struct("is_opening", *nulls_last_keys)).alias("described_by"),
    )
    return with_inventory_changes(
        items.filter(F.col("inventory_id") != "")
    ).withColumns(
        {
            "quantity_movement": label_by_sign(
                "quantity_change", "Increased", "Decreased", "No Change"
            ),
            "value_movement": label_by_sign(
                "value_change", "Value Increased", "Value Decreased", "No Value Change"
            ),
        }
    )


def _roll_up_items(items: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    dimension = (
        F.when(F.grouping("store_number") == 0, "store")
        .otherwise("product")
        .alias("dimension")
    )
    grouped = items.groupingSets([PRODUCT.keys, KNOWN_STORE.keys], *_ITEM_ATTRIBUTES)
    return (
        grouped.agg(dimension, *build_sum_exprs(items, measures))
        .filter((F.col("dimension") == "product") | F.col("store_number").isNotNull())
        .select("dimension", *_ITEM_ATTRIBUTES, *measures)
    )


def _derive_thresholds(products: DataFrame) -> RiskThresholds:
    quantiles = exact_quantiles(
        products,
        {name: name for name in (*CHANGE_COLUMNS, "ending_value")},
        [0.01, 0.99],
    )
    thresholds = RiskThresholds(
        *quantiles["quantity_change"],
        *quantiles["value_change"],
        quantiles["ending_value"][1],
    )
    log.info("Measured %s", thresholds)
    return thresholds


def _with_risk_flags(products: DataFrame, thresholds: RiskThresholds) -> DataFrame:
    flags = risk_flags(
        thresholds, *map(F.col, ("ending_quantity", "ending_value", *CHANGE_COLUMNS))
    )
    signal_count = count_true(flags)
    return products.withColumns(flags).withColumns(
        {"risk_signal_count": signal_count, "multiple_signals": signal_count >= 2}
    )
