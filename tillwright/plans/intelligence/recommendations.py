"""Pipeline that derives opportunities and ranked recommendations from inventory risk.

The pipeline publishes four stages: inventory_intelligence, opportunity_intelligence,
recommendation_intelligence and recommendation_engine. Each downstream stage reads the previous stage's table
and is skipped if that table is unchanged, so an interrupted run resumes after its last completed stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.stock_risk import RiskThresholds
from tillwright.operators.leaderboards import top_n_rows
from tillwright.operators.lineage import checkpoint_reliably
from tillwright.operators.ranking import with_position
from tillwright.operators.totals import sum_by
from tillwright.plans.intelligence import playbook
from tillwright.plans.intelligence.products import (
    inventory_universe,
    build_inventory_table,
    with_inventory_risk,
)
from tillwright.plans.intelligence.screening import (
    with_opportunities,
    with_recommendations,
)
from tillwright.plans.ledgers import (
    PURCHASE_LEDGER,
    END_INVENTORY_LEDGER,
    PRODUCT,
    SALES_LEDGER,
    TRADE_AND_INVENTORY_LEDGERS,
    get_measure_names,
)
from tillwright.plans.publishing import DerivedTable, ResultTable, publish
from tillwright.sources.tables import Source
from tillwright.sources.warehouse import Warehouse

_LISTED_LEDGERS = (SALES_LEDGER, PURCHASE_LEDGER, END_INVENTORY_LEDGER)
_TOTALS = get_measure_names(_LISTED_LEDGERS)
_PRODUCT = ("product_key", *PRODUCT.keys, "classification")
_SCREENED_BY = (
    *_TOTALS,
    "end_inventory_present",
    "inventory_quantity_change",
    "risk_signal_count",
)
_SIGNALS = (
    "business_scale_segment",
    "sales_velocity_signal",
    "inventory_exposure_signal",
    "quantity_balance_signal",
    "inventory_movement_signal",
)
_OPPORTUNITY = ("opportunity_signal", "opportunity_priority")
_RECOMMENDATION = (
    "recommendation_category",
    "recommendation_priority",
    "recommendation",
    "recommended_action",
    "recommendation_priority_score",
)
_LIST = (
    *_PRODUCT,
    *_TOTALS,
    "risk_category",
    *_SIGNALS,
    *_OPPORTUNITY,
    *_RECOMMENDATION,
)
_LIST_ORDER = ("recommendation_priority_score", "sales_revenue")


def ranked_list(recommendations: DataFrame) -> DataFrame:
    """Select the dashboard columns and number the rows by descending priority and revenue, then by product key."""
    return with_position(
        recommendations.select(*_LIST),
        [*map(F.desc, _LIST_ORDER), "product_key"],
        "list_position",
    )


def _not_null_checks(*columns: str) -> dict[str, str]:
    return {f"a null {column}": f"{column} IS NULL" for column in columns}


OPPORTUNITY_STAGE = DerivedTable(
    name="opportunity_intelligence",
    keys=["product_key"],
    reads="inventory_intelligence",
    needs=("product_key", *_SCREENED_BY),
    derive=with_opportunities,
    adds_up=TRADE_AND_INVENTORY_LEDGERS,
    forbidden=_not_null_checks("product_key", *_SIGNALS, *_OPPORTUNITY),
    highest_first=("risk_signal_count", "end_inventory_value"),
)
RECOMMENDATION_STAGE = DerivedTable(
    name="recommendation_intelligence",
    keys=["product_key"],
    reads=OPPORTUNITY_STAGE.name,
    needs=("product_key", *_SCREENED_BY, *_OPPORTUNITY),
    derive=with_recommendations,
    adds_up=TRADE_AND_INVENTORY_LEDGERS,
    forbidden=_not_null_checks("product_key", *_RECOMMENDATION),
    highest_first=(
        "recommendation_priority_score",
        "risk_signal_count",
        "sales_revenue",
        "end_inventory_value",
    ),
)
LIST_STAGE = DerivedTable(
    name="recommendation_engine",
    keys=["product_key"],
    reads=RECOMMENDATION_STAGE.name,
    needs=_LIST,
    derive=ranked_list,
    adds_up=_LISTED_LEDGERS,
    forbidden=_not_null_checks("product_key", "list_position"),
    highest_first=_LIST_ORDER,
    is_made_in_order=True,
)


def build_recommendation_stages(
    thresholds: RiskThresholds = RiskThresholds(),
) -> list[ResultTable]:
    """Return the four pipeline stages in execution order."""
    return [
        build_inventory_table(thresholds),
        OPPORTUNITY_STAGE,
        RECOMMENDATION_STAGE,
        LIST_STAGE,
    ]


def opportunity_intelligence(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    thresholds: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Publish through the opportunity stage and return each product's opportunity signal and review priority.

    The published table and its CSV also include the five activity signals and all inventory table columns.
    """
    published_df = publish(
        spark,
        source,
        warehouse,
        build_inventory_table(thresholds),
        OPPORTUNITY_STAGE.with_csv(),
    )
    return published_df.select(
        "product_key",
        "sales_revenue",
        "end_inventory_value",
        "risk_signal_count",
        *_OPPORTUNITY,
    )


def recommendation_intelligence(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    thresholds: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Publish through the recommendation stage and return each product's category, priority and action.

    The published table and its CSV also include the recommendation text and all opportunity table columns.
    """
    stages = [
        build_inventory_table(thresholds),
        OPPORTUNITY_STAGE,
        RECOMMENDATION_STAGE.with_csv(),
    ]
    return publish(spark, source, warehouse, *stages).select(
        "product_key",
        "recommendation_category",
        "recommendation_priority",
        "recommendation_priority_score",
        "recommended_action",
    )


def recommendation_engine(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    thresholds: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Publish all stages and return the ranked list of every product, which is also exported as CSV."""
    *upstream_stages, final_stage = build_recommendation_stages(thresholds)
    return publish(spark, source, warehouse, *upstream_stages, final_stage.with_csv())


def build_recommendations(
    products: DataFrame, thresholds: RiskThresholds = RiskThresholds()
) -> DataFrame:
    """Derive the recommendation rows from the output of ``inventory_universe``, without ranking or publishing them."""
    risk_df = checkpoint_reliably(
        with_inventory_risk(products, thresholds).select(
            *_PRODUCT, "risk_category", *_SCREENED_BY
        )
    )
    return with_recommendations(with_opportunities(risk_df)).select(*_LIST)


def product_activity_signals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's business scale, sales velocity, inventory exposure, supply balance and movement signals."""
    return build_recommendations(inventory_universe(spark, source)).select(
        "product_key", *_SIGNALS
    )


def recommendation_advice(
    spark: SparkSession, source: Source, thresholds: RiskThresholds = RiskThresholds()
) -> DataFrame:
    """Return the recommendation text shown to owners and vendors for each product."""
    return build_recommendations(inventory_universe(spark, source), thresholds).select(
        "product_key", "recommendation"
    )


def recommendation_summary(
    spark: SparkSession, source: Source, thresholds: RiskThresholds = RiskThresholds()
) -> DataFrame:
    """Summarize product count, revenue and ending inventory value by risk, opportunity and recommendation."""
    breakdowns = (
        "risk_category",
        *_OPPORTUNITY,
        "recommendation_category",
        "recommendation_priority",
    )
    return summarize_products(
        build_recommendations(inventory_universe(spark, source), thresholds),
        *breakdowns,
    )


def summarize_products(products: DataFrame, *breakdowns: str) -> DataFrame:
    """Count and sum the rows of any stage by ``breakdown`` (column name) and ``label`` (column value)."""
    measures = ["product_count", "sales_revenue", "end_inventory_value"]
    subtotals_df = sum_by(
        products.withColumn("product_count", F.lit(1)).select(*breakdowns, *measures),
        breakdowns,
    )
    return sum_by(
        subtotals_df.unpivot(measures, list(breakdowns), "breakdown", "label"),
        ["breakdown", "label"],
    )


def review_first_products(
    spark: SparkSession, source: Source, size: int = 10
) -> DataFrame:
    """Return the top ``size`` products by revenue among those that are sold out or have declining inventory."""
    review_first_df = build_recommendations(inventory_universe(spark, source)).filter(
        F.col("opportunity_priority") == playbook.SOLD_OUT_RULE.review
    )
    top_products_df = top_n_rows(
        review_first_df,
        [F.desc("sales_revenue"), F.desc("end_inventory_value"), F.asc("product_key")],
        size,
    )
    return top_products_df.select(
        "list_position", "product_key", *PRODUCT.keys, *_TOTALS, "opportunity_signal"
    )
