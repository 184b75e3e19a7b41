"""Vendor portal jobs, which restrict each account to its own vendor's data.

In every job, ``accounts`` is the location of app_users and defaults to ``source``. ``user_id`` limits the job to one
account, in which case only that vendor's sales are read. Given a persistent ``warehouse``, the jobs read its published
vendor_intelligence and recommendation_engine tables without rebuilding them, and raise an error naming a missing table.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.columns import first_match
from tillwright.functions.stock_risk import RiskThresholds
from tillwright.functions.text import trim_string_columns
from tillwright.operators.leaderboards import top_n_rows_per_group, tie_break_order
from tillwright.operators.lookups import join_null_safe
from tillwright.operators.staging import materialize
from tillwright.plans.intelligence.products import inventory_universe
from tillwright.plans.intelligence.recommendations import (
    LIST_STAGE,
    build_recommendations,
    build_recommendation_stages,
)
from tillwright.plans.intelligence.trade import build_vendor_table
from tillwright.plans.ledgers import (
    PRODUCT,
    TRADE_LEDGERS,
    VENDOR,
    get_measure_names,
    totals,
)
from tillwright.plans.publishing import publish_together
from tillwright.reporting import log
from tillwright.sources.datasets import ACCOUNTS, SALES
from tillwright.sources.tables import Source, read_table
from tillwright.sources.warehouse import Warehouse

SERVED_RECOMMENDATIONS = "vendor_portal_recommendations"
# Salt each vendor's products to avoid join skew: otherwise one task would join all of them to the vendor's accounts.
SALT_BUCKETS_PER_VENDOR = 32

_METRIC_COLUMNS = [*VENDOR.keys, *get_measure_names(TRADE_LEDGERS)]
_RECOMMENDATION_COLUMNS = [
    "product_key",
    *PRODUCT.keys,
    "recommendation",
    "recommendation_category",
    "recommendation_priority",
]


class _AccountScope(NamedTuple):
    """The users to serve and the ``vendor_number`` predicate (``concerns``) that selects rows relevant to them."""

    users: DataFrame
    concerns: Column

    def vendor_accounts(self) -> DataFrame:
        return self.users.filter(
            (F.col("user_role") == "vendor") & self.concerns
        ).select("user_id", "vendor_number")


def vendor_portal_metrics(
    spark: SparkSession,
    source: Source,
    accounts: Source | None = None,
    warehouse: Warehouse | None = None,
    user_id: int | None = None,
) -> DataFrame:
    """Return each vendor account's sales and purchase totals.

    If a vendor number has several names, only the row with the highest sales revenue is used.
    """
    vendors_df = (
        warehouse.read(build_vendor_table().name)
        if _is_persistent(warehouse)
        else totals(spark, source, VENDOR, *TRADE_LEDGERS)
    )
    return _get_account_metrics(
        _resolve_account_scope(spark, accounts or source, user_id), vendors_df
    )


def vendor_portal_recommendations(
    spark: SparkSession,
    source: Source,
    accounts: Source | None = None,
    warehouse: Warehouse | None = None,
    user_id: int | None = None,
    thresholds: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Return each vendor account's recommendations for the products its vendor sold.

    A sale matches only if its trimmed product keys are spelled exactly as in the recommendation list.
    """
    scope = _resolve_account_scope(spark, accounts or source, user_id)
    if _is_persistent(warehouse):
        recommendations_df = warehouse.read(LIST_STAGE.name)
    else:
        recommendations_df = build_recommendations(
            inventory_universe(spark, source), thresholds
        )
    return _fan_out_to_accounts(
        scope,
        _get_vendor_recommendations(
            _get_sold_products(spark, source, scope), recommendations_df
        ),
    )


def vendor_portal_serving(
    spark: SparkSession,
    source: Source,
    accounts: Source | None = None,
    warehouse: Warehouse | None = None,
    user_id: int | None = None,
) -> DataFrame:
    """Return each account's vendor metrics and recommendation count, or a status explaining why they are unavailable.

    Without a persistent warehouse, the vendor and recommendation tables are first published to a scratch warehouse.
    The per-account recommendation rows are published as vendor_portal_recommendations or, for a single account,
    written to a scratch directory whose path is logged.
    """
    if not _is_persistent(warehouse):
        warehouse = warehouse or Warehouse(spark)
        publish_together(
            spark,
            source,
            warehouse,
            [build_recommendation_stages(), [build_vendor_table()]],
        )
    snapshot = warehouse.snapshot()
    scope = _resolve_account_scope(spark, accounts or source, user_id)
    metrics_df = _get_account_metrics(scope, snapshot.read(build_vendor_table().name))
    recommendations_df = snapshot.read(LIST_STAGE.name)
    sold_products_df = materialize(_get_sold_products(spark, source, scope))
    with (warehouse if user_id is None else Warehouse(spark)).change() as transaction:
        served_df = transaction.replace(
            SERVED_RECOMMENDATIONS,
            _fan_out_to_accounts(
                scope, _get_vendor_recommendations(sold_products_df, recommendations_df)
            ),
        )
    log.info(
        "The accounts' recommendations are in %s",
        *transaction.paths(SERVED_RECOMMENDATIONS),
    )

    vendors_with_sales_df = sold_products_df.select(
        "vendor_number", F.lit(True).alias("has_sold")
    ).distinct()
    users_df = scope.users.join(vendors_with_sales_df, "vendor_number", "left").drop(
        "vendor_number"
    )
    joined_df = users_df.join(metrics_df, "user_id", "left").join(
        served_df.groupBy("user_id").count(), "user_id", "left"
    )

    def build_status(is_found: Column, not_found_message: str) -> Column:
        rules = [
            (F.col("user_role") != "vendor", "Vendor access required"),
            (is_found, "success"),
        ]
        return first_match(rules, not_found_message)

    recommendations_status = build_status(
        F.col("has_sold"), "No products found for vendor"
    )
    return joined_df.select(
        "user_id",
        build_status(F.isnotnull("vendor_number"), "Vendor data not found").alias(
            "metrics_status"
        ),
        *_METRIC_COLUMNS,
        recommendations_status.alias("recommendations_status"),
        F.when(
            recommendations_status == "success", F.coalesce("count", F.lit(0))
        ).alias("recommendation_count"),
    )


def _is_persistent(warehouse: Warehouse | None) -> bool:
    return warehouse is not None and not warehouse.is_scratch


def _resolve_account_scope(
    spark: SparkSession, source: Source, user_id: int | None
) -> _AccountScope:
    """Build the scope. For a single account, look up its vendor number first to allow predicate pushdown."""
    users_df = read_table(spark, source, ACCOUNTS)
    if user_id is None:
        return _AccountScope(users_df, F.isnotnull("vendor_number"))
    users_df = users_df.filter(F.col("user_id") == int(user_id))
    account = users_df.filter(F.col("user_role") == "vendor").first()
    return _AccountScope(
        users_df, F.col("vendor_number") == F.lit(account and account.vendor_number)
    )


def _get_account_metrics(scope: _AccountScope, vendors_df: DataFrame) -> DataFrame:
    sort_order = [F.desc("sales_revenue"), *tie_break_order(["vendor_name"])]
    deduplicated_df = top_n_rows_per_group(
        vendors_df.filter(scope.concerns), ["vendor_number"], sort_order, 1
    )
    return join_null_safe(
        scope.vendor_accounts(),
        deduplicated_df.select(*_METRIC_COLUMNS),
        ["vendor_number"],
    )


def _get_sold_products(
    spark: SparkSession, source: Source, scope: _AccountScope
) -> DataFrame:
    sales_df = read_table(spark, source, SALES).filter(scope.concerns)
    return trim_string_columns(
        sales_df.select("vendor_number", *PRODUCT.keys)
    ).distinct()


def _get_vendor_recommendations(
    sold_products_df: DataFrame, recommendations_df: DataFrame
) -> DataFrame:
    return join_null_safe(
        sold_products_df,
        recommendations_df.select(*_RECOMMENDATION_COLUMNS).dropna(
            "all", subset=PRODUCT.keys
        ),
        PRODUCT.keys,
    )


def _fan_out_to_accounts(
    scope: _AccountScope, recommendations_df: DataFrame
) -> DataFrame:
    salted_df = recommendations_df.withColumn(
        "lot", F.pmod(F.hash("product_key"), SALT_BUCKETS_PER_VENDOR)
    ).repartition("vendor_number", "lot")
    replicated_accounts_df = scope.vendor_accounts().withColumn(
        "lot", F.explode(F.lit(list(range(SALT_BUCKETS_PER_VENDOR))))
    )
    return salted_df.join(replicated_accounts_df, ["vendor_number", "lot"]).select(
        "user_id", *_RECOMMENDATION_COLUMNS
    )
