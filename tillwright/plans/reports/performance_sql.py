"""DuckDB SQL for performance reports by store, vendor, product, classification and city."""

from tillwright.plans.ledgers_sql import (
    PURCHASE_AGGREGATES,
    PRODUCT_KEYS,
    PURCHASES,
    SALES,
    SALES_AGGREGATES,
    VENDOR_KEYS,
    where_not_null,
    money,
    where_vendor_known,
    ratio,
    share,
    units,
)
from tillwright.plans.loads.master_tables_sql import LOAD_STORE_MASTER
from tillwright.plans.reports.trends_sql import UNITS_AND_AMOUNT

_AVG_SELLING_PRICE = ratio("sales_revenue", "sales_quantity")
_AVG_PURCHASE_PRICE = ratio("purchase_spending", "purchase_quantity")


def _sales_ranking_sql(group_keys: str, sales_table: str) -> str:
    return f"""
    SELECT *, {_AVG_SELLING_PRICE} AS average_selling_price, {share("sales_revenue")} AS sales_contribution_percent,
           {share("sales_quantity")} AS unit_contribution_percent,
           dense_rank() OVER (ORDER BY sales_revenue DESC) AS revenue_rank
    FROM (SELECT {group_keys}, {SALES_AGGREGATES}, count(*) AS sales_transactions FROM {sales_table} GROUP BY {group_keys})"""


def _spending_ranking_sql(
    group_keys: str, purchases_table: str, price_expr: str = _AVG_PURCHASE_PRICE
) -> str:
    return f"""
    SELECT *, {price_expr} AS average_purchase_price, {share("purchase_spending")} AS purchase_contribution_percent,
           {share("purchase_quantity")} AS quantity_contribution_percent,
           dense_rank() OVER (ORDER BY purchase_spending DESC) AS spending_rank
    FROM (SELECT {group_keys}, {PURCHASE_AGGREGATES}, count(dollars) AS purchase_transactions FROM {purchases_table} GROUP BY {group_keys})"""


def _spending_shares_sql(group_keys: str, purchases_table: str) -> str:
    return f"""
    SELECT *, {_AVG_PURCHASE_PRICE} AS average_purchase_price, {share("purchase_spending")} AS purchase_contribution_percent
    FROM (SELECT {group_keys}, {PURCHASE_AGGREGATES} FROM {purchases_table} GROUP BY {group_keys})"""


STORE_SALES_PERFORMANCE = _sales_ranking_sql(
    "store_number", where_not_null(SALES, "store_number")
)
PRODUCT_SALES_PERFORMANCE = _sales_ranking_sql(PRODUCT_KEYS, SALES)
STORE_PURCHASE_PERFORMANCE = _spending_ranking_sql(
    "store_number", where_not_null(PURCHASES, "store_number")
)
VENDOR_PURCHASE_PERFORMANCE = _spending_ranking_sql(
    VENDOR_KEYS, where_vendor_known(PURCHASES), f"coalesce({_AVG_PURCHASE_PRICE}, 0)"
)
PURCHASE_BY_STORE = _spending_ranking_sql("store_number", PURCHASES)
PURCHASE_BY_VENDOR = _spending_ranking_sql(VENDOR_KEYS, PURCHASES)
PRODUCT_PURCHASE_PERFORMANCE = _spending_shares_sql(PRODUCT_KEYS, PURCHASES)
CLASSIFICATION_PURCHASE_PERFORMANCE = _spending_shares_sql(
    "classification", where_not_null(PURCHASES, "classification")
)

VENDOR_SALES = (
    f"SELECT {VENDOR_KEYS}, {UNITS_AND_AMOUNT} FROM {SALES} GROUP BY {VENDOR_KEYS}"
)

VENDOR_SALES_PERFORMANCE = f"""
SELECT *, coalesce({_AVG_SELLING_PRICE}, 0) AS average_selling_value, {share("sales_revenue")} AS sales_contribution_percent
FROM (SELECT {VENDOR_KEYS}, {SALES_AGGREGATES} FROM {where_vendor_known(SALES)} GROUP BY {VENDOR_KEYS})"""

CLASSIFICATION_SALES_PERFORMANCE = f"""
SELECT *, {_AVG_SELLING_PRICE} AS average_selling_price, {share("sales_revenue")} AS sales_contribution_percent
FROM (SELECT classification, {SALES_AGGREGATES} FROM {where_not_null(SALES, "classification")} GROUP BY classification)"""

STORE_QUANTITY_REVENUE = f"""
SELECT *, {ratio("sales_amount", "units_sold")} AS average_selling_price,
       {ratio("sum(sales_amount) OVER ()", "sum(units_sold) OVER ()")} AS overall_selling_price,
       rank() OVER (ORDER BY units_sold DESC) AS quantity_rank,
       rank() OVER (ORDER BY sales_amount DESC) AS revenue_rank,
       quantity_rank - revenue_rank AS rank_difference
FROM (SELECT store_number, {UNITS_AND_AMOUNT} FROM raw_sales GROUP BY store_number)"""

SALES_BY_CITY = f"""
SELECT city, {UNITS_AND_AMOUNT}, count(DISTINCT store_number) AS stores_with_sales
FROM raw_sales LEFT JOIN ({LOAD_STORE_MASTER}) USING (store_number) GROUP BY city"""

PURCHASE_PRICE_ANALYSIS = f"""
SELECT *, {share("purchase_amount")} AS purchase_contribution_percent
FROM (SELECT {VENDOR_KEYS}, {units("quantity")} AS purchase_quantity, {money("dollars")} AS purchase_amount,
             count(dollars) AS purchase_transactions, count(DISTINCT description) AS unique_products,
             {ratio(money("purchase_price * quantity::DECIMAL(20, 0)"), "sum(quantity)")} AS weighted_avg_purchase_price
      FROM {PURCHASES} GROUP BY {VENDOR_KEYS})"""
