"""DuckDB SQL for the concentration reports and the top-N and bottom-N rankings."""

from tillwright.plans.ledgers_sql import (
    ENTITY_PROJECTIONS,
    CLASSIFICATION_TRADE,
    ENTITY_COLUMNS,
    KNOWN_STORE_TRADE,
    KNOWN_VENDOR_TRADE,
    money,
    positive_ratio,
    ratio,
    leaderboard_sql,
    union_all,
)
from tillwright.plans.reports import comparisons_sql, inventory_sql, performance_sql

_ENTITY_QUERIES = {
    "sales_revenue": {
        "store": performance_sql.STORE_SALES_PERFORMANCE,
        "vendor": performance_sql.VENDOR_SALES_PERFORMANCE,
        "product": performance_sql.PRODUCT_SALES_PERFORMANCE,
        "classification": CLASSIFICATION_TRADE,
    },
    "purchase_spending": {
        "store": performance_sql.STORE_PURCHASE_PERFORMANCE,
        "vendor": performance_sql.VENDOR_PURCHASE_PERFORMANCE,
        "product": performance_sql.PRODUCT_PURCHASE_PERFORMANCE,
        "classification": CLASSIFICATION_TRADE,
    },
    "ending_value": {
        "store": inventory_sql.STORE_INVENTORY_ANALYSIS,
        "product": inventory_sql.PRODUCT_INVENTORY_ANALYSIS,
    },
}


def _ranking_query(
    dimension: str,
    subquery: str,
    measure: str,
    descending: bool,
    size: int = 10,
    kind: str = "DECIMAL(38, 2)",
) -> str:
    entity_query = (
        f"SELECT {ENTITY_PROJECTIONS[dimension]}, {measure} FROM ({subquery})"
    )
    return f"SELECT '{dimension}' AS dimension, * FROM ({leaderboard_sql(entity_query, measure, descending, size, ENTITY_COLUMNS, kind)})"


CONCENTRATION_SHARES = union_all(
    f"WITH placed AS (SELECT {measure} AS x, row_number() OVER (ORDER BY {measure} DESC) AS place FROM ({subquery})) "
    + union_all(
        f"""SELECT '{measure}' AS measure, '{dimension}' AS dimension, {size} AS top_n, count(*) AS entity_count,
                   {money(f"if(place <= {size}, x, 0)")} AS top_amount,
                   100 * {ratio("top_amount", "sum(x)")} AS top_share_percent FROM placed"""
        for size in (3, 5, 10, 20, 50, 100)
    )
    for measure, queries_by_dimension in _ENTITY_QUERIES.items()
    for dimension, subquery in queries_by_dimension.items()
)

TOP_BOTTOM_PERFORMERS = union_all(
    [
        *[
            _ranking_query(
                dimension, _ENTITY_QUERIES[measure][dimension], measure, descending
            )
            for dimension in ("store", "vendor")
            for measure in ("sales_revenue", "purchase_spending")
            for descending in (True, False)
        ],
        _ranking_query(
            "product",
            performance_sql.PRODUCT_SALES_PERFORMANCE,
            "sales_revenue",
            True,
            20,
        ),
        _ranking_query(
            "product", performance_sql.PRODUCT_SALES_PERFORMANCE, "sales_quantity", True
        ),
        _ranking_query(
            "product",
            performance_sql.PRODUCT_PURCHASE_PERFORMANCE,
            "purchase_spending",
            True,
            20,
        ),
        _ranking_query(
            "product",
            performance_sql.PRODUCT_PURCHASE_PERFORMANCE,
            "purchase_quantity",
            True,
        ),
    ]
)

WEAKEST_PRODUCTS = union_all(
    _ranking_query("product", performance_sql.PRODUCT_SALES_PERFORMANCE, measure, False)
    for measure in ("sales_revenue", "sales_quantity")
)

UNIT_PRICE_EXTREMES = union_all(
    _ranking_query(
        dimension,
        f"SELECT *, {price_expr} AS {measure} FROM {subquery}",
        measure,
        descending,
        kind="DOUBLE",
    )
    for dimension, subquery in (
        ("store", KNOWN_STORE_TRADE),
        ("vendor", KNOWN_VENDOR_TRADE),
        ("classification", CLASSIFICATION_TRADE),
    )
    for measure, price_expr in (
        ("average_selling_price", positive_ratio("sales_revenue", "sales_quantity")),
        (
            "average_purchase_price",
            positive_ratio("purchase_spending", "purchase_quantity"),
        ),
    )
    for descending in (True, False)
)

CLOSING_STOCK_EXTREMES = union_all(
    _ranking_query(dimension, subquery, "ending_value", descending)
    for dimension, subquery in _ENTITY_QUERIES["ending_value"].items()
    for descending in (True, False)
)

STOCK_CHANGE_EXTREMES = union_all(
    _ranking_query(dimension, subquery, measure, descending)
    for dimension, subquery in _ENTITY_QUERIES["ending_value"].items()
    for measure in ("quantity_change", "value_change")
    for descending in (True, False)
)

PURCHASE_VS_SALES_HIGHLIGHTS = union_all(
    [
        *[
            _ranking_query(
                dimension,
                f"FROM ({subquery}) WHERE {predicate}",
                measure,
                descending,
                kind="DOUBLE",
            )
            for dimension, subquery in (
                ("store", comparisons_sql.STORE_PURCHASE_VS_SALES),
                ("vendor", comparisons_sql.VENDOR_PURCHASE_VS_SALES),
                ("product", comparisons_sql.PRODUCT_PURCHASE_VS_SALES),
            )
            for measure, descending, predicate in (
                ("quantity_difference", True, "true"),
                ("quantity_difference", False, "true"),
                ("value_ratio", True, "purchase_spending > 0"),
            )
        ],
        _ranking_query(
            "vendor",
            comparisons_sql.PURCHASE_VS_SALES_VALUE,
            "unit_value_ratio",
            True,
            kind="DOUBLE",
        ),
    ]
)
