"""DuckDB SQL for the dashboard control totals, reusing each table's query against the loaded rows."""

from tillwright.plans.intelligence.products_sql import (
    INVENTORY_INTELLIGENCE,
    PRODUCT_INTELLIGENCE,
)
from tillwright.plans.intelligence.recommendations_sql import RECOMMENDATION_ENGINE
from tillwright.plans.intelligence.trade_sql import (
    STORE_INTELLIGENCE,
    VENDOR_INTELLIGENCE,
)
from tillwright.plans.ledgers_sql import (
    END_INVENTORY,
    BEGIN_INVENTORY,
    PRICES,
    PURCHASES,
    SALES,
    money,
    union_all,
)
from tillwright.plans.loads.facts_sql import (
    LOAD_INVENTORY_SNAPSHOTS,
    VALIDATED_PURCHASES,
    VALIDATED_SALES,
)
from tillwright.plans.loads.master_tables_sql import LOAD_PRODUCT_MASTER
from tillwright.plans.reports.forecast_sql import SALES_FORECAST
from tillwright.plans.uploads.applying_sql import ACCEPTED_ROWS

_LOADED_CTE_SUFFIXES = {
    SALES: "sold",
    "raw_sales": "sold",
    PURCHASES: "bought",
    BEGIN_INVENTORY: "first",
    END_INVENTORY: "last",
    PRICES: "listed",
}


def _rewrite_for_loaded_tables(query: str) -> str:
    for raw_relation, suffix in _LOADED_CTE_SUFFIXES.items():
        query = query.replace(raw_relation, f"loaded_{suffix}")
    return query


_TRADE_CONTROL_TOTALS = union_all(
    f"""SELECT '{table}' AS table_name, {label_column} AS label, count(*) AS row_count,
               {money("sales_revenue")} AS sales_revenue, {money("purchase_spending")} AS purchase_spending,
               NULL::DOUBLE AS forecast_sales_revenue
        FROM ({_rewrite_for_loaded_tables(query)}) GROUP BY {label_column}"""
    for table, label_column, query in (
        ("vendor_intelligence", "vendor_segment", VENDOR_INTELLIGENCE),
        ("store_intelligence", "store_segment", STORE_INTELLIGENCE),
        ("product_intelligence", "product_segment", PRODUCT_INTELLIGENCE),
        ("inventory_intelligence", "risk_category", INVENTORY_INTELLIGENCE),
        ("recommendation_engine", "recommendation_category", RECOMMENDATION_ENGINE),
    )
)

WAREHOUSE_TO_DASHBOARD = f"""
WITH loaded_sold AS MATERIALIZED (
    (FROM ({VALIDATED_SALES}) WHERE reject_reason IS NULL) UNION ALL BY NAME ({ACCEPTED_ROWS})),
loaded_bought AS MATERIALIZED (FROM ({VALIDATED_PURCHASES}) WHERE reject_reason IS NULL),
loaded_counts AS MATERIALIZED (FROM ({LOAD_INVENTORY_SNAPSHOTS}) WHERE reject_reason IS NULL),
loaded_first AS (FROM loaded_counts WHERE snapshot = 'begin'),
loaded_last AS (FROM loaded_counts WHERE snapshot = 'end'),
loaded_listed AS MATERIALIZED ({LOAD_PRODUCT_MASTER})
FROM ({_TRADE_CONTROL_TOTALS})
UNION ALL
SELECT 'sales_forecast', forecast_month, 1, NULL, NULL, forecast_sales_revenue
FROM ({_rewrite_for_loaded_tables(SALES_FORECAST)})"""
