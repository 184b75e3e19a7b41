"""DuckDB SQL for the owner dashboard panels."""

from tillwright.plans.intelligence.products_sql import (
    INVENTORY_INTELLIGENCE,
    PRODUCT_INTELLIGENCE,
)
from tillwright.plans.intelligence.recommendations_sql import RECOMMENDATION_ENGINE
from tillwright.plans.intelligence.trade_sql import (
    STORE_INTELLIGENCE,
    VENDOR_INTELLIGENCE,
)
from tillwright.plans.ledgers_sql import union_all

OWNER_DASHBOARD_LISTS = union_all(
    [
        f"""SELECT '{panel}' AS panel,
                   (row_number() OVER (ORDER BY amount DESC, entity_number, entity_name))::INT AS list_position, *
            FROM (SELECT {columns} FROM ({query})) shown (entity_number, entity_name, amount, label)
            QUALIFY list_position <= 10"""
        for panel, query, columns in (
            (
                "vendors",
                VENDOR_INTELLIGENCE,
                "vendor_number, vendor_name, sales_revenue, NULL::VARCHAR",
            ),
            (
                "stores",
                STORE_INTELLIGENCE,
                "store_number, NULL::VARCHAR, sales_revenue, store_segment",
            ),
            (
                "products",
                PRODUCT_INTELLIGENCE,
                "brand, product_key, sales_revenue, product_segment",
            ),
            (
                "inventory",
                INVENTORY_INTELLIGENCE,
                "brand, product_key, end_inventory_value, risk_category",
            ),
        )
    ]
    + [
        f"""SELECT 'recommendations', list_position::INT, brand, product_key, sales_revenue, recommendation_category
            FROM ({RECOMMENDATION_ENGINE}) WHERE list_position <= 10"""
    ]
)
