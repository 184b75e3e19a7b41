"""DuckDB SQL for the inventory movement and risk reports."""

from tillwright.plans.ledgers_sql import (
    END_INVENTORY,
    BEGIN_INVENTORY,
    PRODUCT_KEYS,
    INVENTORY_VALUE,
    money,
    outer_join,
    quantile,
    share,
    leaderboard_sql,
    union_all,
    units,
)


def _movement_sql(keys: str, key_exprs: str, predicate: str) -> str:
    beginning_sql, ending_sql = (
        f"""SELECT {key_exprs}, {units("on_hand")} AS {prefix}_quantity, {money(INVENTORY_VALUE)} AS {prefix}_value
            FROM {table} WHERE {predicate} GROUP BY ALL"""
        for prefix, table in (("beginning", BEGIN_INVENTORY), ("ending", END_INVENTORY))
    )
    return f"""(
    SELECT {keys}, beginning_quantity, ending_quantity, ending_quantity - beginning_quantity AS quantity_change,
           beginning_value, ending_value, ending_value - beginning_value AS value_change
    FROM {outer_join(beginning_sql, ending_sql, keys, "beginning_quantity, ending_quantity, beginning_value, ending_value")})"""


def _first_row_per_item_sql(table: str) -> str:
    return f"""(SELECT inventory_id, struct_pack(store_number, {PRODUCT_KEYS}) AS item FROM {table}
        QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY store_number, {PRODUCT_KEYS}) = 1)"""


_MOVEMENT_SUMS = ", ".join(
    f"{sum_fn(name)} AS {name}"
    for sum_fn, measure in ((units, "quantity"), (money, "value"))
    for name in (f"beginning_{measure}", f"ending_{measure}", f"{measure}_change")
)
_PRODUCT_MOVEMENT = _movement_sql(
    PRODUCT_KEYS,
    "brand, coalesce(description, '') AS description, coalesce(size, '') AS size",
    "brand IS NOT NULL",
)

INVENTORY_BEGIN_VS_END = f"""
SELECT inventory_id, unnest(coalesce(e.item, b.item)), m.* EXCLUDE (inventory_id),
       CASE WHEN e.item IS NULL THEN 'Beginning only' WHEN b.item IS NULL THEN 'Ending only'
            ELSE 'Present in both' END AS status,
       ['Decreased', 'No Change', 'Increased'][sign(quantity_change) + 2] AS quantity_movement,
       ['Value Decreased', 'No Value Change', 'Value Increased'][sign(value_change) + 2] AS value_movement
FROM {_movement_sql("inventory_id", "inventory_id", "inventory_id <> ''")} m
LEFT JOIN {_first_row_per_item_sql(BEGIN_INVENTORY)} b USING (inventory_id) LEFT JOIN {_first_row_per_item_sql(END_INVENTORY)} e USING (inventory_id)"""

INVENTORY_MOVEMENT_SUMMARY = f"WITH items AS ({INVENTORY_BEGIN_VS_END}) " + union_all(
    f"SELECT '{name}' AS breakdown, {name} AS label, count(*) AS id_count, {_MOVEMENT_SUMS} FROM items GROUP BY {name}"
    for name in ("status", "quantity_movement", "value_movement")
)

INVENTORY_CHANGE_ROLLUP = f"""
WITH items AS ({INVENTORY_BEGIN_VS_END})
SELECT 'product' AS dimension, NULL::BIGINT AS store_number, {PRODUCT_KEYS}, {_MOVEMENT_SUMS} FROM items GROUP BY {PRODUCT_KEYS}
UNION ALL
SELECT 'store', store_number, NULL, NULL, NULL, {_MOVEMENT_SUMS}
FROM items WHERE store_number IS NOT NULL GROUP BY store_number"""

_MOVERS = f"""
SELECT 'item' AS dimension, inventory_id, quantity_change, value_change FROM ({INVENTORY_BEGIN_VS_END})
UNION ALL BY NAME ({INVENTORY_CHANGE_ROLLUP})"""
_MOVER_KEYS = f"inventory_id, store_number, {PRODUCT_KEYS}"

INVENTORY_TOP_MOVERS = f"WITH movers AS ({_MOVERS}) " + union_all(
    f"""SELECT '{dimension}' AS dimension, * REPLACE ('{direction}' AS direction)
        FROM ({leaderboard_sql(f"FROM movers WHERE dimension = '{dimension}'", measure, descending, 10, _MOVER_KEYS)})"""
    for dimension in ("item", "product", "store")
    for measure in ("quantity_change", "value_change")
    for direction, descending in (("increase", True), ("decrease", False))
)

STORE_INVENTORY_ANALYSIS = f"""
SELECT *, {share("ending_value")} AS value_contribution_percent
FROM {_movement_sql("store_number", "store_number", "store_number IS NOT NULL")}"""

PRODUCT_INVENTORY_ANALYSIS = f"SELECT *, {share('ending_value')} AS value_contribution_percent FROM {_PRODUCT_MOVEMENT}"

INVENTORY_RISK_ANALYSIS = f"""
WITH products AS {_PRODUCT_MOVEMENT}
SELECT *, zero_ending_inventory::INT + large_quantity_decrease::INT + large_quantity_increase::INT
          + high_ending_inventory_value::INT + large_value_decrease::INT
          + large_value_increase::INT AS risk_signal_count,
       risk_signal_count >= 2 AS multiple_signals
FROM (SELECT *, ending_quantity = 0 AS zero_ending_inventory,
             quantity_change <= {quantile("quantity_change", "products", "0.01")} AS large_quantity_decrease,
             quantity_change >= {quantile("quantity_change", "products", "0.99")} AS large_quantity_increase,
             ending_value >= {quantile("ending_value", "products", "0.99")} AS high_ending_inventory_value,
             value_change <= {quantile("value_change", "products", "0.01")} AS large_value_decrease,
             value_change >= {quantile("value_change", "products", "0.99")} AS large_value_increase
      FROM products)"""

INVENTORY_RISK_THRESHOLDS = f"WITH flagged AS ({INVENTORY_RISK_ANALYSIS}) " + union_all(
    f"""SELECT '{name}' AS threshold, quantile_cont({column}::DOUBLE, {probability}) AS measured_value,
               ({default_value})::DOUBLE AS standing_value, count(*) FILTER ({flag}) AS flagged_products FROM flagged"""
    for name, column, probability, default_value, flag in (
        (
            "quantity_decrease",
            "quantity_change",
            0.01,
            -1174,
            "large_quantity_decrease",
        ),
        ("quantity_increase", "quantity_change", 0.99, 1876, "large_quantity_increase"),
        ("value_decrease", "value_change", 0.01, -17226.41, "large_value_decrease"),
        ("value_increase", "value_change", 0.99, 29500.03, "large_value_increase"),
        (
            "high_ending_value",
            "ending_value",
            0.99,
            76636.53,
            "high_ending_inventory_value",
        ),
    )
)

INVENTORY_RISK_WATCHLISTS = f"WITH flagged AS ({INVENTORY_RISK_ANALYSIS}) " + union_all(
    f"""SELECT '{flag}' AS flag, * EXCLUDE (direction)
        FROM ({leaderboard_sql(f"FROM flagged WHERE {flag}", measure, descending, 20, PRODUCT_KEYS)})"""
    for flag, measure, descending in (
        ("zero_ending_inventory", "beginning_quantity", True),
        ("large_quantity_decrease", "quantity_change", False),
        ("large_quantity_increase", "quantity_change", True),
        ("high_ending_inventory_value", "ending_value", True),
        ("large_value_decrease", "value_change", False),
        ("large_value_increase", "value_change", True),
        ("multiple_signals", "risk_signal_count", True),
    )
)
