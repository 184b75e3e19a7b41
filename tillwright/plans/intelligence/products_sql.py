"""DuckDB SQL reference queries for the product keys and product tables."""

from tillwright.plans.ledgers_sql import (
    PURCHASE_AGGREGATES,
    END_INVENTORY,
    BEGIN_INVENTORY,
    PRICES,
    PRODUCT_KEYS,
    PURCHASES,
    SALES,
    SALES_AGGREGATES,
    INVENTORY_VALUE,
    TRADE_MEASURES,
    money,
    positive_ratio,
    segment,
    share,
    units,
)

_SIZE_NUMBER = (
    "TRY_CAST(regexp_extract(replace(size, ' ', ''), '^[0-9.]+') AS DECIMAL(30, 12))"
)
_BRAND_KEY = "coalesce(brand::VARCHAR, '__MISSING_BRAND__')"
_INVENTORY_COLUMNS = "begin_inventory_quantity, begin_inventory_value, end_inventory_quantity, end_inventory_value"
_ATTRIBUTES = ("brand", "description", "size", "volume", "classification")


def _format_rounded_ml(ml_expr: str) -> str:
    return (
        f"(round({ml_expr}) - (({ml_expr}) % 2 = 0.5)::INT)::HUGEINT::VARCHAR || 'ml'"
    )


LOOSE_DESCRIPTION = "trim(regexp_replace(lower(description), '[^a-z0-9]+', ' ', 'g'))"
LOOSE_SIZE = rf"""CASE WHEN regexp_full_match(lower(size), 'lit(er|re)s?') THEN '1000ml'
    WHEN regexp_full_match(lower(size), '(\d+\.?\d*|\.\d+)[\t-\r\x85\pZ]*ml') THEN {_format_rounded_ml(_SIZE_NUMBER)}
    WHEN regexp_full_match(lower(size), '(\d+\.?\d*|\.\d+)[\t-\r\x85\pZ]*l') THEN {_format_rounded_ml(f"{_SIZE_NUMBER} * 1000")}
    ELSE nullif(lower(size), '') END"""

# DuckDB converts case one character at a time, so replace the sharp s (code point 223) with "ss" first.
_STRICT_DESCRIPTION = r"regexp_replace(upper(replace(description, chr(223), 'ss')), '[\t-\r\x85\pZ]+', ' ', 'g')"
_COMPACT_SIZE = "replace(lower(size), ' ', '')"
_STRICT_SIZE = rf"""CASE WHEN regexp_full_match({_COMPACT_SIZE}, '\d+(\.\d+)?l') THEN {_format_rounded_ml(f"{_SIZE_NUMBER} * 1000")}
    WHEN regexp_full_match({_COMPACT_SIZE}, '\d+(\.0+)?ml') THEN {_format_rounded_ml(_SIZE_NUMBER)}
    WHEN regexp_full_match({_COMPACT_SIZE}, '\d+\.\d+ml') THEN printf('%gml', {_SIZE_NUMBER}::DOUBLE)
    ELSE nullif({_COMPACT_SIZE}, '') END"""


def _product_key_sql(description_expr: str, size_expr: str) -> str:
    return f"""{_BRAND_KEY} || '|' || coalesce(nullif({description_expr}, ''), '__MISSING_DESCRIPTION__')
        || '|' || coalesce({size_expr}, '__MISSING_SIZE__')"""


_LOOSE_KEY = _product_key_sql(LOOSE_DESCRIPTION, LOOSE_SIZE)
_STRICT_KEY = _product_key_sql(_STRICT_DESCRIPTION, _STRICT_SIZE)
_PRODUCT_VARIANTS = " UNION ".join(
    f"SELECT {PRODUCT_KEYS} FROM {table}"
    for table in (SALES, PURCHASES, BEGIN_INVENTORY, END_INVENTORY, PRICES)
)


def _product_universe_sql(
    key_expr: str, attribute_columns: str, extra_columns: str = ""
) -> str:
    inventory_template = f"{units('on_hand')} AS {{0}}_inventory_quantity, {money(INVENTORY_VALUE)} AS {{0}}_inventory_value"
    min_attributes = ", ".join(f"min({name}) AS {name}" for name in _ATTRIBUTES)
    return f"""
    SELECT product_key, {attribute_columns},
           {", ".join(f"coalesce({name}, 0) AS {name}" for name in f"{TRADE_MEASURES}, {_INVENTORY_COLUMNS}".split(", "))} {extra_columns}
    FROM (SELECT DISTINCT {key_expr} AS product_key FROM ({_PRODUCT_VARIANTS}))
    LEFT JOIN (FROM (SELECT {key_expr} AS product_key, * FROM {PRICES})
               QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY line_no) = 1) listed USING (product_key)
    LEFT JOIN (SELECT {key_expr} AS product_key, {min_attributes} FROM {SALES} WHERE brand IS NOT NULL GROUP BY 1) seen
        USING (product_key)
    LEFT JOIN (SELECT {key_expr} AS product_key, {SALES_AGGREGATES} FROM {SALES} GROUP BY 1) USING (product_key)
    LEFT JOIN (SELECT {key_expr} AS product_key, {PURCHASE_AGGREGATES} FROM {PURCHASES} GROUP BY 1) USING (product_key)
    LEFT JOIN (SELECT {key_expr} AS product_key, {inventory_template.format("begin")} FROM {BEGIN_INVENTORY} GROUP BY 1) b USING (product_key)
    LEFT JOIN (SELECT {key_expr} AS product_key, {inventory_template.format("end")} FROM {END_INVENTORY} GROUP BY 1) e USING (product_key)"""


_UNIT_RATIOS = f"""{positive_ratio("sales_revenue", "purchase_spending")} AS sales_purchase_value_ratio,
    {positive_ratio("sales_revenue", "sales_quantity")} AS average_sales_value,
    {positive_ratio("purchase_spending", "purchase_quantity")} AS average_purchase_cost"""
_INVENTORY_GROWTH_PERCENT = f"100 * {positive_ratio('inventory_value_change', 'begin_inventory_value')} AS inventory_value_growth_percent"
_INVENTORY_TO_SALES_PERCENT = (
    f"100 * {positive_ratio('end_inventory_value', 'sales_revenue')}"
)

PRODUCT_MATCH_KEYS = f"SELECT *, {_LOOSE_KEY} AS product_key FROM ({_PRODUCT_VARIANTS})"
INVENTORY_MATCH_KEYS = (
    f"SELECT *, {_STRICT_KEY} AS product_key FROM ({_PRODUCT_VARIANTS})"
)

PRODUCT_UNIVERSE = _product_universe_sql(
    _LOOSE_KEY,
    ", ".join(
        f"coalesce(listed.{name}, seen.{name}) AS {name}" for name in _ATTRIBUTES
    ),
)

PRODUCT_INTELLIGENCE = f"""
WITH products AS ({PRODUCT_UNIVERSE})
SELECT *, coalesce({share("sales_revenue")}, 0) AS sales_contribution_percent,
       coalesce({share("purchase_spending")}, 0) AS purchase_contribution_percent,
       coalesce({share("end_inventory_value")}, 0) AS inventory_value_contribution_percent,
       purchase_quantity - sales_quantity AS quantity_balance, {_UNIT_RATIOS},
       100 * {positive_ratio("quantity_balance", "sales_quantity")} AS quantity_balance_percent,
       end_inventory_quantity - begin_inventory_quantity AS inventory_quantity_change,
       end_inventory_value - begin_inventory_value AS inventory_value_change, {_INVENTORY_GROWTH_PERCENT},
       {_INVENTORY_TO_SALES_PERCENT} AS inventory_to_sales_percent, {segment("products")} AS product_segment
FROM products"""

_PRESENCE_FLAGS = """, b.product_key IS NOT NULL AS begin_inventory_present,
    e.product_key IS NOT NULL AS end_inventory_present"""
_IN_BOTH_SNAPSHOTS = "begin_inventory_present AND end_inventory_present"

INVENTORY_UNIVERSE = f"""
SELECT *, begin_inventory_present OR end_inventory_present AS inventory_present,
       if({_IN_BOTH_SNAPSHOTS}, end_inventory_quantity - begin_inventory_quantity, NULL) AS inventory_quantity_change,
       if({_IN_BOTH_SNAPSHOTS}, end_inventory_value - begin_inventory_value, NULL) AS inventory_value_change, {_INVENTORY_GROWTH_PERCENT},
       purchase_quantity - sales_quantity AS quantity_balance,
       100 * {positive_ratio("quantity_balance", "purchase_quantity")} AS quantity_balance_percent, {_UNIT_RATIOS},
       if(end_inventory_present, {_INVENTORY_TO_SALES_PERCENT}, NULL) AS ending_inventory_to_sales_percent
FROM ({_product_universe_sql(_STRICT_KEY, ", ".join(f"listed.{name}" for name in _ATTRIBUTES), _PRESENCE_FLAGS)})"""

INVENTORY_INTELLIGENCE = f"""
SELECT *, end_inventory_present AND end_inventory_quantity = 0 AS zero_ending_inventory,
       {_IN_BOTH_SNAPSHOTS} AND inventory_quantity_change <= -1174 AS large_quantity_decrease,
       {_IN_BOTH_SNAPSHOTS} AND inventory_quantity_change >= 1876 AS large_quantity_increase,
       end_inventory_present AND end_inventory_value >= 76636.53 AS high_ending_inventory_value,
       {_IN_BOTH_SNAPSHOTS} AND inventory_value_change <= -17226.41 AS large_value_decrease,
       {_IN_BOTH_SNAPSHOTS} AND inventory_value_change >= 29500.03 AS large_value_increase,
       zero_ending_inventory::INT + large_quantity_decrease::INT + large_quantity_increase::INT
       + high_ending_inventory_value::INT + large_value_decrease::INT + large_value_increase::INT AS risk_signal_count,
       CASE WHEN risk_signal_count >= 3 THEN 'Multiple Risk Signals'
            WHEN zero_ending_inventory THEN 'Zero Ending Inventory'
            WHEN large_quantity_decrease THEN 'Large Quantity Decrease'
            WHEN large_quantity_increase THEN 'Large Quantity Increase'
            WHEN large_value_decrease THEN 'Large Value Decrease'
            WHEN large_value_increase THEN 'Large Value Increase'
            WHEN high_ending_inventory_value THEN 'High Inventory Value'
            ELSE 'No Major Risk Signal' END AS risk_category
FROM ({INVENTORY_UNIVERSE})"""
