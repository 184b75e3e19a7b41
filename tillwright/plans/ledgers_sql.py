"""Shared DuckDB SQL fragments for the job queries: trimmed tables, aggregates, ratios and full outer joins."""


def trim(column: str) -> str:
    return rf"regexp_replace({column}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def units(expression: str) -> str:
    return f"coalesce(sum({expression}), 0)::BIGINT"


def money(expression: str) -> str:
    return f"coalesce(sum({expression}), 0)::DECIMAL(38, 2)"


def ratio(dividend: str, divisor: str) -> str:
    return f"(({dividend})::DOUBLE / nullif({divisor}, 0)::DOUBLE)"


def positive_ratio(dividend: str, divisor: str, otherwise: str = "NULL") -> str:
    return (
        f"CASE WHEN {divisor} > 0 THEN {ratio(dividend, divisor)} ELSE {otherwise} END"
    )


def share(column: str, window_spec: str = "") -> str:
    return f"100 * {ratio(column, f'sum({column}) OVER ({window_spec})')}"


def quantile(column: str, relation: str, probability: str) -> str:
    """Return a scalar subquery that computes the interpolated quantile with exact decimal arithmetic."""
    return f"""(
        SELECT v[floor(p)::BIGINT + 1] + (p - floor(p)) * (v[ceil(p)::BIGINT + 1] - v[floor(p)::BIGINT + 1])
        FROM (SELECT list(x ORDER BY x) AS v, {probability} * (count(*) - 1) AS p
              FROM (SELECT {column}::DECIMAL(34, 2) AS x FROM {relation}) WHERE x IS NOT NULL))"""


def median_split_label(column: str, relation: str, label: str) -> str:
    return f"CASE WHEN {column} >= {quantile(column, relation, '0.5')} THEN 'High {label}' ELSE 'Lower {label}' END"


def segment(relation: str) -> str:
    return f"{median_split_label('sales_revenue', relation, 'Sales')} || ' / ' || {median_split_label('purchase_spending', relation, 'Purchase')}"


def union_all(queries) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def leaderboard_sql(
    query: str,
    measure: str,
    descending: bool,
    limit: int,
    keys: str,
    amount_type: str = "DECIMAL(38, 2)",
) -> str:
    return f"""
        SELECT '{measure}' AS measure, '{"top" if descending else "bottom"}' AS direction,
               (row_number() OVER (ORDER BY {measure} {"DESC" if descending else "ASC"}, {keys}))::INT AS list_position,
               {keys}, {measure}::{amount_type} AS amount
        FROM ({query}) WHERE {measure} IS NOT NULL QUALIFY list_position <= {limit}"""


def _select_trimmed(table: str, *columns: str) -> str:
    return f"(SELECT * REPLACE ({', '.join(f'{trim(column)} AS {column}' for column in columns)}) FROM {table})"


SALES = _select_trimmed(
    "raw_sales",
    "inventory_id",
    "description",
    "size",
    "volume",
    "classification",
    "vendor_name",
)
PURCHASES = _select_trimmed(
    "raw_purchases",
    "inventory_id",
    "description",
    "size",
    "vendor_name",
    "classification",
)
INVOICES = _select_trimmed("vendor_invoices", "vendor_name", "approval")
BEGIN_INVENTORY = _select_trimmed(
    "begin_inventory", "inventory_id", "city", "description", "size"
)
END_INVENTORY = _select_trimmed(
    "end_inventory", "inventory_id", "city", "description", "size"
)
PRICES = _select_trimmed(
    "purchase_prices", "description", "size", "volume", "classification", "vendor_name"
)
TRIMMED_TABLES = {
    "raw_sales": SALES,
    "raw_purchases": PURCHASES,
    "vendor_invoices": INVOICES,
    "begin_inventory": BEGIN_INVENTORY,
    "end_inventory": END_INVENTORY,
    "purchase_prices": PRICES,
}

VENDOR_KEYS = "vendor_number, vendor_name"
PRODUCT_KEYS = "brand, description, size"
INVENTORY_VALUE = "on_hand::DECIMAL(20, 0) * price"
SALES_AGGREGATES = f"{units('sales_quantity')} AS sales_quantity, {money('sales_dollars')} AS sales_revenue"
PURCHASE_AGGREGATES = (
    f"{units('quantity')} AS purchase_quantity, {money('dollars')} AS purchase_spending"
)
TRADE_MEASURES = "sales_quantity, sales_revenue, purchase_quantity, purchase_spending"
TRADE_SHARES = f"""{share("sales_revenue")} AS sales_contribution_percent,
    {share("purchase_spending")} AS purchase_contribution_percent"""
ENTITY_COLUMNS = "entity_number, entity_name, size"
ENTITY_PROJECTIONS = {
    "store": "store_number AS entity_number, NULL::VARCHAR AS entity_name, NULL::VARCHAR AS size",
    "vendor": "vendor_number AS entity_number, vendor_name AS entity_name, NULL::VARCHAR AS size",
    "product": "brand AS entity_number, description AS entity_name, size",
    "classification": "NULL::BIGINT AS entity_number, classification AS entity_name, NULL::VARCHAR AS size",
}


def where_not_null(table: str, column: str) -> str:
    return f"(SELECT * FROM {table} WHERE {column} IS NOT NULL)"


def where_vendor_known(table: str) -> str:
    return f"(SELECT * REPLACE (coalesce(vendor_name, 'UNKNOWN') AS vendor_name) FROM {where_not_null(table, 'vendor_number')})"


def null_safe_join_condition(keys: str, left: str, right: str) -> str:
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in keys.split(", ")
    )


def outer_join(left: str, right: str, keys: str, measures: str) -> str:
    """Return a null-safe full outer join of two aggregate queries on ``keys``, with missing measures set to 0."""
    columns = [f"coalesce(l.{key}, r.{key}) AS {key}" for key in keys.split(", ")]
    columns += [
        f"coalesce({measure}, 0) AS {measure}" for measure in measures.split(", ")
    ]
    return f"(SELECT {', '.join(columns)} FROM ({left}) l FULL JOIN ({right}) r ON {null_safe_join_condition(keys, 'l', 'r')})"


def trade_totals_by(keys: str, sales: str = SALES, purchases: str = PURCHASES) -> str:
    sales_totals = f"SELECT {keys}, {SALES_AGGREGATES} FROM {sales} GROUP BY {keys}"
    return outer_join(
        sales_totals,
        f"SELECT {keys}, {PURCHASE_AGGREGATES} FROM {purchases} GROUP BY {keys}",
        keys,
        TRADE_MEASURES,
    )


KNOWN_STORE_TRADE = trade_totals_by(
    "store_number",
    where_not_null(SALES, "store_number"),
    where_not_null(PURCHASES, "store_number"),
)
KNOWN_VENDOR_TRADE = trade_totals_by(
    VENDOR_KEYS, where_vendor_known(SALES), where_vendor_known(PURCHASES)
)
CLASSIFICATION_TRADE = trade_totals_by(
    "classification",
    where_not_null(SALES, "classification"),
    where_not_null(PURCHASES, "classification"),
)
