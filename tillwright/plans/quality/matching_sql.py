"""DuckDB SQL for matching products against the product master using set operations."""

from tillwright.plans.intelligence.products_sql import LOOSE_DESCRIPTION, LOOSE_SIZE
from tillwright.plans.ledgers_sql import (
    PRODUCT_KEYS,
    PURCHASES,
    TRIMMED_TABLES,
    union_all,
)
from tillwright.plans.loads.master_tables_sql import LOAD_PRODUCT_MASTER

_MATCH_KEY = f"brand::VARCHAR || '|' || {LOOSE_DESCRIPTION} || '|' || {LOOSE_SIZE}"
_TRADE_TABLES = ("raw_sales", "raw_purchases")
_ACTIVITY_TABLES = (*_TRADE_TABLES, "begin_inventory", "end_inventory")


def _distinct_variants_sql(table: str) -> str:
    return f"""SELECT DISTINCT brand, if(brand IS NULL, NULL, description) AS description,
        if(brand IS NULL, NULL, size) AS size FROM {TRIMMED_TABLES[table]}"""


def _distinct_match_keys_sql(*tables: str) -> str:
    products_sql = " UNION ".join(
        f"SELECT DISTINCT {PRODUCT_KEYS} FROM {TRIMMED_TABLES[table]}"
        for table in tables
    )
    return f"SELECT DISTINCT {_MATCH_KEY} AS match_key FROM ({products_sql}) WHERE match_key IS NOT NULL"


def _match_counts_sql(table: str, source_sql: str, master_sql: str) -> str:
    return f"""WITH s AS ({source_sql}), m AS ({master_sql})
        SELECT '{table}' AS source, (SELECT count(*) FROM s) AS source_products,
               (SELECT count(*) FROM m) AS master_products, (SELECT count(*) FROM (FROM s INTERSECT FROM m)) AS matched,
               (SELECT count(*) FROM (FROM s EXCEPT FROM m)) AS source_only,
               (SELECT count(*) FROM (FROM m EXCEPT FROM s)) AS master_only"""


DQ_MASTER_MISSING_KEYS = f"""
SELECT {PRODUCT_KEYS}, volume, classification, brand IS NULL AS missing_brand, description IS NULL AS missing_description,
       coalesce(size, '') = '' AS missing_size
FROM ({LOAD_PRODUCT_MASTER}) WHERE missing_brand OR missing_description OR missing_size"""

DQ_MASTER_KEY_COLLISIONS = f"""
SELECT {PRODUCT_KEYS}, {_MATCH_KEY} AS match_key, count(*) OVER (PARTITION BY match_key) AS products_with_key
FROM ({LOAD_PRODUCT_MASTER}) QUALIFY products_with_key > 1"""

DQ_PRODUCT_MATCH_RAW = union_all(
    _match_counts_sql(
        table, _distinct_variants_sql(table), _distinct_variants_sql("purchase_prices")
    )
    for table in _TRADE_TABLES
)

DQ_UNMATCHED_SPELLINGS = union_all(
    f"SELECT '{table}' AS source, '{side}' AS side, * FROM ({_distinct_variants_sql(left)} EXCEPT {_distinct_variants_sql(right)})"
    for table in _TRADE_TABLES
    for side, left, right in (
        ("source_only", table, "purchase_prices"),
        ("master_only", "purchase_prices", table),
    )
)

DQ_PRODUCT_MATCH_NORMALIZED = union_all(
    _match_counts_sql(
        table,
        _distinct_match_keys_sql(table),
        _distinct_match_keys_sql("purchase_prices"),
    )
    for table in _ACTIVITY_TABLES
)

DQ_UNMATCHED_PRODUCTS = union_all(
    f"""SELECT '{table}' AS source, {PRODUCT_KEYS}, {_MATCH_KEY} AS match_key, row_count
        FROM (SELECT {PRODUCT_KEYS}, count(*) AS row_count FROM {TRIMMED_TABLES[table]} GROUP BY {PRODUCT_KEYS})
        WHERE {_MATCH_KEY} IS NOT NULL AND {_MATCH_KEY} NOT IN ({_distinct_match_keys_sql("purchase_prices")})"""
    for table in _ACTIVITY_TABLES
)

DQ_MATCH_CANDIDATES = f"""
SELECT source, brand, s.description AS source_description, s.size AS source_size,
       (row_number() OVER (PARTITION BY source, brand, s.description, s.size ORDER BY line_no))::INT AS candidate_no,
       m.description AS master_description, m.size AS master_size
FROM (SELECT *, {LOOSE_SIZE} AS size_key FROM ({DQ_UNMATCHED_PRODUCTS})) s
JOIN (SELECT *, {LOOSE_SIZE} AS size_key FROM ({LOAD_PRODUCT_MASTER})) m USING (brand, size_key)
QUALIFY candidate_no <= 5"""

DQ_PRODUCT_UNION = union_all(
    f"""WITH population_keys AS ({_distinct_match_keys_sql(*tables)})
        SELECT '{population}' AS population, (SELECT count(*) FROM population_keys) AS key_count,
               (SELECT count(*) FROM (FROM population_keys EXCEPT {_distinct_match_keys_sql("purchase_prices")})) AS not_in_master"""
    for population, tables in (
        *[(table, [table]) for table in (*_ACTIVITY_TABLES, "purchase_prices")],
        ("activity", _ACTIVITY_TABLES),
        ("all", (*_ACTIVITY_TABLES, "purchase_prices")),
    )
)

DQ_PRICE_MATCH = f"""
SELECT *, 100 * avg(in_price_list::INT) OVER () AS match_percent
FROM (SELECT *, EXISTS (FROM purchase_prices l WHERE l.brand = p.brand AND l.vendor_number = p.vendor_number)
                AS in_price_list
      FROM (SELECT brand, vendor_number, min(vendor_name) AS vendor_name FROM {PURCHASES}
            WHERE brand IS NOT NULL AND vendor_number IS NOT NULL GROUP BY brand, vendor_number) p)"""
