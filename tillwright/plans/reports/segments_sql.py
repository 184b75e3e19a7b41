"""DuckDB SQL for the median-split segmentation reports."""

from tillwright.plans.ledgers_sql import (
    ENTITY_PROJECTIONS,
    ENTITY_COLUMNS,
    KNOWN_STORE_TRADE,
    KNOWN_VENDOR_TRADE,
    PRODUCT_KEYS,
    TRADE_MEASURES,
    TRADE_SHARES,
    money,
    ratio,
    median_split_label,
    segment,
    share,
    trade_totals_by,
    union_all,
    units,
)

VENDOR_PERFORMANCE_SEGMENTATION = f"""
WITH members AS {KNOWN_VENDOR_TRADE}
SELECT *, {median_split_label("sales_revenue", "members", "Sales")} AS sales_scale,
       {median_split_label("purchase_spending", "members", "Purchase")} AS purchase_scale, {segment("members")} AS segment,
       CASE sign({ratio("sales_quantity", "purchase_quantity")} - 1)
            WHEN 1 THEN 'Sales > Purchases' WHEN -1 THEN 'Sales < Purchases' WHEN 0 THEN 'Sales = Purchases'
            ELSE 'No Purchase Data' END AS balance_label
FROM members"""

STORE_PERFORMANCE_SEGMENTATION = f"""
WITH members AS {KNOWN_STORE_TRADE}
SELECT *, sales_quantity - purchase_quantity AS quantity_difference, {TRADE_SHARES}, {segment("members")} AS segment
FROM members"""

PRODUCT_PERFORMANCE_SEGMENTATION = f"""
WITH members AS {trade_totals_by(PRODUCT_KEYS)}
SELECT *, median(sales_revenue::DOUBLE) OVER () AS sales_median,
       median(purchase_spending::DOUBLE) OVER () AS purchase_median, {segment("members")} AS segment
FROM members"""

_SEGMENTED_ENTITIES = union_all(
    f"SELECT '{dimension}' AS dimension, segment, {ENTITY_PROJECTIONS[dimension]}, {TRADE_MEASURES} FROM ({subquery})"
    for dimension, subquery in (
        ("vendor", VENDOR_PERFORMANCE_SEGMENTATION),
        ("store", STORE_PERFORMANCE_SEGMENTATION),
        ("product", PRODUCT_PERFORMANCE_SEGMENTATION),
    )
)

SEGMENT_SUMMARY = f"""
SELECT *, sales_quantity - purchase_quantity AS quantity_difference,
       {share("sales_revenue", "PARTITION BY dimension")} AS sales_contribution_percent,
       {share("purchase_spending", "PARTITION BY dimension")} AS purchase_contribution_percent
FROM (SELECT dimension, segment,
             1 + 2 * (segment LIKE 'Lower Sales%')::INT + (segment LIKE '%Lower Purchase')::INT AS segment_order,
             count(entity_number) AS member_count,
             {units("sales_quantity")} AS sales_quantity, {money("sales_revenue")} AS sales_revenue,
             {units("purchase_quantity")} AS purchase_quantity, {money("purchase_spending")} AS purchase_spending
      FROM ({_SEGMENTED_ENTITIES}) GROUP BY dimension, segment)"""

SEGMENT_LEADERS = f"""
SELECT dimension, segment,
       (row_number() OVER (PARTITION BY dimension, segment
                           ORDER BY sales_revenue DESC, {ENTITY_COLUMNS}))::INT AS list_position,
       {ENTITY_COLUMNS}, sales_revenue, purchase_spending
FROM ({_SEGMENTED_ENTITIES}) QUALIFY list_position <= 5"""
