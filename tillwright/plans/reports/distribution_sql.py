"""DuckDB SQL for the exact distribution statistics and outliers of sales lines."""

from tillwright.plans.ledgers_sql import SALES, union_all

SALES_DISTRIBUTION = union_all(
    f"""SELECT '{measure}' AS measure, count(x) AS value_count, avg({measure}) AS mean_value,
               stddev_samp(x) AS std_value, min(x) AS min_value,
               {", ".join(f"quantile_cont(x, 0.{percentile}) AS p{percentile}" for percentile in (25, 50, 75, 90, 95, 99))},
               max(x) AS max_value
        FROM (SELECT {measure}, {measure}::DOUBLE AS x FROM raw_sales)"""
    for measure in ("sales_quantity", "sales_dollars", "sales_price")
)

SALES_OUTLIERS = union_all(
    f"""SELECT '{measure}' AS measure,
               (row_number() OVER (
                   ORDER BY {measure} DESC, sales_date, store_number, brand, inventory_id, description, size,
                            sales_quantity, sales_dollars, sales_price, vendor_number, vendor_name
           ))::INT AS list_position,
               count(*) OVER () AS outlier_count, * EXCLUDE (volume, classification, excise_tax)
        FROM {SALES} WHERE {measure} > {threshold} QUALIFY list_position <= 20"""
    for measure, threshold in (("sales_quantity", "18"), ("sales_dollars", "275.88"))
)

EXACT_ASSORTMENT_COUNTS = f"""
SELECT vendor_number, count(*) AS sales_rows, count(DISTINCT description) AS product_estimate,
       count(DISTINCT store_number) AS store_estimate, count(DISTINCT inventory_id) AS inventory_id_estimate
FROM {SALES} WHERE vendor_number IS NOT NULL GROUP BY vendor_number"""
