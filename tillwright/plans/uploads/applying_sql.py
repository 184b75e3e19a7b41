"""DuckDB SQL that fully recomputes the result of applying all uploads."""

from tillwright.plans.ledgers_sql import SALES_AGGREGATES, money
from tillwright.plans.loads.facts_sql import VALIDATED_SALES
from tillwright.plans.uploads.parsing_sql import (
    UPLOAD_PREPARE_SALES,
    UPLOAD_VALIDATE_FILES,
)

_VALID_SALES = f"(FROM ({VALIDATED_SALES}) WHERE reject_reason IS NULL)"

ACCEPTED_ROWS = f"""
SELECT * EXCLUDE (row_valid) FROM ({UPLOAD_PREPARE_SALES}) QUALIFY bool_and(row_valid) OVER (PARTITION BY upload_id)"""

INGEST_UPLOADED_SALES = f"""
WITH counted AS (
    SELECT upload_id, uploaded_at, count(row_no) AS uploaded_rows, count(*) FILTER (NOT row_valid) AS invalid_rows
    FROM uploads LEFT JOIN ({UPLOAD_PREPARE_SALES}) USING (upload_id) WHERE dataset = 'sales' GROUP BY ALL)
SELECT upload_id,
       CASE WHEN uploaded_rows = 0 THEN 'bad_file' WHEN invalid_rows > 0 THEN 'bad_rows' ELSE 'appended' END AS outcome,
       uploaded_rows, invalid_rows, if(invalid_rows = 0, uploaded_rows, 0) AS inserted_rows,
       ((SELECT count(*) FROM {_VALID_SALES})
        + sum(inserted_rows) OVER (ORDER BY uploaded_at, upload_id))::BIGINT AS total_rows_after
FROM counted"""

UPLOAD_DASHBOARD_REFRESH = f"""
SELECT strftime(sales_date, '%Y-%m') AS month, {SALES_AGGREGATES}, count(*) FILTER (added) AS added_rows,
       {money("if(added, sales_dollars, 0)")} AS added_revenue
FROM (SELECT sales_date, sales_quantity, sales_dollars, false AS added FROM {_VALID_SALES}
      UNION ALL SELECT sales_date, sales_quantity, sales_dollars, true FROM ({ACCEPTED_ROWS}))
GROUP BY 1"""

UPLOAD_ARCHIVE_UPSERT = f"""
SELECT string_split(file_name, '/')[-1] AS stored_name, upload_id, uploaded_at, dataset, data_rows,
       count(*) OVER (PARTITION BY stored_name) AS versions
FROM uploads JOIN ({UPLOAD_VALIDATE_FILES}) USING (upload_id) WHERE status = 'valid'
QUALIFY row_number() OVER (PARTITION BY stored_name ORDER BY uploaded_at DESC, upload_id DESC) = 1"""
