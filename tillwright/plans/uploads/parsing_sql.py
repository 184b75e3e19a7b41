"""DuckDB SQL for validating and parsing uploads."""

from tillwright.plans.ledgers_sql import trim, union_all
from tillwright.plans.loads.facts_sql import REQUIRED_COLUMNS
from tillwright.sources.datasets import EXPORTS, SALES

_CELL_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_REQUIRED_HEADERS = f"CASE dataset {' '.join(f'WHEN {dataset.export!r} THEN {dataset.headers}' for dataset in EXPORTS)} END"

_VALIDATED_FILES = rf"""(
WITH split AS (
    SELECT *, {_REQUIRED_HEADERS} AS required,
           list_filter(regexp_split_to_array(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n'),
                       lambda l: l <> '') AS lines
    FROM uploads),
parsed AS (
    SELECT *, list_transform(lines, lambda l: list_transform(
               regexp_extract_all(l || ',', '{_CELL_PATTERN},', 1),
               lambda c: nullif(if(c LIKE '"%', replace(c[2:-2], '""', '"'), c), ''))) AS records
    FROM split),
compared AS (SELECT *, list_filter(required, lambda h: NOT list_contains(records[1], h)) AS missing FROM parsed)
SELECT *, CASE WHEN coalesce(dataset, '') = '' THEN 'no_dataset'
               WHEN required IS NULL THEN 'bad_dataset'
               WHEN coalesce(file_name, '') = '' THEN 'no_file'
               WHEN lower(file_name) NOT LIKE '%.csv' THEN 'not_csv'
               WHEN coalesce(len(lines), 0) = 0
                 OR len(list_filter(lines, lambda l: NOT regexp_full_match(l, '{_CELL_PATTERN}(,{_CELL_PATTERN})*'))) > 0
                 OR len(list_filter(records, lambda r: len(r) > len(records[1]))) > 0 THEN 'unreadable'
               WHEN len(missing) > 0 THEN 'missing_columns'
               WHEN len(lines) = 1 THEN 'no_rows'
               ELSE 'valid' END AS status
FROM compared)"""

_DATA_LINES = f"""(
SELECT upload_id, dataset, records[1] AS header, unnest(records[2:]) AS cells, unnest(range(1, len(records))) AS row_no
FROM {_VALIDATED_FILES} WHERE status = 'valid')"""


def _cell_by_header(header: str) -> str:
    return f"cells[list_position(header, '{header}')]"


def _cast_cell(cell: str, dtype: str) -> str:
    if dtype == "string":
        return trim(cell)
    date_pattern = r"\d{4}-\d\d-\d\d"
    patterns = {
        "bigint": r"[+-]?(\d+\.?0*|\.0+)",
        "date": date_pattern,
        "timestamp_ntz": rf"{date_pattern}( ([01]\d|2[0-3]):\d\d:\d\d)?",
    }
    pattern = patterns.get(dtype, r"[+-]?(\d+\.?\d*|\.\d+)")
    cast_expr = f"TRY_CAST({trim(cell)} AS {dtype.removesuffix('_ntz')})"
    return f"CASE WHEN regexp_full_match({trim(cell)}, '{pattern}') AND {trim(cell)} NOT LIKE '0000-%' THEN {cast_expr} END"


UPLOAD_VALIDATE_FILES = f"""
SELECT upload_id, status,
       CASE WHEN status = 'missing_columns' THEN array_to_string(missing, ',') END AS missing_columns,
       CASE WHEN status = 'valid' THEN len(lines) - 1 END AS data_rows
FROM {_VALIDATED_FILES}"""

UPLOAD_PREPARE_SALES = f"""
SELECT *, {" AND ".join(f"{column} IS NOT NULL" for column in REQUIRED_COLUMNS["raw_sales"].split())} AS row_valid
FROM (SELECT upload_id, row_no, 1 AS business_id, {_cell_by_header("InventoryId")} AS inventory_id,
             {", ".join(f"{_cast_cell(_cell_by_header(field.header), field.kind)} AS {field.name}" for field in SALES.fields[1:])}
      FROM {_DATA_LINES} WHERE dataset = 'sales')"""

UPLOAD_COERCION_REPORT = f"WITH data_lines AS MATERIALIZED {_DATA_LINES} " + union_all(
    f"""SELECT dataset, '{field.header}' AS column_name, count(*) AS cells, count(*) - count(cell) AS missing_cells,
               count(cell) - count({_cast_cell("cell", field.kind)}) AS unparsable_cells
        FROM (SELECT dataset, {_cell_by_header(field.header)} AS cell FROM data_lines WHERE dataset = '{dataset.export}')
        GROUP BY dataset"""
    for dataset in EXPORTS
    for field in dataset.csv_fields
)
