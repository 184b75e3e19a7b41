"""Expressions for parsing CSV files stored in a string column, with one record per line.

``from_csv`` requires one schema for all rows and tolerates malformed quoting. It is unsuitable here because
each upload has its own header and must be rejected if it is malformed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches an RFC 4180 cell. Possessive quantifiers prevent backtracking and stack growth on long cells.
_CELL_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def split_csv_lines(text: Column) -> Column:
    """Split file contents into non-empty lines, stripping any byte-order mark."""
    body = F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)
    return F.array_remove(
        F.split(F.replace(body, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def well_quoted(line: Column) -> Column:
    return ~line.contains('"') | line.rlike(
        rf"^{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
    )


def split_csv_cells(line: Column) -> Column:
    """Split a correctly quoted line into raw cells. Use ``cell_value`` to unquote them."""
    quoted_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CELL_PATTERN}),"), 1
    )
    return F.when(line.contains('"'), quoted_cells).otherwise(F.split(line, ","))


def cell_value(cell: Column) -> Column:
    """Return a cell's unquoted text. Empty cells become null, whether quoted or not."""
    unquoted = F.replace(
        F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )
