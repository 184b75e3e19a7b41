"""Text cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.columns import ColumnOrName

# Matches any Unicode whitespace. Spark's built-in trim removes only ASCII spaces.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
# The lookbehind ensures that each run of whitespace is tried only once.
_PADDING_PATTERN = (
    rf"^{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z"
)


def trim_whitespace(column: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Blank strings become empty and nulls stay null.

    The regex is slow, so it is skipped when the built-in trim leaves visible ASCII characters at both ends.
    """
    space_trimmed = F.trim(column)
    last_byte = F.substring(space_trimmed.cast("binary"), -1, 1)
    is_fully_trimmed = space_trimmed.between("!", "~") & last_byte.between(b"!", b"~")
    return F.when(is_fully_trimmed, space_trimmed).otherwise(
        F.regexp_replace(space_trimmed, _PADDING_PATTERN, "")
    )


def trim_string_columns(df: DataFrame) -> DataFrame:
    """Trim whitespace from every string column."""
    return df.withColumns(
        {
            name: trim_whitespace(name)
            for name, data_type in df.dtypes
            if data_type == "string"
        }
    )


def empty_as_null(column: ColumnOrName) -> Column:
    return F.nullif(column, F.lit(""))
