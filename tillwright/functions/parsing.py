"""Parse string cells into typed values. Unparseable cells become null instead of failing the job."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.functions.columns import evaluate_once
from tillwright.functions.text import trim_whitespace

_INTEGER_PATTERN = r"^[+-]?(?:[0-9]++(?:\.0*+)?|\.0++)\z"
_NUMBER_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
_ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATETIME_PATTERNS = {
    "date": rf"^{_ISO_DATE_PATTERN}\z",
    "timestamp_ntz": rf"^{_ISO_DATE_PATTERN}(?: [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?\z",
}
_US_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def parse_strictly(cell: Column, data_type: str) -> Column:
    """Parse a manually entered cell as the Spark type ``data_type``, accepting only unambiguous formats.

    After trimming, numbers must be ASCII digits with an optional sign and decimal point, and dates must be
    yyyy-MM-dd, with an optional HH:mm:ss for timestamps. Integers must be whole numbers ('12.0' is accepted).
    Money is rounded to cents, with ties rounded away from zero.
    """

    def convert(text: Column) -> Column:
        if data_type == "bigint":
            return F.when(
                text.rlike(_INTEGER_PATTERN),
                text.try_cast("decimal(19,0)").try_cast(data_type),
            )
        return F.when(
            text.rlike(_DATETIME_PATTERNS.get(data_type, _NUMBER_PATTERN)),
            text.try_cast(data_type),
        )

    return (
        trim_whitespace(cell)
        if data_type == "string"
        else _trim_and_convert(cell, convert)
    )


def parse_exported(cell: Column, data_type: str) -> Column:
    """Parse a machine-generated cell as the Spark type ``data_type``. Strings are returned unchanged.

    A plain cast handles nearly all such cells, so the slower fallback runs only when the cast fails. It
    handles unusual whitespace, whole numbers like '12.0' and month/day/year dates.
    """
    if data_type == "string":
        return cell
    if data_type not in _DATETIME_PATTERNS:
        return F.coalesce(cell.try_cast(data_type), parse_strictly(cell, data_type))

    def parse_us_or_iso_date(text: Column) -> Column:
        return _parse_datetime(
            F.regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2"), data_type
        )

    return F.coalesce(
        _parse_datetime(cell, data_type), _trim_and_convert(cell, parse_us_or_iso_date)
    )


def _trim_and_convert(cell: Column, convert: Callable[[Column], Column]) -> Column:
    """Trim a cell and apply ``convert`` in a Spark lambda.

    The lambda also stops codegen from fusing all of a row's conversions into a method too large to compile.
    """
    return evaluate_once(trim_whitespace(cell), convert)


def _parse_datetime(text: Column, data_type: str) -> Column:
    """Parse a date or timestamp, requiring a month and day followed by at most a time of day.

    A plain cast would read a bare number as a year, and a cast to date would ignore any text after the day.
    """
    return F.when(
        text.like("____-%-%") & (text >= "0001"),
        text.try_cast("timestamp_ntz").cast(data_type),
    )
