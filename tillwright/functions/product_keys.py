"""Keys that recognise one product under the many spellings of its brand, description and size.

All keys are built from the trimmed ``brand``, ``description`` and ``size`` columns. They cost several
regular expressions each, so jobs compute them once per distinct spelling, not once per sales line.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.functions.columns import first_match, evaluate_once
from tillwright.functions.text import WHITESPACE_PATTERN, empty_as_null

# What stands in a key for a part that the row lacks.
MISSING_BRAND = "__MISSING_BRAND__"
MISSING_DESCRIPTION = "__MISSING_DESCRIPTION__"
MISSING_SIZE = "__MISSING_SIZE__"

# Sizes that mean one litre.
LITRE_UNITS = ("liter", "liters", "litre", "litres")

# Most sizes are already in the form that keys give them, and need no arithmetic.
_WHOLE_ML_PATTERN = r"^[1-9][0-9]*+ml\z"
_FRACTIONAL_ML_PATTERN = r"^[0-9]++\.0*+[1-9][0-9]*+ml\z"
_ANY_NUMBER_PATTERN = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER_PATTERN = r"[0-9]++(?:\.[0-9]++)?"


def loose_product_key() -> Column:
    """The key that ignores case, punctuation and size units, like ``7|old tom s gin|1750ml``."""
    return _build_key_with_placeholders(
        empty_as_null(normalize_description_loose()), normalize_size_loose()
    )


def strict_product_key() -> Column:
    """The key that ignores case, spacing and size units but keeps punctuation, like ``7|OLD TOM'S GIN|1750ml``."""
    description = F.regexp_replace(
        F.upper(empty_as_null("description")), f"{WHITESPACE_PATTERN}+", " "
    )
    return _build_key_with_placeholders(description, normalize_size_strict())


def complete_product_key() -> Column:
    """The loose key without placeholders: null when the brand, description or size is missing."""
    return F.concat(
        F.col("brand").cast("string"),
        F.lit("|"),
        normalize_description_loose(),
        F.lit("|"),
        normalize_size_loose(),
    )


def normalize_description_loose() -> Column:
    """The description's ASCII words and numbers in lower case, one space apart."""
    return F.trim(F.regexp_replace(F.lower("description"), "[^a-z0-9]+", " "))


def normalize_size_loose() -> Column:
    """Litres and millilitres as whole millilitres; any other size in lower case."""
    size = F.lower(empty_as_null("size"))
    rules = [
        (size.rlike(_WHOLE_ML_PATTERN), size),
        (size.isin(*LITRE_UNITS), "1000ml"),
        (
            size.rlike(rf"^{_ANY_NUMBER_PATTERN}{WHITESPACE_PATTERN}*m?l\z"),
            evaluate_once(size, _to_whole_ml),
        ),
    ]
    return first_match(rules, size)


def normalize_size_strict() -> Column:
    """Litres as whole millilitres, millilitres in their shortest form, any other size without its spaces."""
    size = F.replace(F.lower(empty_as_null("size")), F.lit(" "))
    rules = [
        (size.rlike(_WHOLE_ML_PATTERN), size),
        (size.rlike(_FRACTIONAL_ML_PATTERN), evaluate_once(size, _to_six_digit_ml)),
        (
            size.rlike(rf"^{_PLAIN_NUMBER_PATTERN}m?l\z"),
            evaluate_once(size, _to_whole_ml),
        ),
    ]
    return first_match(rules, size)


def _build_key_with_placeholders(description: Column, size: Column) -> Column:
    return F.concat_ws(
        "|",
        F.coalesce(F.col("brand").cast("string"), F.lit(MISSING_BRAND)),
        F.coalesce(description, F.lit(MISSING_DESCRIPTION)),
        F.coalesce(size, F.lit(MISSING_SIZE)),
    )


def _to_whole_ml(size: Column) -> Column:
    digits, point = _split_digits_and_point(size)
    return _format_ml(
        _round_half_even(digits, point + F.when(size.endswith("ml"), 0).otherwise(3))
    )


def _to_six_digit_ml(size: Column) -> Column:
    """Millilitres to six significant digits."""
    digits, point = _split_digits_and_point(size)

    def with_point(rounded: Column) -> Column:
        fraction = F.rtrim(F.substr(rounded, point + 1), F.lit("0"))
        return F.concat_ws(".", F.rpad(rounded, point, "0"), empty_as_null(fraction))

    return _format_ml(
        evaluate_once(
            _round_half_even(digits, F.regexp_instr(digits, F.lit("[1-9]")) + 5),
            with_point,
        )
    )


def _split_digits_and_point(size: Column) -> tuple[Column, Column]:
    """A size's digits after a 0 that can take a carry, and how many of them stand before the point.

    Working on the digits keeps numbers of any length exact, which no numeric type does.
    """
    digits = F.concat(F.lit("0"), F.regexp_replace(size, "[^0-9]", ""))
    return digits, F.regexp_instr(size, F.lit("[^0-9]"))


def _round_half_even(digits: Column, count: Column) -> Column:
    """The first ``count`` digits, rounded by the others, halves to even."""

    def with_carry(kept: Column) -> Column:
        last_below_nine = F.length(F.rtrim(kept, F.lit("9")))
        raised = F.translate(
            F.substr(kept, last_below_nine), "0123456789", "1234567890"
        )
        return F.concat(F.left(kept, last_below_nine - 1), raised)

    goes_up = F.substr(digits, count).rlike("^(?:.[6-9]|.50*+[1-9]|[13579]5)")
    return evaluate_once(
        F.rpad(digits, count, "0"),
        lambda kept: F.when(goes_up, with_carry(kept)).otherwise(kept),
    )


def _format_ml(number: Column) -> Column:
    return F.concat(F.regexp_replace(number, "^0+(?=[0-9])", ""), F.lit("ml"))
