"""String formatting for printers, and lenient number parsing for printer and user input."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rpad,
    substring,
    try_validate_utf8,
    when,
)

from tillroll.functions.money import null_to_zero

# Captures the sign, mantissa, fractional digits and exponent, after leading ASCII whitespace.
_NUMBER_PATTERN = r"^\s*([+-]?)(\d*(?:\.(\d*))?)(?:[eE]([+-]?\d+))?"
_PLAIN_INTEGER_PATTERN = r"^\d{1,18}\z"
_OVERFLOW_DIGITS = 20
_MAX_UTF8_CHAR_BYTES = 4


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_unset(text: Column | str) -> Column:
    """Check for null, '' or '0', which the shop and its printers use for missing values."""
    return null_to_empty(text).isin("", "0")


def truncate_to_bytes(text: Column, max_bytes: int) -> Column:
    """Truncate text to at most `max_bytes` UTF-8 bytes without splitting a character."""
    encoded = text.cast("binary")
    return coalesce(
        *(
            try_validate_utf8(
                substring(encoded, 1, max_bytes - trim_bytes).cast("string")
            )
            for trim_bytes in range(_MAX_UTF8_CHAR_BYTES)
        )
    )


def leading_integer(text: Column) -> Column:
    """Parse and truncate a numeric prefix: ' 12abc' is 12, '2.9' is 2 and '1e2' is 100.

    Returns 0 for null, non-numeric text and values outside the 64-bit range. The exponent is
    applied by shifting the decimal point in the digit string, so arbitrarily long fractions or
    exponents cannot cause rounding or overflow.
    """
    sign, mantissa, fraction, exponent = (
        regexp_extract(text, _NUMBER_PATTERN, n) for n in (1, 2, 3, 4)
    )
    digits = regexp_replace(mantissa, r"^[0.]+|\.", "")
    width = (
        length(digits) - length(fraction) + null_to_zero(exponent.try_cast("double"))
    )
    width = greatest(least(width, lit(_OVERFLOW_DIGITS)), lit(0)).cast("int")
    shifted = concat(sign, rpad(digits, width, "0"))
    return null_to_zero(
        when(text.rlike(_PLAIN_INTEGER_PATTERN), text)
        .otherwise(shifted)
        .try_cast("long")
    )


def fill_template(template: str) -> Column:
    """Render a template such as 'Numer: {nodoc}', filling placeholders from the named columns."""
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if field:
            parts.append(col(field).cast("string"))
    return concat_ws("", *parts)
