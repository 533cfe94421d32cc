"""Number texts: the request body rule, the lenient integer-line rule, totals and narrowing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import INT32_MAX, INT32_MIN

# A number text of a request body: optional sign, ASCII digits, optional fraction, optional exponent.
NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# An integer line: optional sign, ASCII digits, optionally a point and more digits.
INTEGER_LINE = r"^([+-]?)([0-9]+)(\.[0-9]+)?\z"


def trim_blanks(text: Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.regexp_replace(text, r"^[ \t\r\n]+|[ \t\r\n]+\z", "")


def is_number_text(text: Column) -> Column:
    """True when the text (after trimming blanks) is a valid body number; null text gives false."""
    return F.coalesce(trim_blanks(text).rlike(NUMBER_TEXT), F.lit(False))


def parse_number_text(text: Column) -> Column:
    """DOUBLE value of a valid body number text, else null."""
    trimmed = trim_blanks(text)
    return F.when(trimmed.rlike(NUMBER_TEXT), trimmed.try_cast("double"))


def text_to_int(text: Column) -> Column:
    """32-bit integer of an integer line, dropping any fraction toward zero; junk gives null.

    Leading and trailing ASCII white space and control characters are ignored. Exponents,
    commas, NaN, non-ASCII digits and values outside the 32-bit range give null.
    """
    trimmed = F.regexp_replace(text, r"^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+\z", "")
    sign = F.regexp_extract(trimmed, INTEGER_LINE, 1)
    digits = F.regexp_replace(F.regexp_extract(trimmed, INTEGER_LINE, 2), r"^0+(?=[0-9])", "")
    whole = F.when(F.length(digits) <= 11, F.concat(sign, digits).try_cast("bigint"))
    return F.when(
        trimmed.rlike(INTEGER_LINE) & whole.between(INT32_MIN, INT32_MAX), whole.cast("int")
    )


def price_with_tax(price: Column, tax: Column) -> Column:
    """Stored total: price plus tax added as 64-bit floats, then rounded to a 4-byte float."""
    return (price.cast("double") + tax.cast("double")).cast("float")


def to_float(value: Column) -> Column:
    """Round a number to the nearest 4-byte float."""
    return value.cast("float")


def is_infinite(value: Column) -> Column:
    return F.abs(value).eqNullSafe(F.lit(float("inf")))


def to_int32(value: Column) -> Column:
    """The value as a 32-bit integer when it lies in range, else null."""
    return F.when(value.between(INT32_MIN, INT32_MAX), value.cast("int"))


def in_int32(value: Column) -> Column:
    return value.between(INT32_MIN, INT32_MAX)
