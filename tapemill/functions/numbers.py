"""Numeric string parsing and exact price arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,4)"
TICKS_PER_UNIT = 10_000
# Smaller magnitudes round to zero for both prices and volumes.
EPSILON = 1e-9

# Validate with regexes because Spark's casts also accept 'NaN', '1.5f', tabs and non-ASCII digits.
DECIMAL_TEXT = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_DIGITS_AND_POINTS = r"\A[0-9.]++\z"


def is_numeric(text: Column) -> Column:
    """Check for a decimal number, allowing a sign, an exponent and surrounding spaces."""
    return text.rlike(DECIMAL_TEXT)


def to_double(text: Column) -> Column:
    """Parse the text as a double, returning null if it is not numeric or not finite."""
    value = text.try_cast("double")
    return F.when(is_numeric(text) & (F.abs(value) < math.inf), value)


def to_price(text: Column) -> Column:
    """Parse a price, rounding half away from zero to four places; null if invalid or too large."""
    return _sanitize_numeric_text(text).try_cast(PRICE_TYPE)


def to_volume(text: Column) -> Column:
    """Parse an integer volume, rounding half away from zero; null if invalid or too large."""
    return _sanitize_numeric_text(text).try_cast("decimal(19,0)").try_cast("bigint")


def ticks(price: Column) -> Column:
    """Convert a price to an integer number of ticks of 0.0001."""
    return (price * TICKS_PER_UNIT).cast("bigint")


def price_ratio(price: Column, base_price: Column) -> Column:
    """Compute ``price / base_price`` on integer ticks so equal ratios give identical doubles."""
    return F.try_divide(ticks(price), ticks(base_price))


def vwap(turnover: Column, volume: Column) -> Column:
    """Compute ``turnover / volume``, rounded once to a price; null for null input or zero volume.

    Spark's decimal division already rounds to six places, so double rounding would turn
    1.00004999 into 1.0001. Subtracting the remainder first makes the quotient exact at five places.
    """
    remainder = F.try_mod(turnover, volume * F.expr("0.00001BD"))
    return F.try_divide(F.try_subtract(turnover, remainder), volume).try_cast(
        PRICE_TYPE
    )


def _sanitize_numeric_text(text: Column) -> Column:
    """Return numeric text that is safe to cast. Rescaling '1e-99999999' would stall a task."""
    is_near_zero = F.abs(text.try_cast("double")) < EPSILON
    return F.when(text.rlike(_DIGITS_AND_POINTS), text).when(
        is_numeric(text), F.when(is_near_zero, "0").otherwise(text)
    )
