"""Number parsing for text fields.

Spark's own string-to-double cast accepts forms such as ``1d``, ``0x1p3``,
``NaN`` and ``inf``; the rules here accept only plain decimal notation, so the
text is checked against a pattern before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional white space, optional sign, digits with an optional point (or a point
# and digits), an optional exponent, optional white space; the whole text.
_WS = r"[ \t\n\x0B\f\r]"
NUMBER_PATTERN = rf"\A{_WS}*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?){_WS}*\z"

_MAX_DOUBLE = 1.7976931348623157e308


def finite_or_null(c: Column) -> Column:
    """The double itself when it is finite, otherwise NULL (NaN compares above
    every number, so one range test rejects NaN and both infinities)."""
    return F.when(F.abs(c) <= F.lit(_MAX_DOUBLE), c)


# Characters plain decimal notation may use, white space included.
_NUMBER_CHARS = "0123456789+-.eE \t\n\x0b\x0c\r"


def number_value(c: Column) -> Column:
    """First step of number parsing: the double the text writes, which may be
    infinite; NULL for junk or missing.

    Equivalent to matching ``NUMBER_PATTERN`` and casting, but cheaper: text
    made only of digits, signs, points, exponent letters and white space is
    cast, and the cast accepts exactly the plain-decimal forms among those
    (``1d``, ``0x1p3``, ``NaN`` and ``inf`` hold other characters)."""
    plain = F.translate(c, _NUMBER_CHARS, "") == ""
    return F.when(plain, c.try_cast("double"))


def parse_number(c: Column) -> Column:
    """The finite double written by the whole text, or NULL for junk or missing.

    The pattern yields an empty match for anything else, and an empty string
    casts to NULL; text such as ``1e999`` casts to infinity and is rejected.
    """
    return finite_or_null(number_value(c))


def quantity_from_number(parsed: Column, text: Column) -> Column:
    """Whole units from a number and the text it was parsed from: truncated toward
    zero; missing or outside the 64-bit range is 0."""
    # From 2**53 on a double can't hold every whole number, so the text itself is read.
    exact = text.try_cast("decimal(38,18)").try_cast("bigint")
    whole = F.when(F.abs(parsed) >= F.lit(2.0**53), exact).otherwise(parsed.try_cast("bigint"))
    return F.coalesce(whole, F.lit(0).cast("bigint"))


def price_from_number(parsed: Column) -> Column:
    """Price from a parsed number; missing is 0.0."""
    return F.coalesce(parsed, F.lit(0.0))


def coerce_quantity(c: Column) -> Column:
    """Whole units: the parsed number truncated toward zero; junk, missing or
    values outside the 64-bit range are 0."""
    return quantity_from_number(parse_number(c), c)


def coerce_unit_price(c: Column) -> Column:
    """Price as a double; junk or missing is 0.0, negatives are kept."""
    return price_from_number(parse_number(c))


def clip_discount(parsed: Column) -> Column:
    """Clamp a parsed discount into [0, 1]; a missing discount counts as 0."""
    return F.least(F.greatest(F.coalesce(parsed, F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
