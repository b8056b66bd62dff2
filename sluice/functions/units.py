"""Unit conversion and number parsing expressions.

The two conversion factors are the ones the intake has always used:
inches to metres multiplies by 0.0254, pounds to kilograms by 0.453592
(deliberately not the more exact 0.45359237). Results are not rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion factors: metres per inch, kilograms per pound.
METRES_PER_INCH = 0.0254
KILOGRAMS_PER_POUND = 0.453592

# A plain decimal number: optional sign, digits with an optional fraction,
# or a fraction alone. No exponent, no NaN or Infinity spellings.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NULL where the double is NaN, else the value."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def json_number_to_double(c: Column | str) -> Column:
    """Like ``decimal_text_to_double``, and JSON numbers may have an exponent."""
    t = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    return F.when(t.rlike(DECIMAL_TEXT[:-1] + r"([eE][+-]?[0-9]+)?$"), t.try_cast("double"))


def decimal_text_to_double(c: Column | str) -> Column:
    """Parse text that, with outer spaces removed, is a plain decimal number; else NULL."""
    t = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def inches_to_meters(c: Column | str) -> Column:
    """Metres from inches; NULL or NaN input gives NULL."""
    return nan_to_null(_col(c).cast("double")) * F.lit(METRES_PER_INCH)


def pounds_to_kilograms(c: Column | str) -> Column:
    """Kilograms from pounds; NULL or NaN input gives NULL."""
    return nan_to_null(_col(c).cast("double")) * F.lit(KILOGRAMS_PER_POUND)


def double_to_plain_text(c: Column | str) -> Column:
    """Render a double in plain decimal notation with at least one fractional digit.

    70 becomes ``70.0``, 65.25 stays ``65.25``. Where Spark prints an exponent,
    the decimal point is moved in the text, so every double keeps its digits.
    """
    c = _col(c)
    short = c.cast("string")
    part = lambda k: F.regexp_extract(short, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", k)
    exponent = part(4).try_cast("int")
    digits = F.concat(part(2), F.regexp_replace(part(3), r"^0$", ""))
    zeros = lambda n: F.repeat(F.lit("0"), F.greatest(n, F.lit(0)))
    padded = F.concat(digits, zeros(exponent + 2 - F.length(digits)))
    large = F.concat(F.substring(padded, F.lit(1), exponent + 1), F.lit("."), F.substring(padded, exponent + 2, F.length(padded)))
    small = F.concat(F.lit("0."), zeros(-exponent - 1), digits)
    expanded = F.concat(part(1), F.when(exponent < 0, small).otherwise(large))
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(c) | short.contains("Infinity"), short)
        .when(short.contains("E"), expanded)
        .otherwise(short)
    )
