"""The plain-number grammar for price text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional blanks, optional sign, digits with an optional point and digits or
# a point and digits, optional exponent, optional blanks. Spark's own cast
# would also take '1f', '1.5d' or '0x1p3', so the pattern decides first.
PLAIN_NUMBER = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *\z"

# Prices at or beyond this magnitude are rejected: they cannot be summed
# exactly as DECIMAL(38, 6) revenue and no shop sells at that price.
PRICE_LIMIT = 1e18


def number_value(text: Column) -> Column:
    """Price text -> DOUBLE when it is a plain, finite number below the limit."""
    value = F.trim(text).try_cast("double")
    ok = text.rlike(PLAIN_NUMBER) & acceptable_magnitude(value)
    return F.when(ok, value)


def acceptable_magnitude(value: Column) -> Column:
    """Finite and below the price limit in magnitude (NULL -> NULL)."""
    return ~F.isnan(value) & (F.abs(value) < F.lit(PRICE_LIMIT))
