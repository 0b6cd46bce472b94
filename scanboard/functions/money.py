"""Money column expressions: euro cents are integers, never floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanboard.functions.text import WHITESPACE_CLASS, col_

# A decimal number at the start of typed text: optional sign, digits, and an
# optional point with digits (or a point and digits alone).
_DECIMAL_PREFIX = f"^{WHITESPACE_CLASS}*([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+))"


def euro_amount(c: Column | str) -> Column:
    """The euro amount typed text starts with, as a double; null when none."""
    text = F.regexp_extract(col_(c), _DECIMAL_PREFIX, 1)
    return F.when(text == "", F.lit(None).cast("double")).otherwise(text.try_cast("double"))


def to_cents(c: Column | str) -> Column:
    """Typed euros to integer cents, ``floor(amount * 100 + 0.5)`` in double
    precision; null for negative or non-numeric input."""
    amount = euro_amount(c)
    return F.when(amount >= 0, F.floor(amount * 100 + 0.5).cast("bigint"))


def annual_price(monthly_cents: Column | str) -> Column:
    """A year costs eleven months: one month is free."""
    return col_(monthly_cents) * 11
