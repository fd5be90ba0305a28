"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def plain_number(col: Column | str) -> Column:
    """Read a price text as a double when it is a plain decimal number.

    ``1,450``, ``unknown``, ``NaN``, empty text and null all give null, so no
    NaN can enter later averages.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def round_half_even(col: Column, places: int = 2) -> Column:
    """Round to ``places`` decimals, exact halves to even, on the binary value.

    ``rint(x * 10^p) / 10^p`` rounds the stored double as NumPy does; Spark's
    ``bround`` rounds its decimal text instead and differs on values such as
    8.345.
    """
    scale = float(10 ** places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def safe_pct_change(new: Column, base: Column) -> Column:
    """``(new - base) / base * 100``; null when the base is 0 or null."""
    return F.try_divide(new - base, F.when(base != 0, base)) * F.lit(100.0)
