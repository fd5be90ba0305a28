"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation and never calls
back into Python.
"""
from pricelab.functions.dates import (
    DATE_CLASSES,
    classify_date_format,
    parse_mdy_strict,
    parse_mixed,
    parse_day_first,
    parse_with_format_class,
)
from pricelab.functions.numbers import plain_number, round_half_even, safe_pct_change

__all__ = [
    "DATE_CLASSES",
    "classify_date_format",
    "parse_mdy_strict",
    "parse_mixed",
    "parse_day_first",
    "parse_with_format_class",
    "plain_number",
    "round_half_even",
    "safe_pct_change",
]
