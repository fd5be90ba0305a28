"""Date-text classification and parsing expressions.

Quote files carry dates as text in several shapes. These helpers classify a
text by shape and read it under one of three policies:

* strict month/day/year, as the batch quote file is written;
* "mixed": the first listed reading that gives a real calendar date, with a
  day-first fallback when the month-first reading is impossible;
* day-first, as the refresh feed is written.

Every reader is guarded by the shape pattern of its format, so a value is only
read by a format whose shape it has, and impossible dates such as
``31/02/2024`` become null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelab.functions.text import strip_ws

# Shape classes of a date text, tested in this order; the first match wins.
# (class label, shape pattern, Spark datetime pattern used to read it)
DATE_CLASSES: list[tuple[str, str, str]] = [
    ("M/D/YYYY", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    ("D-M-YYYY", r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
    ("YYYY-MM-DD", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    ("YYYY/MM/DD", r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$", "yyyy/MM/dd"),
    ("DD-Mon-YYYY", r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$", "d-MMM-yyyy"),
]

# Texts that stand for a missing date.
MISSING_TOKENS = ["", "nan", "NaT", "None"]

_SHAPE = {label: pattern for label, pattern, _ in DATE_CLASSES}
_FORMAT = {label: fmt for label, _, fmt in DATE_CLASSES}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _read(s: Column, shape: str, fmt: str) -> Column:
    return F.when(s.rlike(shape), F.try_to_date(s, fmt))


def classify_date_format(col: Column | str) -> Column:
    """Shape class of a date text: ``MISSING``, one of ``DATE_CLASSES`` or ``UNKNOWN: …``.

    Shape only: ``31/02/2024`` is ``M/D/YYYY`` although it is not a real date.
    """
    s = strip_ws(_c(col))
    expr = F.when(_c(col).isNull() | s.isin(MISSING_TOKENS), F.lit("MISSING"))
    for label, pattern, _ in DATE_CLASSES:
        expr = expr.when(s.rlike(pattern), F.lit(label))
    return expr.otherwise(F.concat(F.lit("UNKNOWN: "), F.substring(s, 1, 30)))


# The slash shape when its first value can only be read day first.
DAY_FIRST = "D/M/YYYY"


def parse_mdy_strict(col: Column | str) -> Column:
    """Month/day/year with one- or two-digit parts; null for anything else."""
    s = strip_ws(_c(col))
    return _read(s, _SHAPE["M/D/YYYY"], "M/d/yyyy")


def parse_mdy_or_fail(col: Column | str, what: str = "price_date") -> Column:
    """Month/day/year that fails the whole job on a null or unreadable value."""
    parsed = F.try_to_date(_c(col), "M/d/yyyy")
    return F.coalesce(
        parsed,
        F.raise_error(F.concat(F.lit(f"unparsable {what}: "), F.coalesce(_c(col), F.lit("null")))),
    ).cast("date")


def parse_mixed(col: Column | str) -> Column:
    """Per-value reading: month/day/year, falling back to day/month/year when the
    month-first reading is impossible (``13/6/2023`` is 13 June), then
    day-month-year with hyphens, ISO, year/month/day and day-Mon-year."""
    s = strip_ws(_c(col))
    slash = _SHAPE["M/D/YYYY"]
    return F.coalesce(
        _read(s, slash, "M/d/yyyy"),
        _read(s, slash, "d/M/yyyy"),
        _read(s, _SHAPE["D-M-YYYY"], "d-M-yyyy"),
        _read(s, _SHAPE["YYYY-MM-DD"], "yyyy-MM-dd"),
        _read(s, _SHAPE["YYYY/MM/DD"], "yyyy/MM/dd"),
        _read(s, _SHAPE["DD-Mon-YYYY"], "d-MMM-yyyy"),
    )


def parse_day_first(col: Column | str) -> Column:
    """Day-first reading of a feed date: d/M/yyyy, d-M-yyyy, yyyy-MM-dd,
    yyyy/MM/dd or d-Mon-yyyy (month abbreviation in any case)."""
    s = strip_ws(_c(col))
    return F.coalesce(
        _read(s, _SHAPE["M/D/YYYY"], "d/M/yyyy"),
        _read(s, _SHAPE["D-M-YYYY"], "d-M-yyyy"),
        _read(s, _SHAPE["YYYY-MM-DD"], "yyyy-MM-dd"),
        _read(s, _SHAPE["YYYY/MM/DD"], "yyyy/MM/dd"),
        _read(s, _SHAPE["DD-Mon-YYYY"], "d-MMM-yyyy"),
    )


def parse_with_format_class(col: Column | str, format_class: Column) -> Column:
    """Read every value with the one format named by ``format_class`` (a column,
    typically a broadcast one-row choice); null where it does not fit."""
    s = strip_ws(_c(col))
    expr = None
    for label, pattern, fmt in DATE_CLASSES:
        branch = _read(s, pattern, fmt)
        expr = (F.when(format_class == label, branch) if expr is None
                else expr.when(format_class == label, branch))
    return expr.when(format_class == DAY_FIRST, _read(s, _SHAPE["M/D/YYYY"], "d/M/yyyy"))
