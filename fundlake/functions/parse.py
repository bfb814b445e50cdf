"""Strict parsers for the text values of the raw extracts.

Both return NULL for anything they do not accept instead of failing the job,
so bad rows can be reported by the quality checks rather than stopping a
build."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain signed decimal: optional sign, digits with an optional point.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Day/month/four-digit year with one- or two-digit day and month.
DAY_FIRST_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_number_text(c: str | Column) -> Column:
    """Remove every comma and space (thousands separators and padding)."""
    return F.translate(_col(c), ", ", "")


def parse_plain_decimal(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Parse ``' 1,015,000.00 '``-style text as ``decimal(precision, scale)``.

    Commas and spaces are removed first; the rest must be a plain signed
    decimal (no exponent, no parentheses). Extra digits round half away
    from zero; values too large for the type become NULL."""
    s = strip_number_text(c)
    return F.when(s.rlike(PLAIN_DECIMAL_PATTERN), s.try_cast(f"decimal({precision},{scale})"))


def parse_day_first_date(c: str | Column) -> Column:
    """Parse untrimmed ``d/M/yyyy`` text; impossible days, other layouts and
    surrounding spaces give NULL."""
    c = _col(c)
    return F.when(c.rlike(DAY_FIRST_DATE_PATTERN), F.try_to_date(c, "d/M/yyyy"))
