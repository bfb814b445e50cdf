"""Surrogate keys of the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key and name of the sentinel member that unmatched facts point to.
UNKNOWN_KEY = "_UNKNOWN"
UNKNOWN_NAME = "UNKNOWN"


def surrogate_key(c: str | Column) -> Column:
    """Lower-case hexadecimal MD5 of the UTF-8 text of a natural key."""
    c = F.col(c) if isinstance(c, str) else c
    return F.md5(c.cast("string"))


def date_key(c: str | Column) -> Column:
    """Surrogate key of a calendar day: MD5 of its ISO ``yyyy-MM-dd`` text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.md5(F.date_format(c, "yyyy-MM-dd"))


# Default bounds of the calendar dimension.
CALENDAR_START = "2020-01-01"
CALENDAR_END = "2035-12-31"


def calendar_date_key(
    c: str | Column, start: str = CALENDAR_START, end: str = CALENDAR_END, fallback: bool = True
) -> Column:
    """The calendar dimension's key of a date, without a join.

    The calendar holds every day of ``[start, end]``, so a date inside the
    range is found exactly when it lies in it; other dates (and NULL) get
    ``'_UNKNOWN'``, or NULL when ``fallback`` is False."""
    c = F.col(c) if isinstance(c, str) else c
    inside = c.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    miss = F.lit(UNKNOWN_KEY) if fallback else F.lit(None).cast("string")
    return F.when(inside, date_key(c)).otherwise(miss)
