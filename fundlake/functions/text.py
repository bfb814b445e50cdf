"""Text normalisation used to form entity names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and other
    whitespace stay, so a name with a trailing tab is a different name."""
    return F.trim(_col(c))


def entity_name(c: str | Column) -> Column:
    """The grouping name of a fund or company: trimmed and upper-cased.

    No Unicode normalisation is applied: NFC and NFD spellings of one name
    remain different entities, as in the source systems."""
    return F.upper(F.trim(_col(c)))


def is_blank(c: str | Column) -> Column:
    """True when the value is NULL or only spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))
