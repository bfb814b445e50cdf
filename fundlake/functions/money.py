"""Exact decimal arithmetic for money and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
RATIO = "decimal(19,10)"


def to_cents(c: Column, type_: str = MONEY) -> Column:
    """Round half away from zero to cents (Spark decimal casts use HALF_UP)."""
    return c.cast(type_)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to 10 places.

    Both sides are widened to ``decimal(28,2)`` so Spark keeps 10 fractional
    digits in the quotient; a zero or NULL denominator gives NULL."""
    n = numerator.cast(MONEY_TOTAL)
    d = denominator.cast(MONEY_TOTAL)
    return F.when(d != 0, (n / d).try_cast(RATIO))


def cap(c: Column, limit: float | int = 1) -> Column:
    """Cap a value at ``limit``; NULL stays NULL (unlike ``least``)."""
    return F.when(c > F.lit(limit), F.lit(limit).cast(RATIO)).otherwise(c)
