"""Strict parsing of raw number and date text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fundlake.functions.parse import parse_day_first_date, parse_plain_decimal
from fundlake.functions.text import entity_name, is_blank, trim_spaces


def _one(spark, value, expr):
    return spark.createDataFrame([(value,)], "v string").select(expr("v").alias("x")).collect()[0].x


def test_numbers(spark):
    cases = {
        " 1,015,000.00 ": Decimal("1015000.00"),
        "601000000": Decimal("601000000.00"),
        "-1,159,487.30": Decimal("-1159487.30"),
        "-5.005": Decimal("-5.01"),
        "+5": Decimal("5.00"),
        "(125,000.00)": None,
        "abc": None,
        "": None,
        "-": None,
        "1e5": None,
        "99999999999999999999": None,
        None: None,
    }
    for raw, want in cases.items():
        assert _one(spark, raw, lambda c: parse_plain_decimal(c, 18, 2)) == want, raw
    assert _one(spark, "1.000021", lambda c: parse_plain_decimal(c, 18, 6)) == Decimal("1.000021")


def test_dates(spark):
    cases = {
        "1/7/2021": dt.date(2021, 7, 1),
        "01/07/2021": dt.date(2021, 7, 1),
        "29/02/2024": dt.date(2024, 2, 29),
        "30/02/2021": None,
        " 31/12/2025": None,
        "2023-03-31": None,
        "1/7/21": None,
        "001/07/2021": None,
        None: None,
    }
    for raw, want in cases.items():
        assert _one(spark, raw, parse_day_first_date) == want, raw


def test_trimming_keeps_tabs(spark):
    assert _one(spark, "  Fund A\t ", trim_spaces) == "Fund A\t"
    assert _one(spark, " fund a ", entity_name) == "FUND A"
    assert _one(spark, "   ", is_blank) is True
    assert _one(spark, None, is_blank) is True
