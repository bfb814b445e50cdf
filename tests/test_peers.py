"""Valuations of one company by several funds."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from statistics import geometric_mean

import pytest

from fundlake.operators import valuations


def test_marks_against_peers(spark):
    rng = random.Random(2)
    rows = [(fund, company, dt.date(2024, month, 1), rng.choice([None, Decimal(0), *map(Decimal, range(1, 900, 7))]))
            for fund in "ABCDE" for company in "23456" for month in range(1, 9) if rng.random() < 0.4]
    rows.append(("Z", "9", dt.date(2024, 1, 1), Decimal(3)))
    markups, companies = defaultdict(list), defaultdict(set)
    for fund, company, day, amount in rows:
        others = [float(row[3]) for row in rows if row[1:3] == (company, day) and row[0] != fund and row[3]]
        if amount and others:
            markups[fund].append(float(amount) / geometric_mean(others))
            companies[fund].add(company)
    table = spark.createDataFrame(rows, "fund_name string, company_id string, valuation_date date, valuation_amount decimal(18,2)")
    found = {row.fund_name: row for row in valuations.marks_against_peers(table).collect()}
    assert set(found) == set(markups)
    for fund, values in markups.items():
        assert (found[fund].shared_valuations, found[fund].shared_companies) == (len(values), len(companies[fund]))
        assert found[fund].markup == pytest.approx(geometric_mean(values))
