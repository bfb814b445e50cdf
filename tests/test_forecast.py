"""Expected calls and distributions by age of the fund."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fundlake.operators import forecast

SCHEMA = "fund_name string, transaction_type string, transaction_date date, transaction_amount decimal(18,2)"


def events(times: int = 1) -> list[tuple]:
    """Made-up ledgers: A starts in early 2024, B two quarters later, C commits nothing."""
    rows = [
        ("A", "CALL", (2023, 12, 31), 7), ("A", "COMMITMENT", (2024, 2, 1), 100), ("A", "CALL", (2024, 3, 31), 10),
        ("A", "CALL", (2024, 4, 1), 30), ("A", "DISTRIBUTION", (2025, 12, 31), -5), ("A", "CALL", (2026, 1, 1), 999),
        ("B", "COMMITMENT", (2024, 8, 1), None), ("B", "COMMITMENT", (2024, 12, 1), 300), ("B", "CALL", (2024, 12, 1), 50),
        ("B", "CALL", None, 999), ("C", "CALL", (2024, 1, 1), 999), ("D", "COMMITMENT", (2024, 1, 1), 0),
    ]
    return [(fund, kind, day and dt.date(*day), None if amount is None else Decimal(amount * times)) for fund, kind, day, amount in rows]


def test_rates_by_age(spark):
    found = {(r.fund_name, str(r.quarter_end)): r for r in forecast.forecast_cash_flows(spark.createDataFrame(events(), SCHEMA), "2025-12-31", 3).collect()}
    assert set(found) == {(fund, day) for fund in "AB" for day in ("2026-03-31", "2026-06-30", "2026-09-30")}
    # A has reached age 7 by the end of 2025, B age 5; B gets to 6 and 7 next.
    assert [found["B", day].age for day in ("2026-03-31", "2026-06-30", "2026-09-30")] == [6, 7, 8]
    first, second, third = (found["B", day] for day in ("2026-03-31", "2026-06-30", "2026-09-30"))
    assert (first.expected_called, first.expected_distributed) == (0, 0)
    assert (second.expected_called, second.expected_distributed) == (0, pytest.approx(300 * -5 / 100))
    assert (third.expected_called, third.expected_distributed) == (None, None)
    assert found["A", "2026-03-31"].age == 8 and found["A", "2026-03-31"].expected_called is None


def test_rates_pool_all_funds_of_an_age(spark):
    rows = events() + [("E", "COMMITMENT", dt.date(2025, 10, 1), Decimal(1000))]
    found = forecast.forecast_cash_flows(spark.createDataFrame(rows, SCHEMA), "2025-12-31", 1).filter("fund_name = 'E'").first()
    assert found.age == 1 and found.expected_called == pytest.approx(1000 * (30 + 50) / (100 + 300))


def test_doubled_amounts_double_the_forecast(spark):
    one, two = ({(r.fund_name, r.quarter_end): r for r in forecast.forecast_cash_flows(
        spark.createDataFrame(events(times), SCHEMA), "2025-12-31").collect()} for times in (1, 2))
    assert len(one) == 16 and set(one) == set(two)
    for key, row in one.items():
        assert two[key].committed == 2 * row.committed
        assert two[key].expected_distributed == (None if row.expected_distributed is None else pytest.approx(2 * row.expected_distributed))


def test_no_events(spark):
    assert forecast.forecast_cash_flows(spark.createDataFrame([], SCHEMA), "2025-12-31").count() == 0
