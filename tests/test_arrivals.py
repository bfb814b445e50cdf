"""What arrives late or not at all: funds after their events, rows after a test run, valuations."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundlake.operators import company_nav, monitoring, names, valuations
from fundlake.plans import  jobs
from fundlake.sources.tables import COMPANY_RAW_SCHEMA, FUND_RAW_SCHEMA, read_table
from fundlake.streaming import late_members
from fundlake.streaming.sources import read_stream

CUTS = ["2021-01-01", "2023-01-01", "2025-01-01", "2100-01-01"]


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_events_wait_for_their_fund_across_restarts(spark, sf_small, tmp_path):
    companies, funds = (read_table(spark, sf_small, name) for name in ("company_transactions", "fund_transactions"))
    # Most funds arrive a year after their companies' events.
    funds = funds.withColumn("received_at", F.expr("received_at + interval 12 months")).filter("upper(trim(fund_name)) not like 'A%'")
    waiting, after = late_members.WaitingEvents(str(tmp_path / "state")), "1900-01-01"
    for k, cut in enumerate(CUTS):
        for name, rows in (("companies", companies), ("funds", funds)):
            rows.filter(f"received_at >= '{after}' and received_at < '{cut}'").repartition(2).write.parquet(f"{tmp_path}/{name}/part{k}")
        after = cut
        streams = [read_stream(spark, f"{tmp_path}/{name}/*", schema, 1) for name, schema in (
            ("companies", COMPANY_RAW_SCHEMA), ("funds", FUND_RAW_SCHEMA))]
        waiting.run(late_members.arrivals(*streams), str(tmp_path / "checkpoint"))
        assert waiting.read(spark).count() == companies.filter(f"received_at < '{cut}'").count()
    found = waiting.read(spark)
    first = {r[0]: r[1] for r in funds.filter("trim(fund_name) != ''").groupBy(F.upper(F.trim("fund_name"))).agg(F.min("received_at")).collect()}
    got = found.collect()
    for row in got:
        came = first.get((row.fund_name or "").upper())
        assert (row.fund_key == "_UNKNOWN") == (came is None) == (row.fund_arrived_at is None)
        assert row.waited == (came is not None and row.fund_arrived_at > row.received_at)
    assert any(row.waited for row in got) and any(row.fund_key == "_UNKNOWN" for row in got)
    assert len({(row.fund_name.upper(), row.fund_key) for row in got if row.fund_name}) == len({row.fund_name.upper() for row in got if row.fund_name})
    before = _rows(found)
    waiting.run(late_members.arrivals(*streams), str(tmp_path / "checkpoint"))  # nothing new
    assert _rows(waiting.read(spark)) == before


def test_repeated_batch_changes_nothing(spark, tmp_path):
    rows = [(False, "F", "f", "1", None, None, dt.datetime(2024, 1, 1)), (False, None, " ", "2", None, None, dt.datetime(2024, 1, 1)),
            (True, "G", None, None, None, None, dt.datetime(2024, 1, 2))]
    batch = spark.createDataFrame(rows, f"is_fund boolean, fund string, {late_members.EVENT}")
    later = spark.createDataFrame([(True, "F", None, None, None, None, dt.datetime(2024, 2, 1))], batch.schema)
    waiting = late_members.WaitingEvents(str(tmp_path))
    for number, part in ((0, batch), (0, batch), (1, later), (1, later)):
        waiting.apply_batch(part, number)
    passed = spark.read.schema(late_members.RESOLVED).parquet(f"{waiting.passed}/*").collect()
    assert [(row.company_id, row.waited) for row in passed] == [("1", True)]


@pytest.mark.parametrize("amounts, nav, want", [
    (["1", "1", "1"], "100.00", ["33.34", "33.33", "33.33"]),
    (["1", "1", "0"], "-0.01", ["0.00", "-0.01", "0.00"]),
    (["-1", "-2", "0"], "0.05", ["0.02", "0.03", "0.00"]),
    (["5", "-3", None], "1.00", ["2.50", "-1.50"]),
    (["5", "-5"], "1.00", []),
    (["9999999999999999.99", "0.01"], "99999999999999.99", ["99999999999999.99", "0.00"]),
])
def test_exact_allocation(spark, amounts, nav, want):
    day = dt.date(2024, 3, 31)
    rows = [("F", str(k), "n", day, amount and Decimal(amount)) for k, amount in enumerate(amounts)]
    parts = spark.createDataFrame(rows, "fund_name string, company_id string, company_name string, valuation_date date, valuation_amount decimal(18,2)")
    navs = spark.createDataFrame([("F", day, Decimal(nav)), ("G", day, None)], "fund_name string, nav_date date, nav decimal(28,2)")
    found = company_nav.allocate_exactly(parts, navs).orderBy("company_id").collect()
    assert [str(row.company_nav) for row in found] == want
    assert not want or sum(row.company_nav for row in found) == Decimal(nav)


def test_season_alarms(spark):
    days = [dt.datetime(2020, 1, 1) + dt.timedelta(days=k) for k in range(1400)]
    usual = [(day,) for day in days for _ in range(2 + 9 * (day.month % 3 == 0 and day.day > 20))]  # a rush at each quarter's end
    table = lambda rows: spark.createDataFrame(rows, "received_at timestamp")
    assert monitoring.season_alarms(table(usual), "x").filter("alarm = 'spike'").count() == 0
    planted = [row for row in usual if row[0] != dt.datetime(2023, 2, 3)] + [(dt.datetime(2023, 5, 3),)] * 40
    found = {(str(row.week_start), row.alarm) for row in monitoring.season_alarms(table(planted), "x").collect()}
    assert {("2023-04-29", "spike"), ("2023-01-29", "drop")} <= found
    assert monitoring.season_alarms(table([]), "x").count() == 0


def test_names_that_are_alike(spark):
    rows = ["Northwind Foods", "northwind  foods ", "Northwind Food", "Northwind Foods", "Zeta", None, " ", "é" * 3000, "é" * 2999, "A"]
    found = {row.n: row for row in names.propose_names(spark.createDataFrame([(row,) for row in rows], "n string"), "n").collect()}
    assert found["NORTHWIND FOOD"].proposed_name == "NORTHWIND FOODS" and found["NORTHWIND FOODS"].rows == 3
    assert found["ZETA"].proposed_name == "ZETA" and found["A"].similarity == 1.0 and len(found) == 6
    assert found["É" * 3000].proposed_name == "É" * 2999


def test_missing_quarters(spark):
    rng, until = random.Random(6), dt.date(2026, 3, 31)
    days = {(fund, company, dt.date(2022, 1, 1) + dt.timedelta(days=rng.randrange(1700)))
            for fund in "AB" for company in (None, *"123456") for _ in range(rng.choice([1, 4, 9]))}
    rows = [(*row, rng.choice([None, Decimal(0), Decimal(5), Decimal(7)])) for row in sorted(days, key=str)]
    quarter = lambda day: day.year * 4 + (day.month - 1) // 3
    end = lambda number: dt.date((number + 1) // 4, (number + 1) % 4 * 3 + 1, 1) - dt.timedelta(days=1)
    subjects, want = defaultdict(dict), set()
    for fund, company, day, amount in rows:
        if amount is not None and day <= until:
            subjects[fund, company][day] = amount
    for subject, known in subjects.items():
        run, had = [], set(map(quarter, known))
        for number in range(min(had), quarter(until) + 2):  # every quarter, and one more to close the last run
            if number not in had and number <= quarter(until):
                run.append(number)
            elif run:
                last = max(day for day in known if quarter(day) < run[0])
                if known[last]:
                    want.add((*subject, end(run[0]), end(run[-1]), len(run), last, known[last], end(run[-1]) == until))
                run = []
    table = spark.createDataFrame(rows, "fund_name string, company_id string, valuation_date date, valuation_amount decimal(18,2)")
    assert {tuple(row) for row in valuations.missing_quarters(table, ["fund_name", "company_id"], str(until)).collect()} == want != set()


def test_repeated_rows_miss_the_same_valuations(spark, sf_small, tmp_path):
    for name in ("fund_transactions", "company_transactions"):
        rows = read_table(spark, sf_small, name)
        rows.unionAll(rows).write.parquet(f"{tmp_path}/{name}.parquet")
    assert _rows(jobs.missing_valuations(spark, str(tmp_path))) == _rows(jobs.missing_valuations(spark, sf_small)) != []
