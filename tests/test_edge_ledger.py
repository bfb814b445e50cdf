"""Exact expected results on the hand-made edge ledger."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fundlake.operators import (
    company_nav,
    dimensions,
    flows,
    nav,
    ownership,
    staging,
    valuations,
)
from tests import fixtures


def D(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def ledger(spark):
    funds = staging.stage_fund_events(fixtures.raw_funds(spark))
    companies = staging.stage_company_events(fixtures.raw_companies(spark))
    steps = ownership.commitment_steps(
        flows.daily_commitments(funds), flows.fund_size_latest(funds), fixtures.AS_OF
    )
    series = nav.nav_series_from_ledger(funds)
    fund_nav = nav.fund_nav(series)
    vals = valuations.company_valuations(companies)
    dim_f = dimensions.dim_funds(funds)
    return {
        "funds": funds,
        "companies": companies,
        "steps": steps,
        "series": series,
        "fund_nav": fund_nav,
        "vals": vals,
        "dim_funds": dim_f,
        "scale": company_nav.fund_scale_factors(vals, fund_nav),
    }


def test_staging_keeps_every_row_and_parses_strictly(ledger):
    rows = ledger["funds"].collect()
    assert len(rows) == len(fixtures.FUND_ROWS)
    birch_bad = [r for r in rows if r.fund_name == "Birch" and r.transaction_amount == Decimal("99.00")]
    assert birch_bad[0].transaction_date is None
    cedar = [r for r in rows if r.fund_name == "Cedar"][0]
    assert cedar.transaction_type == "FEE" and cedar.transaction_amount is None
    assert {r.fund_size for r in rows if r.fund_name == "Alder"} == {Decimal("1000.00"), Decimal("800.00")}


def test_fund_valuation_highest_index_wins(ledger):
    vals = {(r.fund_name, r.valuation_date): r.valuation_amount
            for r in valuations.fund_valuations(ledger["funds"]).collect()}
    assert vals[("ALDER", D("2021-01-02"))] == Decimal("100.00")
    assert ("BIRCH", D("2021-02-28")) not in vals


def test_published_fund_nav(ledger):
    got = sorted((r.fund_name, r.nav_date, r.nav) for r in ledger["fund_nav"].collect())
    assert got == [
        ("ALDER", D("2021-01-02"), Decimal("110.00")),
        ("ALDER", D("2021-01-03"), Decimal("130.00")),
        ("ALDER", D("2021-01-07"), Decimal("200.00")),
        ("BIRCH", D("2021-01-01"), Decimal("30.00")),
    ]


def test_nav_on_transaction_dates_adds_the_return_to_110(ledger):
    got = {(r.fund_name, r.nav_date): r.nav for r in nav.fund_nav_on_transaction_dates(ledger["series"]).collect()}
    assert got[("ALDER", D("2021-01-05"))] == Decimal("110.00")
    assert ("ALDER", D("2020-12-31")) not in got


def test_next_day_flows_leave_out_the_valuation_day_flow(ledger):
    series = nav.nav_series_from_ledger(ledger["funds"], same_day_flows=False)
    got = {(r.fund_name, r.nav_date): r.nav for r in series.collect()}
    assert got[("ALDER", D("2021-01-02"))] == Decimal("100.00")
    assert got[("ALDER", D("2021-01-03"))] == Decimal("120.00")


def test_daily_nav_reduces_to_published_nav(ledger):
    daily = nav.fund_nav_daily(ledger["series"], end="2021-03-31")
    reduced = daily.groupBy("fund_name", "valuation_date_anchor", "nav").agg({"nav_date": "min"})
    assert sorted(tuple(r) for r in reduced.collect()) == sorted(
        (r.fund_name, r.valuation_date_anchor, r.nav, r.nav_date) for r in ledger["fund_nav"].collect()
    )
    last = [r for r in daily.collect() if r.is_current]
    assert {r.nav_date for r in last} == {D("2021-03-31")}


def test_ownership_days(ledger):
    got = {(r.fund_name, r.asof_date): r.ownership_pct for r in ownership.fund_ownership(ledger["steps"]).collect()}
    for day in ("2021-01-01", "2021-01-02", "2021-01-03"):
        assert got[("ALDER", D(day))] == Decimal("0.1500000000")
    assert got[("ALDER", D("2021-01-04"))] == Decimal("1.2000000000")
    assert ("ALDER", D("2021-01-05")) not in got
    assert got[("BIRCH", D("2021-01-01"))] is None
    assert got[("CEDAR", D("2021-02-01"))] == Decimal("0E-10")


def test_company_nav_both_methods(ledger):
    m1 = {(r.fund_name, r.company_id, r.nav_date): r.company_nav
          for r in company_nav.company_nav_by_ownership(ledger["vals"], ledger["steps"]).collect()}
    assert m1 == {
        ("ALDER", "ASH", D("2021-01-02")): Decimal("45.00"),
        ("ALDER", "BAY", D("2021-01-02")): Decimal("90.00"),
        ("ALDER", "ASH", D("2021-01-05")): Decimal("400.00"),
        ("ALDER", "ASH", D("2021-01-07")): Decimal("0.00"),
        ("BIRCH", "BAY", D("2021-01-01")): None,
    }
    m2 = {(r.fund_name, r.company_id, r.nav_date): r.company_nav
          for r in company_nav.company_nav_by_allocation(ledger["vals"], ledger["scale"]).collect()}
    assert m2 == {
        ("ALDER", "ASH", D("2021-01-02")): Decimal("36.67"),
        ("ALDER", "BAY", D("2021-01-02")): Decimal("73.33"),
        ("ALDER", "ASH", D("2021-01-07")): None,
        ("BIRCH", "BAY", D("2021-01-01")): Decimal("30.00"),
    }
    both = company_nav.company_nav_comparison(ledger["vals"], ledger["steps"], ledger["scale"])
    assert {(r.fund_name, r.company_id, r.nav_date) for r in both.collect()} == {
        ("ALDER", "ASH", D("2021-01-02")),
        ("ALDER", "BAY", D("2021-01-02")),
        ("BIRCH", "BAY", D("2021-01-01")),
    }


def test_literal_method_one_pairs_every_prior_day(ledger):
    rows = company_nav.company_nav_by_ownership_all_prior(ledger["vals"], ledger["steps"])
    assert rows.count() == 13
    current = {(r.company_id, r.nav_date) for r in rows.collect() if r.is_current_company and r.fund_name == "ALDER"}
    assert current == {("ASH", D("2021-01-07")), ("BAY", D("2021-01-02"))}


def test_facts_from_shared_factors(ledger):
    facts = company_nav.company_facts(company_nav.company_factors(ledger["vals"], ledger["steps"], ledger["scale"]))
    alone = (company_nav.company_nav_by_ownership(ledger["vals"], ledger["steps"]), company_nav.company_nav_by_allocation(ledger["vals"], ledger["scale"]),
             company_nav.company_nav_comparison(ledger["vals"], ledger["steps"], ledger["scale"]))
    for shared, own in zip(facts, alone):
        assert shared.schema.names == own.schema.names and sorted(map(str, shared.collect())) == sorted(map(str, own.collect()))


def test_current_flag_and_keys(ledger):
    m1 = company_nav.company_nav_by_ownership(ledger["vals"], ledger["steps"]).collect()
    current = {(r.company_id, r.nav_date) for r in m1 if r.is_current_company and r.fund_name == "ALDER"}
    assert current == {("ASH", D("2021-01-07")), ("BAY", D("2021-01-02"))}
    import hashlib

    alder = [r for r in m1 if r.fund_name == "ALDER"][0]
    assert alder.fund_key == hashlib.md5(b"ALDER").hexdigest()
    assert alder.company_key in {hashlib.md5(b"ASH").hexdigest(), hashlib.md5(b"BAY").hexdigest()}


def test_fund_dimension_unknown_member(ledger):
    dim = ledger["dim_funds"].collect()
    unknown = [r for r in dim if r.fund_key == "_UNKNOWN"]
    assert len(unknown) == 1 and unknown[0].fund_name == "UNKNOWN" and unknown[0].fund_size_latest is None
    sizes = {r.fund_name: r.fund_size_latest for r in dim}
    assert sizes["ALDER"] == Decimal("1000.00")


def test_quarantine_splits_every_row_once(ledger):
    clean, bad = staging.split_fund_events(ledger["funds"])
    assert clean.count() + bad.count() == len(fixtures.FUND_ROWS)
    reasons = {tuple(r.reasons) for r in bad.collect()}
    assert ("bad_date",) in reasons and ("bad_type", "bad_amount") in reasons
