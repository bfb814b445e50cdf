"""Returns, restated NAVs, name masters and relationship checks.

Small rows are made up for the tests; stored tables are compared with a
plainer computation."""

from __future__ import annotations

import unicodedata
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from fundlake.operators import names, nav, returns, staging
from fundlake.plans import jobs
from fundlake.sources.tables import read_table


def test_internal_rate():
    rate = lambda *flows: returns.internal_rate(*np.array(flows, float).T)
    assert abs(rate((1, -100), (0, 110)) - 0.1) < 1e-9
    assert rate((1, 100), (0, 10)) is None and returns.internal_rate(np.empty(0), np.empty(0)) is None
    # Worth nothing at 10%, 20% and 50%: the smallest counts.
    x = np.poly([1.1, 1.2, 1.5])
    assert abs(rate(*zip((3, 2, 1, 0), x)) - 0.1) < 1e-7


def test_fund_irr(spark, sf_small):
    found = {r.fund_name: r for r in jobs.fund_irr(spark, sf_small).collect()}
    flows = {}
    for r in jobs.daily_net_flows(spark, sf_small).collect():
        flows.setdefault(r.fund_name, []).append(r)
    assert any(r.irr is not None for r in found.values())
    for fund, r in found.items():
        if r.irr is not None:
            parts = [(-float(f.net_flow), (r.report_date - f.flow_date).days / 365) for f in flows[fund] if f.flow_date <= r.report_date]
            parts.append((float(r.nav), 0.0))
            grown = [flow * (1 + r.irr) ** years for flow, years in parts]
            assert abs(sum(grown)) <= 1e-7 * sum(map(abs, grown))


def test_restatements_equal_quarter_ends_of_known_rows(spark, sf_small):
    found = jobs.fund_nav_restatements(spark, sf_small).cache()
    assert found.filter("is_restated").count() > 0
    assert found.count() == jobs.fund_nav_quarter_end(spark, sf_small).count()
    raw = read_table(spark, sf_small, "fund_transactions")
    for day in ("2019-12-31", "2023-06-30", "2026-06-30"):
        known = raw.filter(F.to_date("received_at") <= F.date_add(F.lit(day).cast("date"), 30))
        series = nav.nav_series_from_ledger(staging.stage_fund_events(known))
        want = nav.fund_nav_quarter_end(series, "2026-06-30").filter(F.col("quarter_end") == day)
        have = found.filter((F.col("quarter_end") == day) & F.col("reported_anchor").isNotNull())
        assert Counter(map(tuple, have.select("fund_name", "reported_anchor", "reported_nav").collect())) == Counter(
            map(tuple, want.select("fund_name", "valuation_date_anchor", "nav").collect())
        )


def test_name_masters(spark):
    rows = [
        "Café  One", " café one\t", "CAFÉ ONE", "CAFÉ ONE", unicodedata.normalize("NFD", "Café One"), None, " ", "\u3000", "b", "B ", "b\t", "\tb",
    ]
    found = {r.fund_name: r for r in names.conform_fund_names(spark.createDataFrame([(r,) for r in rows], "fund_name string")).collect()}
    assert set(found) == {unicodedata.normalize("NFD", "CAFÉ ONE"), "CAFÉ  ONE", "CAFÉ ONE\t", "CAFÉ ONE", "B", "B\t", "\tB"}
    cafe = unicodedata.normalize("NFC", "CAFÉ ONE")
    assert all(r.match_key == cafe and r.master_name == "CAFÉ ONE" for name, r in found.items() if name[0] == "C")
    assert found["B"].rows == 2 and found["\tB"].master_name == "B" and [r.is_master for r in found.values()].count(True) == 2
