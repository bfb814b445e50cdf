"""Tables and streams in lasting places, and the reports built on histories."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundlake.operators import dimensions, reporting
from fundlake.plans import jobs
from fundlake.sources import sinks
from fundlake.sources.tables import FUND_RAW_SCHEMA, read_table
from fundlake.streaming.sources import read_stream

DAY = dt.date


@pytest.mark.parametrize("prefix", ["", "file://"])
def test_streams_read_folders_by_path_and_uri(spark, sf_small, tmp_path, prefix):
    raw = read_table(spark, sf_small, "fund_transactions")
    raw.repartition(3).write.parquet(f"{tmp_path}/fund_transactions.parquet")
    query = read_stream(spark, f"{prefix}{tmp_path}/fund_transactions.parquet", FUND_RAW_SCHEMA).writeStream.format(
        "parquet").option("checkpointLocation", f"{tmp_path}/ck").trigger(availableNow=True).start(f"{tmp_path}/out")
    query.awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out").count() == raw.count() > 0


@pytest.mark.parametrize("companies, fund, within", [
    # A small stake in large companies: a scale factor of 0.0000123457 is off by up to 5e-11.
    ([("600000000000.00", "7407420.00"), ("400000000000.00", "4938280.00")], "12345650.01", True),
    ([("600000000000.00", "7407420.00"), ("400000000000.00", "4938280.00")], "12345750.02", False),
    # At the limit exactly: 0.01 for two companies and 0.01 for their total.
    ([("99999996.00", "99999996.00"), ("100000004.00", "99999996.02")], "199999992.00", True),
    ([("99999996.00", "99999996.00"), ("100000003.99", "99999996.02")], "199999992.00", False),
])
def test_reconciliation_scales_with_the_companies(spark, companies, fund, within):
    rows = [("F", DAY(2024, 3, 31), *map(Decimal, company)) for company in companies]
    parts = spark.createDataFrame(rows, "fund_name string, nav_date date, valuation_amount decimal(18,2), company_nav decimal(28,2)")
    whole = spark.createDataFrame([("F", DAY(2024, 3, 31), Decimal(fund))], "fund_name string, nav_date date, nav decimal(28,2)")
    assert reporting.reconcile_allocation(parts, whole).first().reconciles is within


def test_published_table_is_replaced(spark, sf_small):
    first = jobs.publish_fund_nav(spark, sf_small).count()
    again = jobs.publish_fund_nav(spark, sf_small)
    assert again.count() == first == jobs.fund_nav(spark, sf_small).count()
    assert sinks.gold_path("r", "t", "prod") != sinks.gold_path("r", "t", "dev")


def test_history_ends_in_the_present_holdings(spark, sf_small):
    history = jobs.company_nav_history_by_sector(spark, sf_small).filter("quarter_end = '2026-06-30'").drop("quarter_end")
    present = jobs.portfolio_nav_by_sector(spark, sf_small).select(*history.columns)
    assert sorted(map(str, history.collect())) == sorted(map(str, present.collect()))


def test_bridge_adds_up(spark, sf_small):
    rows = jobs.fund_nav_bridge_by_quarter(spark, sf_small).collect()
    assert rows
    for r in rows:
        if r.revaluation is not None:
            assert r.opening_nav + r.called + r.distributed + r.revaluation == r.closing_nav


def test_fund_history(spark):
    rows = [("f ", DAY(2020, 1, 1), Decimal(5), "N/A", "US"), ("F", DAY(2020, 1, 1), Decimal(4), "Tech", None),
            ("F", DAY(2020, 2, 1), None, "", "US"), ("F", DAY(2020, 3, 1), Decimal(6), "Tech", "US")]
    staged = spark.createDataFrame(
        rows, "fund_name string, transaction_date date, fund_size decimal(18,2), sector string, country string"
    ).withColumn("region", F.lit(None).cast("string"))
    found = dimensions.dim_funds_history(staged).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, int(r.fund_size), r.sector, r.is_current) for r in found] == [
        (DAY(2020, 1, 1), DAY(2020, 3, 1), 5, "Tech", False), (DAY(2020, 3, 1), None, 6, "Tech", True)]


def test_fiscal_calendar(spark, sf_small):
    day = jobs.dim_date_fiscal(spark, sf_small).filter("date = '2021-03-31'").first()
    assert (day.fiscal_year, day.fiscal_quarter, day.is_fiscal_quarter_end) == (2020, 4, True)
    assert (day.fiscal_year_start_date, day.fiscal_year_end_date) == (DAY(2020, 4, 1), DAY(2021, 3, 31))
