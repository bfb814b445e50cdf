"""Funds with a large part of all rows, and rows that grouping can't combine."""

from __future__ import annotations

from pyspark.sql import functions as F

from fundlake.operators import dimensions, names, valuations
from fundlake.sources.tables import COMPANY_COLUMNS
from fundlake.streaming import enrich


def test_rows_of_a_frequent_fund_are_shared_out(spark):
    rows = spark.range(4000).select(
        F.when(F.col("id") < 1500, " Big fund").when(F.col("id") < 3990, F.concat(F.lit("F"), F.col("id").cast("string"))).alias("fund_name"), "id")
    masters = names.conform_fund_names(rows)
    frequent = dimensions.frequent_names(masters, "fund_name", "rows")
    assert [r[0] for r in frequent.collect()] == ["BIG FUND"]
    dealt, copies = dimensions.share_out(rows, F.upper(F.trim("fund_name")), masters.select("fund_name"), "fund_name", frequent)
    assert dealt.groupBy("_name", "_share").count().agg(F.max("count")).first()[0] < 100
    assert copies.count() == 2490 + dimensions.SHARES
    found = names.with_master_names(rows, masters)
    assert found.columns == rows.columns
    assert found.count() == 3990 and found.filter("fund_name = 'BIG FUND'").count() == 1500


def _sorted_before_moving(df) -> bool:
    """Whether the plan combines rows, which needs sorting, below its last shuffle."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return "Aggregate" in plan[plan.rindex("Exchange"):]


def test_single_rows_are_not_sorted_before_they_move(spark):
    staged = spark.createDataFrame(
        [("F", "1", "One", "VALUATION", "2024-01-01", 5), ("F", "1", "One", "VALUATION", "2024-01-01", 7)],
        "fund_name string, company_id string, company_name string, transaction_type string, day string, amount int",
    ).selectExpr("*", "date(day) as transaction_date", "cast(null as decimal(18,6)) as transaction_index", "cast(amount as decimal(18,2)) as transaction_amount")
    found = valuations.company_valuations(staged)
    assert not _sorted_before_moving(found)
    assert [int(row.valuation_amount) for row in found.collect()] == [7]


def test_frequent_names_keep_their_keys_in_lookups(spark):
    raw = spark.createDataFrame(
        [(name, company) for name in (" f", "F", "G", None, " ") for company in ("1", "2", None)], "fund_name string, company_id string")
    raw = raw.select(*(F.col(c) if c in raw.columns else F.lit(None).cast("string").alias(c) for c in COMPANY_COLUMNS),
                     F.lit("2024-01-01").cast("timestamp").alias("received_at"))
    funds = spark.createDataFrame([("_UNKNOWN", "UNKNOWN"), ("kf", "F")], "fund_key string, fund_name string")
    companies = spark.createDataFrame([("k1", "1"), ("k2", "2")], "company_key string, company_id string")
    frequent = [spark.createDataFrame([(name,)], "_frequent string") for name in ("F", "1")]
    found = enrich.enrich_company_events(raw, funds, companies, *frequent).select("fund_key", "company_key").collect()
    assert sorted(map(tuple, found)) == sorted(
        (fund, company) for fund in ("kf", "kf", "_UNKNOWN", "_UNKNOWN", "_UNKNOWN") for company in ("k1", "k2", "_UNKNOWN"))
