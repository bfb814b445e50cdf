"""Capital calls and distributions to expect, from how all funds behaved at the same age."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.money import MONEY_TOTAL
from fundlake.functions.text import entity_name


def _quarter(date: Column) -> Column:
    """Calendar quarters counted from year 0."""
    return F.year(date) * 4 + F.quarter(date) - 1


def _quarter_end(quarter: Column) -> Column:
    return F.last_day(F.make_date(F.floor(quarter / 4).cast("int"), (quarter % 4 * 3 + 3).cast("int"), F.lit(1)))


def forecast_cash_flows(events: DataFrame, until: str, quarters: int = 8) -> DataFrame:
    """Calls and distributions of each fund in each of the ``quarters`` after the one of ``until``.

    A fund's age is the number of quarters since its first commitment. At each
    age, all funds together called and distributed some part of what was
    committed to those that have reached it; a fund is expected to do the same with its own
    commitments. Ages that no fund has reached yet give NULL. Funds without
    positive commitments neither count nor get a forecast. Events after ``until``
    or without a date are left out.

    Events are summed by fund and quarter first; all that follows grows with the
    number of funds, not with that of events."""
    last = F.lit(until).cast("date")
    amount = lambda kind: F.sum(F.when(F.col("transaction_type") == kind, F.col("transaction_amount")))
    per_quarter = (
        events.filter(F.col("transaction_date") <= last)
        .groupBy(entity_name("fund_name").alias("fund_name"), _quarter(F.col("transaction_date")).alias("quarter"))
        .agg(amount("COMMITMENT").alias("committed"), amount("CALL").alias("called"), amount("DISTRIBUTION").alias("distributed"),
             F.count_if(F.col("transaction_type") == "COMMITMENT").alias("commitments"))
    )
    funds = per_quarter.groupBy("fund_name").agg(
        F.sum("committed").cast(MONEY_TOTAL).alias("committed"), F.min(F.when(F.col("commitments") > 0, F.col("quarter"))).alias("born")
    ).filter("committed > 0")
    age = F.col("quarter") - F.col("born")
    flows = per_quarter.drop("committed").join(funds, "fund_name").filter(age >= 0).groupBy(age.alias("age")).agg(
        F.sum("called").alias("called"), F.sum("distributed").alias("distributed"))
    reached = funds.select("committed", F.explode(F.sequence(F.lit(0), _quarter(last) - F.col("born"))).alias("age")).groupBy("age").agg(
        F.sum("committed").cast("double").alias("base"))
    part = lambda total: F.coalesce(F.col(total).cast("double"), F.lit(0.0)) / F.col("base")
    rates = reached.join(flows, "age", "left").select("age", part("called").alias("call_rate"), part("distributed").alias("distribution_rate"))
    ahead = funds.withColumn("quarter", F.explode(F.sequence(_quarter(last) + 1, _quarter(last) + quarters)))
    share = lambda rate: F.col("committed").cast("double") * F.col(rate)
    return ahead.withColumn("age", age).join(rates, "age", "left").select(
        "fund_name", _quarter_end(F.col("quarter")).alias("quarter_end"), "age", "committed",
        share("call_rate").alias("expected_called"), share("distribution_rate").alias("expected_distributed"),
    )
