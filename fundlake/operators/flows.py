"""Daily cash-flow and commitment aggregates per fund.

All are grouped sums with map-side partial aggregation; the daily grain
bounds every later per-fund window by the number of calendar days, however
many events a fund has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.money import MONEY_TOTAL
from fundlake.functions.text import entity_name, is_blank
from fundlake.operators.staging import FLOW_TYPES


def _daily_sum(staged: DataFrame, types: tuple[str, ...], date_name: str, amount_name: str) -> DataFrame:
    rows = staged.filter(
        F.col("transaction_type").isin(*types)
        & F.col("transaction_date").isNotNull()
        & ~is_blank("fund_name")
    )
    return rows.groupBy(
        entity_name("fund_name").alias("fund_name"),
        F.col("transaction_date").alias(date_name),
    ).agg(
        F.coalesce(F.sum("transaction_amount"), F.lit(0)).cast(MONEY_TOTAL).alias(amount_name)
    )


def daily_net_flows(staged: DataFrame) -> DataFrame:
    """Calls plus distributions per fund and day, signed as delivered."""
    return _daily_sum(staged, FLOW_TYPES, "flow_date", "net_flow")


def daily_commitments(staged: DataFrame) -> DataFrame:
    """Commitments per fund and day."""
    return _daily_sum(staged, ("COMMITMENT",), "commitment_date", "committed_amount")


def fund_size_latest(staged: DataFrame) -> DataFrame:
    """One size per fund: the largest size on any of its rows."""
    return (
        staged.filter(~is_blank("fund_name"))
        .groupBy(entity_name("fund_name").alias("fund_name"))
        .agg(F.max("fund_size").alias("fund_size_latest"))
    )


def fund_cash_flow_summary(staged: DataFrame) -> DataFrame:
    """Per fund: committed, called and distributed totals, first and last
    event date and the event count (all rows, unknown types included)."""
    t = F.col("transaction_type")
    amt = F.col("transaction_amount")

    def total(kind: str):
        return F.coalesce(F.sum(F.when(t == kind, amt)), F.lit(0)).cast(MONEY_TOTAL)

    return (
        staged.filter(~is_blank("fund_name"))
        .groupBy(entity_name("fund_name").alias("fund_name"))
        .agg(
            total("COMMITMENT").alias("committed"),
            total("CALL").alias("called"),
            total("DISTRIBUTION").alias("distributed"),
            F.min("transaction_date").alias("first_event_date"),
            F.max("transaction_date").alias("last_event_date"),
            F.count(F.lit(1)).alias("events"),
        )
    )
