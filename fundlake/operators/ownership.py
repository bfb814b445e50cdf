"""Our ownership share of each fund over its commitment period.

ownership(d) = commitments up to and including d / the fund's largest size.
Commitments are summed per day first; the running total is computed on that
sparse series (a per-fund window of at most one row per commitment day) and
only then expanded to days, each commitment day covering the days up to the
next one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.money import MONEY_TOTAL, ratio
from fundlake.functions.text import entity_name, is_blank

_RUN = (Window.unboundedPreceding, Window.currentRow)


def commitment_steps(commitments: DataFrame, sizes: DataFrame, as_of: str) -> DataFrame:
    """Ownership as a step function: one row per fund and commitment day
    with the share from that day on, and ``upto``, the fund's last
    commitment day. A fund without commitments gets one step on ``as_of``
    with share 0 (NULL when its size is NULL or 0)."""
    by_fund = Window.partitionBy("fund_name").orderBy("commitment_date")
    steps = commitments.select(
        "fund_name",
        F.col("commitment_date").alias("step_date"),
        F.sum("committed_amount").over(by_fund.rowsBetween(*_RUN)).cast(MONEY_TOTAL).alias("cumulative"),
        F.max("commitment_date").over(Window.partitionBy("fund_name")).alias("upto"),
    )
    without = sizes.select("fund_name").join(commitments.select("fund_name").distinct(), "fund_name", "left_anti")
    as_of_date = F.lit(as_of).cast("date")
    empty = without.select(
        "fund_name",
        as_of_date.alias("step_date"),
        F.lit(0).cast(MONEY_TOTAL).alias("cumulative"),
        as_of_date.alias("upto"),
    )
    return (
        steps.unionByName(empty)
        .join(sizes, "fund_name", "left")
        .withColumn("ownership_pct", ratio(F.col("cumulative"), F.col("fund_size_latest")))
    )


def ownership_periods(steps: DataFrame) -> DataFrame:
    """The steps with ``until``, the last day on which each one's share holds."""
    w = Window.partitionBy("fund_name").orderBy("step_date")
    return steps.withColumn("until", F.coalesce(F.date_sub(F.lead("step_date").over(w), 1), F.col("upto")))


def fund_ownership(steps: DataFrame) -> DataFrame:
    """One row per fund and day of its commitment period with the share."""
    return ownership_periods(steps).select(
        "fund_name",
        F.explode(F.sequence("step_date", "until")).alias("asof_date"),
        "ownership_pct",
    )


def commitment_spine(staged: DataFrame, as_of: str) -> DataFrame:
    """Every day from each fund's first to last commitment date; a fund
    without a dated commitment gets one row on ``as_of``."""
    funds = staged.filter(~is_blank("fund_name")).select(entity_name("fund_name").alias("fund_name"))
    commit = staged.filter(
        (F.col("transaction_type") == "COMMITMENT")
        & F.col("transaction_date").isNotNull()
        & ~is_blank("fund_name")
    )
    bounds = commit.groupBy(entity_name("fund_name").alias("fund_name")).agg(
        F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi")
    )
    as_of_date = F.lit(as_of).cast("date")
    all_funds = funds.distinct().join(bounds, "fund_name", "left")
    return all_funds.select(
        "fund_name",
        F.explode(
            F.sequence(F.coalesce("lo", as_of_date), F.coalesce("hi", as_of_date))
        ).alias("asof_date"),
    )


def ownership_as_of(steps: DataFrame, report_date: str) -> DataFrame:
    """Each fund's share on ``report_date``: its latest ownership day on or
    before it. Funds whose ownership starts later are absent."""
    rd = F.lit(report_date).cast("date")
    latest = (
        steps.filter(F.col("step_date") <= rd)
        .groupBy("fund_name")
        .agg(F.max(F.struct("step_date", "upto", "ownership_pct")).alias("s"))
    )
    return latest.select(
        "fund_name",
        rd.alias("report_date"),
        F.least(rd, F.col("s.upto")).alias("asof_date"),
        F.col("s.ownership_pct").alias("ownership_pct"),
    )


def ownership_out_of_range(ownership: DataFrame) -> DataFrame:
    """Fund-days whose non-NULL share is below 0 or above 1."""
    from fundlake.operators.quality import check_range

    return check_range(ownership, "ownership_pct", 0, 1)
