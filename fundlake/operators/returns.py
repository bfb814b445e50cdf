"""Investor returns: each fund's annual internal rate of return.

Calls, distributions and NAV are summed per fund and day by Spark; a fund's
cash flows are then at most one per calendar day, however many events it has,
and its rate is searched for within one Arrow group."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rates are searched for between these two.
LOWEST, HIGHEST = -0.99, 10.0


def internal_rate(years: np.ndarray, flows: np.ndarray) -> float | None:
    """The smallest rate at which the flows are worth nothing together.

    ``years`` lie between each flow and the report. None unless the flows'
    worth has opposite signs at the two ends of the search. Gains and losses
    each only grow with the rate, so an interval in which the ones always
    outweigh the others is skipped; the first change of sign in the rest wins."""
    gains, losses = np.maximum(flows, 0), np.maximum(-flows, 0)

    def worth(rate: float) -> tuple[float, float]:
        growth = (1 + rate) ** years
        return float(gains @ growth), float(losses @ growth)

    def sign(at: tuple[float, float]) -> int:
        return (at[0] > at[1]) - (at[0] < at[1])

    waiting = [(LOWEST, worth(LOWEST), HIGHEST, worth(HIGHEST))]
    if sign(waiting[0][1]) * sign(waiting[0][3]) >= 0:
        return None
    while waiting:
        low, at_low, high, at_high = waiting.pop()
        if at_low[0] > at_high[1] or at_high[0] < at_low[1]:
            continue
        middle = (low + high) / 2
        if high - low < 1e-9 and sign(at_low) * sign(at_high) > 0:
            continue
        if high - low < 1e-13 or middle in (low, high):
            return middle
        at_middle = worth(middle)
        waiting += [(middle, at_middle, high, at_high), (low, at_low, middle, at_middle)]
    return None


def fund_irr(nav_as_of: DataFrame, net_flows: DataFrame) -> DataFrame:
    """One row per fund of ``nav_as_of`` with its rate of return on the report date.

    Calls cost and distributions pay, so daily net flows count with the
    opposite sign; the NAV counts as if it were paid out on the report date.
    A fund without NAV has no rate."""

    def rate(fund: pd.DataFrame) -> pd.DataFrame:
        found = internal_rate(fund["days"].to_numpy() / 365, fund["flow"].to_numpy())
        return pd.DataFrame({"fund_name": fund["fund_name"].iloc[:1], "irr": [np.nan if found is None else found]})

    reported = nav_as_of.filter(F.col("nav").isNotNull())
    flows = net_flows.join(reported.select("fund_name", "report_date"), "fund_name").filter("flow_date <= report_date").select(
        "fund_name", F.datediff("report_date", "flow_date").alias("days"), (-F.col("net_flow")).cast("double").alias("flow")
    ).union(reported.select("fund_name", F.lit(0), F.col("nav").cast("double")))
    rates = flows.groupBy("fund_name").applyInPandas(rate, "fund_name string, irr double")
    return nav_as_of.join(rates, "fund_name", "left").select(
        "fund_name", "report_date", "nav", F.when(~F.isnan("irr"), F.col("irr")).alias("irr")
    )
