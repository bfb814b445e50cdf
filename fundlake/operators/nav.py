"""Fund net asset value over time.

NAV on day d = the amount of the fund's latest valuation on or before d (the
*anchor*) plus the net flows on days from the anchor through d. A flow on
the anchor day counts (``same_day_flows=True``) or is taken as already in
the valuation (``False``).

NAV only changes on days with a valuation or a flow, so everything is
computed on that sparse *event series* — one row per fund and event day —
and expanded to days only where a report asks for days. The event series
needs one small shuffle by fund after daily pre-aggregation; each per-fund
window then holds at most one row per calendar day, whatever the volume of
the fund's raw events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.keys import CALENDAR_END, calendar_date_key, surrogate_key
from fundlake.functions.money import MONEY_TOTAL
from fundlake.functions.text import entity_name, is_blank
from fundlake.operators.staging import FLOW_TYPES

_RUN = (Window.unboundedPreceding, Window.currentRow)


def _valuation_rank() -> Column:
    """Smallest for the valuation that counts among those of a fund and day."""
    idx, amt = F.col("transaction_index"), F.col("transaction_amount")
    return F.struct(
        F.when(idx.isNull(), 1).otherwise(0).alias("k1"),
        (-idx).alias("k2"),
        F.when(amt.isNull(), 1).otherwise(0).alias("k3"),
        (-amt).alias("k4"),
        amt.alias("amount"),
    )


def fund_event_days(staged: DataFrame) -> DataFrame:
    """One row per (fund, day) with a valuation or a flow, in one pass.

    A single grouped aggregate over the staged ledger picks the day's
    valuation (highest index, then higher amount, NULL last) and sums its
    flows, so the ledger is scanned once and shuffled once (after map-side
    combining) instead of building valuations and flows separately and
    joining them. Columns: fund_name, nav_date, is_valuation,
    valuation_amount, net_flow (NULL on days without flows)."""
    t = F.col("transaction_type")
    rows = staged.filter(
        t.isin("VALUATION", *FLOW_TYPES) & F.col("transaction_date").isNotNull() & ~is_blank("fund_name")
    )
    is_val = t == "VALUATION"
    is_flow = t.isin(*FLOW_TYPES)
    amt, rank = F.col("transaction_amount"), _valuation_rank()
    days = rows.groupBy(
        entity_name("fund_name").alias("fund_name"), F.col("transaction_date").alias("nav_date")
    ).agg(
        F.min(F.when(is_val, rank)).alias("best"),
        F.count_if(is_val).alias("valuations"),
        F.count_if(is_flow).alias("flows"),
        F.sum(F.when(is_flow, amt)).alias("flow_sum"),
    )
    return days.select(
        "fund_name",
        "nav_date",
        F.when(F.col("valuations") > 0, F.lit(True)).alias("is_valuation"),
        F.col("best.amount").alias("valuation_amount"),
        F.when(F.col("flows") > 0, F.coalesce(F.col("flow_sum"), F.lit(0)).cast(MONEY_TOTAL)).alias("net_flow"),
    )


def nav_event_series(
    valuations: DataFrame,
    flows: DataFrame,
    end: str = CALENDAR_END,
    same_day_flows: bool = True,
) -> DataFrame:
    """NAV on every fund day with a valuation or a flow row, from the fund's
    first valuation through ``end``, from separately built valuations
    (fund_name, valuation_date, valuation_amount) and daily net flows
    (fund_name, flow_date, net_flow).

    Columns: fund_name, nav_date, valuation_date_anchor, valuation_amount,
    flows_cum_from_anchor, nav."""
    v = valuations.select(
        "fund_name",
        F.col("valuation_date").alias("nav_date"),
        F.lit(True).alias("is_valuation"),
        "valuation_amount",
    )
    f = flows.select("fund_name", F.col("flow_date").alias("nav_date"), "net_flow")
    days = v.join(f, ["fund_name", "nav_date"], "full")
    return series_from_days(days, end, same_day_flows)


def nav_series_from_ledger(staged: DataFrame, end: str = CALENDAR_END, same_day_flows: bool = True) -> DataFrame:
    """:func:`nav_event_series` straight from the staged fund ledger, using
    the one-pass :func:`fund_event_days`."""
    return series_from_days(fund_event_days(staged), end, same_day_flows)


def series_from_days(days: DataFrame, end: str = CALENDAR_END, same_day_flows: bool = True) -> DataFrame:
    """The NAV event series from per-day rows (fund_name, nav_date,
    is_valuation, valuation_amount, net_flow)."""
    end_date = F.lit(end).cast("date")
    days = days.filter(F.col("nav_date") <= end_date)
    by_fund = Window.partitionBy("fund_name").orderBy("nav_date").rowsBetween(*_RUN)
    # Carry the latest (date, amount) forward as one struct so a NULL amount
    # is carried as NULL rather than replaced by an older valuation's.
    anchored = days.withColumn(
        "anchor",
        F.last(
            F.when(
                F.col("is_valuation"),
                F.struct(
                    F.col("nav_date").alias("date"),
                    F.col("valuation_amount").alias("amount"),
                ),
            ),
            ignorenulls=True,
        ).over(by_fund),
    ).filter(F.col("anchor").isNotNull())

    flow = F.coalesce(F.col("net_flow"), F.lit(0))
    if not same_day_flows:
        flow = F.when(F.col("nav_date") == F.col("anchor.date"), F.lit(0)).otherwise(flow)
    by_anchor = (
        Window.partitionBy("fund_name", "anchor.date").orderBy("nav_date").rowsBetween(*_RUN)
    )
    return anchored.select(
        "fund_name",
        "nav_date",
        F.col("anchor.date").alias("valuation_date_anchor"),
        F.col("anchor.amount").alias("valuation_amount"),
        F.sum(flow).over(by_anchor).cast(MONEY_TOTAL).alias("flows_cum_from_anchor"),
    ).withColumn(
        "nav", (F.col("valuation_amount") + F.col("flows_cum_from_anchor")).cast(MONEY_TOTAL)
    )


def fund_nav_daily(series: DataFrame, end: str = CALENDAR_END) -> DataFrame:
    """Expand the event series to one row per fund and day through ``end``.

    Each event row covers the days up to the fund's next event day; the
    expansion is a per-row ``explode(sequence)``, so it needs no further
    shuffle or window over the dense rows. ``is_current`` marks the fund's
    last row (the ``end`` day)."""
    end_date = F.lit(end).cast("date")
    w = Window.partitionBy("fund_name").orderBy("nav_date")
    upto = F.coalesce(F.date_sub(F.lead("nav_date").over(w), 1), end_date)
    spans = series.withColumn("upto", upto)
    return spans.select(
        "fund_name",
        F.explode(F.sequence("nav_date", "upto")).alias("day"),
        "valuation_date_anchor",
        "valuation_amount",
        "flows_cum_from_anchor",
        "nav",
    ).select(
        "fund_name",
        F.col("day").alias("nav_date"),
        "valuation_date_anchor",
        "valuation_amount",
        "flows_cum_from_anchor",
        "nav",
        (F.col("day") == end_date).alias("is_current"),
    )


def fund_nav(series: DataFrame, with_keys: bool = True) -> DataFrame:
    """The published fund NAV: one row per distinct (fund, anchor, nav),
    dated on the first day it holds (NULL nav is one value).

    The first day of each value is always an event day, so reducing the
    sparse event series equals reducing the dense daily series. Keys are
    attached after the reduction: every fund here comes from the fund
    extract, so its dimension key is the hash of its name, and the calendar
    key is a range test."""
    reduced = series.groupBy("fund_name", "valuation_date_anchor", "nav").agg(
        F.min("nav_date").alias("nav_date")
    )
    if not with_keys:
        return reduced.select("fund_name", "nav_date", "valuation_date_anchor", "nav")
    return reduced.select(
        surrogate_key("fund_name").alias("fund_key"),
        calendar_date_key("nav_date").alias("nav_date_key"),
        calendar_date_key("valuation_date_anchor").alias("valuation_date_anchor_key"),
        "fund_name",
        "nav_date",
        "valuation_date_anchor",
        "nav",
    )


def fund_nav_on_transaction_dates(series: DataFrame) -> DataFrame:
    """NAV on every valuation or flow date on or after the first valuation."""
    return series.select("fund_name", "nav_date", "valuation_date_anchor", "nav")


def fund_nav_as_of(series: DataFrame, report_date: str) -> DataFrame:
    """Each fund's NAV on ``report_date``: the value of its last event day on
    or before it (NAV is constant between event days)."""
    rd = F.lit(report_date).cast("date")
    last = (
        series.filter(F.col("nav_date") <= rd)
        .groupBy("fund_name")
        .agg(F.max(F.struct("nav_date", "valuation_date_anchor", "nav")).alias("last"))
    )
    return last.select(
        "fund_name",
        rd.alias("report_date"),
        F.col("last.valuation_date_anchor").alias("valuation_date_anchor"),
        F.col("last.nav").alias("nav"),
    )


def _quarter_index(d):
    return F.year(d) * 4 + F.quarter(d) - 1


def _quarter_end(q):
    year = F.floor(q / 4).cast("int")
    month = (F.pmod(q, F.lit(4)) * 3 + 3).cast("int")
    return F.last_day(F.make_date(year, month, F.lit(1)))


def fund_nav_quarter_end(series: DataFrame, end: str) -> DataFrame:
    """NAV at every calendar quarter end from the fund's first valuation
    through ``end``: each event row emits the quarter ends inside its span."""
    end_date = F.lit(end).cast("date")
    w = Window.partitionBy("fund_name").orderBy("nav_date")
    spans = series.filter(F.col("nav_date") <= end_date).withColumn(
        "upto", F.coalesce(F.date_sub(F.lead("nav_date").over(w), 1), end_date)
    )
    spans = spans.withColumn("upto", F.least("upto", end_date))
    # Quarter ends inside [nav_date, upto]: from the end of nav_date's quarter
    # to the end of upto's quarter, less one when upto is not itself one.
    lo = _quarter_index(F.col("nav_date"))
    upto_q = _quarter_index(F.col("upto"))
    hi = upto_q - F.when(_quarter_end(upto_q) > F.col("upto"), 1).otherwise(0)
    return (
        spans.filter(hi >= lo)
        .select(
            "fund_name",
            F.explode(F.sequence(lo, hi)).alias("q"),
            "valuation_date_anchor",
            "nav",
        )
        .select(
            "fund_name",
            _quarter_end(F.col("q")).alias("quarter_end"),
            "valuation_date_anchor",
            "nav",
        )
    )


def fund_nav_restatements(staged: DataFrame, quarter_ends: DataFrame, end: str, days: int = 30) -> DataFrame:
    """Each quarter-end NAV beside the one known ``days`` days after it.

    ``staged`` is the fund ledger with ``received_at``, ``quarter_ends`` its
    :func:`fund_nav_quarter_end` through ``end``. A row counts from the first
    quarter end on that is not before its own date and at most ``days`` days
    before its arrival. Rows are summed per fund, day and that quarter before
    they are repeated for the later quarter ends, so what a fund and quarter
    end hold is bounded by the calendar, not by the fund's events."""
    t, end_date = F.col("transaction_type"), F.lit(end).cast("date")
    arrived = F.to_date(F.to_utc_timestamp("received_at", F.current_timezone()))
    known = _quarter_index(F.greatest(F.col("transaction_date"), F.date_sub(arrived, days)))
    last = _quarter_index(end_date) - F.when(_quarter_end(_quarter_index(end_date)) > end_date, 1).otherwise(0)
    rows = staged.filter(
        t.isin("VALUATION", *FLOW_TYPES) & F.col("transaction_date").isNotNull() & ~is_blank("fund_name")
    )
    day = F.datediff("transaction_date", F.lit("1970-01-01").cast("date"))
    parts = rows.groupBy(entity_name("fund_name").alias("fund_name"), day.alias("day"), known.alias("known")).agg(
        F.min(F.when(t == "VALUATION", _valuation_rank())).alias("best"),
        F.coalesce(F.sum(F.when(t.isin(*FLOW_TYPES), F.col("transaction_amount"))), F.lit(0)).alias("flow"),
    )
    at_quarter = parts.filter(F.col("known") <= last).withColumn("q", F.explode(F.sequence("known", last)))
    # The latest day with a valuation comes first, then the one that counts on it.
    anchor = F.min(F.when(F.col("best").isNotNull(), F.struct((-F.col("day")).alias("before"), "best")))
    reported = (
        at_quarter.withColumn("anchor", anchor.over(Window.partitionBy("fund_name", "q")))
        .filter(F.col("day") >= -F.col("anchor.before"))
        .groupBy("fund_name", "q")
        .agg(F.min("anchor").alias("anchor"), F.sum("flow").alias("flows"))
        .select(
            "fund_name",
            _quarter_end(F.col("q")).alias("quarter_end"),
            F.date_add(F.lit("1970-01-01").cast("date"), -F.col("anchor.before")).alias("reported_anchor"),
            (F.col("anchor.best.amount") + F.col("flows")).cast(MONEY_TOTAL).alias("reported_nav"),
        )
    )
    return quarter_ends.join(reported, ["fund_name", "quarter_end"], "left").select(
        "fund_name", "quarter_end", "reported_anchor", "reported_nav", "valuation_date_anchor", "nav",
        (F.col("nav") - F.col("reported_nav")).alias("restatement"),
        (~F.col("nav").eqNullSafe(F.col("reported_nav"))).alias("is_restated"),
    )
