"""Our NAV in each portfolio company.

Method 1 scales a company valuation by our ownership of the holding fund;
Method 2 allocates the fund NAV over the fund's companies pro rata to their
valuations on dates with a published fund NAV.

The ownership as-of lookup never joins valuations to ownership on the fund
alone (a hot fund would put all its rows in one task). Instead the distinct
(fund, valuation date) pairs — bounded by funds x days — are matched to the
ownership step function with a carry-forward window, and the result is
equi-joined back to the valuations on (fund, date), a shuffle that spreads a
large fund over its dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.keys import calendar_date_key, surrogate_key
from fundlake.functions.money import MONEY, MONEY_TOTAL, RATIO, cap, ratio
from fundlake.operators.dimensions import flag_latest
from fundlake.operators.ownership import ownership_periods

_RUN = (Window.unboundedPreceding, Window.currentRow)


def asof_ownership(valuations: DataFrame, steps: DataFrame, match: str = "asof") -> DataFrame:
    """Ownership of each distinct (fund, valuation_date).

    ``match="asof"``: the latest ownership day on or before the date (the
    last commitment day's share carries on after it). ``match="exact"``:
    only dates inside the fund's commitment period, which have an ownership
    row on exactly that day. Dates before the first commitment get no row.
    Output: fund_name, valuation_date, asof_date, ownership_pct."""
    dates = valuations.select("fund_name", "valuation_date").distinct()
    probe = dates.select(
        "fund_name",
        F.col("valuation_date").alias("d"),
        F.lit(1).alias("kind"),
        F.lit(None).cast("struct<step_date:date,upto:date,pct:" + RATIO + ">").alias("step"),
    )
    marks = steps.select(
        "fund_name",
        F.col("step_date").alias("d"),
        F.lit(0).alias("kind"),
        F.struct(
            F.col("step_date"), F.col("upto"), F.col("ownership_pct").alias("pct")
        ).alias("step"),
    )
    # A step on the valuation day itself applies (kind 0 sorts first).
    w = Window.partitionBy("fund_name").orderBy("d", "kind").rowsBetween(*_RUN)
    carried = probe.unionByName(marks).withColumn(
        "cur", F.last("step", ignorenulls=True).over(w)
    ).filter((F.col("kind") == 1) & F.col("cur").isNotNull())
    if match == "exact":
        carried = carried.filter(F.col("d") <= F.col("cur.upto"))
    elif match != "asof":
        raise ValueError(f"unknown match {match!r}")
    return carried.select(
        "fund_name",
        F.col("d").alias("valuation_date"),
        F.least(F.col("d"), F.col("cur.upto")).alias("asof_date"),
        F.col("cur.pct").alias("ownership_pct"),
    )


def _keys(df: DataFrame, fallback: bool) -> DataFrame:
    """Hashes of names and ids: ownership and scale factors only have funds of
    the fund extract, so every fund and company that gets here is in its
    dimension. nav_date_key is a calendar range test. Hashes don't compress, so
    they are made after rows have moved between tasks."""
    return df.withColumns(
        {
            "fund_key": surrogate_key("fund_name"),
            "company_key": surrogate_key("company_id"),
            "nav_date_key": calendar_date_key("nav_date", fallback=fallback),
        }
    )


def _times(amount, pct):
    return (amount * pct).try_cast(MONEY)


def company_factors(valuations: DataFrame, steps: DataFrame, scale: DataFrame) -> DataFrame:
    """Valuations with what either method multiplies them by, the source of all three company facts.

    ``owned``, ``exact`` and ``allocated`` tell whether a row has a share as of its
    date, a share of exactly that date, and a published fund NAV; ``latest_<name>``
    marks a holding's latest row among these. Rows without any of them are left out.
    The rows move twice, once by date and once by holding, however many facts are made of them."""
    on = ["fund_name", "valuation_date"]
    own = asof_ownership(valuations, steps, "asof").withColumn("owned", F.lit(True))
    nav = scale.select("fund_name", F.col("nav_date").alias("valuation_date"), "scale_to_fund", F.lit(True).alias("allocated"))
    rows = valuations.join(own.join(nav, on, "full"), on).select(
        "fund_name", "company_id", "company_name", F.col("valuation_date").alias("nav_date"), "valuation_amount",
        "ownership_pct", "scale_to_fund", F.coalesce("owned", F.lit(False)).alias("owned"),
        F.coalesce(F.col("asof_date") == F.col("valuation_date"), F.lit(False)).alias("exact"),
        F.coalesce("allocated", F.lit(False)).alias("allocated"),
    )
    holding = ["fund_name", "company_id"]
    latest = lambda kind: F.col(kind) & (F.col("nav_date") == F.max(F.when(F.col(kind), F.col("nav_date"))).over(Window.partitionBy(*holding)))
    return rows.repartition(*holding).withColumns({f"latest_{kind}": latest(kind) for kind in ("owned", "exact", "allocated")})


def _ownership_fact(rows: DataFrame, limit: float = 1) -> DataFrame:
    rows = rows.withColumn("ownership_pct", cap(F.col("ownership_pct"), limit))
    return _keys(rows, True).select(
        "fund_key", "company_key", "nav_date_key", "fund_name", "company_id", "company_name", "nav_date", "ownership_pct",
        "valuation_amount", _times(F.col("valuation_amount"), F.col("ownership_pct")).alias("company_nav"), "is_current_company",
    )


def _allocation_fact(rows: DataFrame) -> DataFrame:
    return _keys(rows, True).select(
        "fund_key", "company_key", "nav_date_key", "fund_name", "company_id", "company_name", "nav_date", "scale_to_fund",
        "valuation_amount", _times(F.col("valuation_amount"), F.col("scale_to_fund")).alias("company_nav"), "is_current_company",
    )


def _comparison_fact(rows: DataFrame) -> DataFrame:
    return _keys(rows, False).select(
        "fund_key", "company_key", "nav_date_key", "fund_name", "company_id", "company_name", "nav_date", "ownership_pct",
        "valuation_amount", _times(F.col("valuation_amount"), F.col("ownership_pct")).alias("company_nav_m1"), "scale_to_fund",
        _times(F.col("valuation_amount"), F.col("scale_to_fund")).alias("company_nav_m2"), "is_current_company",
    )


def company_facts(factors: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Method 1, Method 2 and their comparison on exact dates, from :func:`company_factors`."""
    of_kind = lambda kind: factors.filter(kind).withColumn("is_current_company", F.col(f"latest_{kind}"))
    return _ownership_fact(of_kind("owned")), _allocation_fact(of_kind("allocated")), _comparison_fact(of_kind("exact"))


def company_nav_by_ownership(
    valuations: DataFrame, steps: DataFrame, limit: float = 1
) -> DataFrame:
    """Method 1: valuation x latest ownership on or before the date, capped
    at ``limit`` (NULL stays NULL), to cents; valuations before the fund's
    first commitment are dropped."""
    own = asof_ownership(valuations, steps, "asof")
    rows = valuations.join(own, ["fund_name", "valuation_date"]).select(
        "fund_name", "company_id", "company_name", F.col("valuation_date").alias("nav_date"), "ownership_pct", "valuation_amount",
    )
    return _ownership_fact(flag_latest(rows, ["fund_name", "company_id"], "nav_date", "is_current_company"), limit)


def company_nav_by_ownership_all_prior(valuations: DataFrame, steps: DataFrame, limit: float = 1) -> DataFrame:
    """Method 1 in its literal form: every valuation paired with every
    ownership day of its fund on or before the valuation date.

    Days with the same share travel as one period. Each distinct (fund,
    valuation date) gets the periods up to that date as an array, which is joined
    to the valuations on both columns, so that a large fund is spread over its
    dates. Periods become days after the last shuffle. The arrays are larger than
    planning assumes, so they are never broadcast."""
    date = F.col("valuation_date")
    periods = ownership_periods(steps).groupBy("fund_name").agg(
        F.collect_list(F.struct("step_date", "until", "ownership_pct")).alias("periods")
    )
    prior = valuations.select("fund_name", "valuation_date").distinct().join(periods, "fund_name").select(
        "fund_name", "valuation_date", F.filter("periods", lambda period: period["step_date"] <= date).alias("periods")
    )
    # A holding's latest valuation has prior days if any of its valuations has.
    rows = flag_latest(valuations.withColumn("nav_date", date), ["fund_name", "company_id"], "nav_date", "is_current_company")
    # Keys are made once for each valuation: after it has moved, before it becomes many rows.
    by_period = _keys(rows.join(prior.hint("merge"), ["fund_name", "valuation_date"]), True).withColumn("period", F.explode("periods")).withColumn(
        "ownership_pct", cap(F.col("period.ownership_pct"), limit)
    ).withColumn("company_nav", _times(F.col("valuation_amount"), F.col("ownership_pct")))
    return by_period.select(
        "fund_key", "company_key", "nav_date_key", "fund_name", "company_id", "company_name", "nav_date",
        F.explode(F.sequence("period.step_date", F.least("period.until", "nav_date"))).alias("asof_date"),
        "ownership_pct", "valuation_amount", "company_nav", "is_current_company",
    )


def fund_scale_factors(valuations: DataFrame, fund_nav: DataFrame) -> DataFrame:
    """Fund NAV / total company valuation per (fund, date) present in both
    inputs, to 10 places; NULL on a zero or NULL total or a NULL NAV."""
    totals = valuations.groupBy("fund_name", F.col("valuation_date").alias("nav_date")).agg(
        F.sum("valuation_amount").cast(MONEY_TOTAL).alias("total_valuation")
    )
    nav = fund_nav.select("fund_name", "nav_date", "nav")
    return totals.join(nav, ["fund_name", "nav_date"]).select(
        "fund_name",
        "nav_date",
        "nav",
        "total_valuation",
        ratio(F.col("nav"), F.col("total_valuation")).alias("scale_to_fund"),
    )


def company_nav_by_allocation(valuations: DataFrame, scale: DataFrame) -> DataFrame:
    """Method 2: valuation x the fund's scale factor on that date, to cents.
    Valuations on dates without a published fund NAV are dropped; rounding
    residue is not redistributed."""
    rows = valuations.join(
        scale.select("fund_name", F.col("nav_date").alias("valuation_date"), "scale_to_fund"),
        ["fund_name", "valuation_date"],
    ).select(
        "fund_name", "company_id", "company_name",
        F.col("valuation_date").alias("nav_date"),
        "scale_to_fund", "valuation_amount",
    )
    return _allocation_fact(flag_latest(rows, ["fund_name", "company_id"], "nav_date", "is_current_company"))


def company_nav_comparison(
    valuations: DataFrame,
    steps: DataFrame,
    scale: DataFrame,
    match: str = "exact",
) -> DataFrame:
    """Both methods side by side. Ownership is uncapped and matched on the
    exact date (``match="exact"``) or as of the date (``"asof"``); Method 2
    values are NULL where the fund has no published NAV that day; keys stay
    NULL on a miss."""
    own = asof_ownership(valuations, steps, match)
    rows = (
        valuations.join(own, ["fund_name", "valuation_date"])
        .join(
            scale.select("fund_name", F.col("nav_date").alias("valuation_date"), "scale_to_fund"),
            ["fund_name", "valuation_date"],
            "left",
        )
        .select(
            "fund_name", "company_id", "company_name",
            F.col("valuation_date").alias("nav_date"),
            "ownership_pct", "valuation_amount", "scale_to_fund",
        )
    )
    return _comparison_fact(flag_latest(rows, ["fund_name", "company_id"], "nav_date", "is_current_company"))


def allocate_exactly(valuations: DataFrame, fund_nav: DataFrame) -> DataFrame:
    """The fund NAV shared out by valuation so that whole cents add up to it.

    Each share is rounded down; the cents that are then missing go to the
    companies that lost most by it, the smaller id first among equals (largest
    remainders). All in whole cents, so nothing is rounded on the way. Dates
    without a NAV or with a zero total are left out, as are NULL valuations."""
    on = ["fund_name", "valuation_date"]
    rows = valuations.filter(F.col("valuation_amount").isNotNull())
    cents = lambda column, precision: (F.col(column) * 100).cast(f"decimal({precision},0)")
    whole = rows.groupBy(*on).agg((F.sum("valuation_amount") * 100).cast("decimal(28,0)").alias("total")).filter("total != 0")
    nav = fund_nav.filter(F.col("nav").isNotNull()).select("fund_name", F.col("nav_date").alias("valuation_date"), F.col("nav").alias("fund_nav"))
    product = cents("fund_nav", 19) * cents("valuation_amount", 18)
    # div drops the fraction; a negative share with one lies a cent further down.
    cut = F.expr("product div total").cast("decimal(19,0)")
    exact = F.expr("product % total")
    down = cut - F.when((exact != 0) & (F.signum(exact) != F.signum("total")), 1).otherwise(0)
    by_date = Window.partitionBy(*on)
    most_lost = by_date.orderBy(F.desc("lost"), "company_id")
    missing = cents("fund_nav", 19) - F.sum("down").over(by_date)
    return (
        rows.join(whole, on).join(nav, on)
        .withColumn("product", product).withColumn("down", down.cast("decimal(19,0)"))
        # What a share lost, as a part of the total, which all companies of the date have in common.
        .withColumn("lost", F.abs(F.when(F.col("down") == cut, exact).otherwise(exact + F.col("total"))))
        .withColumn("extra", (F.row_number().over(most_lost) <= missing).cast("int"))
        .select(
            "fund_name", "company_id", "company_name", F.col("valuation_date").alias("nav_date"), "valuation_amount", "fund_nav",
            ((F.col("down") + F.col("extra")) / 100).cast("decimal(38,2)").alias("company_nav"),
        )
    )
