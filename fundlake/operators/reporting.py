"""Portfolio reports built on the company and fund NAV facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.money import MONEY_TOTAL
from fundlake.functions.keys import UNKNOWN_KEY
from fundlake.functions.text import entity_name, is_blank


def current_company_holdings(method_one: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Latest Method 1 row of every (fund, company) with the company's
    sector and geography from the company dimension."""
    attrs = dim_company.filter(F.col("company_key") != UNKNOWN_KEY).select(
        "company_id", "sector", "country", "region"
    )
    return (
        method_one.filter(F.col("is_current_company"))
        .select("fund_name", "company_id", "company_name", "nav_date", "ownership_pct", "company_nav")
        .join(attrs, "company_id", "left")
        .select(
            "fund_name", "company_id", "company_name", "nav_date", "ownership_pct",
            "company_nav", "sector", "country", "region",
        )
    )


def _sum_or_null(c: str):
    return F.sum(c).cast(MONEY_TOTAL)


def company_exposure(holdings: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Current look-through NAV per company summed over the funds holding it."""
    names = dim_company.filter(F.col("company_key") != UNKNOWN_KEY).select("company_id", "company_name")
    return (
        holdings.groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("funds"), _sum_or_null("company_nav").alias("company_nav"))
        .join(names, "company_id", "left")
        .select("company_id", "company_name", "funds", "company_nav")
    )


def portfolio_nav_by(holdings: DataFrame, column: str) -> DataFrame:
    """Holdings count and summed current NAV per value of ``column`` (NULL
    is its own group)."""
    return holdings.groupBy(column).agg(
        F.count(F.lit(1)).alias("holdings"), _sum_or_null("company_nav").alias("company_nav")
    )


def conform_column(df: DataFrame, column: str, aliases: DataFrame) -> DataFrame:
    """Replace spellings with their canonical value through an alias table
    (exact, case-sensitive match); unmatched values stay, NULL stays NULL.
    The alias table is keyed by spelling, so the lookup is a left equi-join
    that adaptive execution broadcasts once it has measured the table."""
    a = aliases.select(F.col("alias").alias("_alias"), F.col("canonical").alias("_canon"))
    joined = df.join(a, df[column] == a["_alias"], "left")
    return joined.withColumn(
        column, F.when(F.col("_alias").isNotNull(), F.col("_canon")).otherwise(F.col(column))
    ).drop("_alias", "_canon")


def fund_nav_by_region(nav_as_of: DataFrame, dim_funds: DataFrame) -> DataFrame:
    """Total fund NAV on the report date per fund region."""
    regions = dim_funds.filter(F.col("fund_key") != UNKNOWN_KEY).select("fund_name", "region")
    return (
        nav_as_of.join(regions, "fund_name", "left")
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("funds"), _sum_or_null("nav").alias("nav"))
    )


def reconcile_allocation(method_two: DataFrame, fund_nav: DataFrame) -> DataFrame:
    """Per fund and date of Method 2: allocated total against fund NAV,
    within 0.005 per company plus 5e-11 of the companies' total valuation.

    That is the most that rounding to cents and to 10 places of the scale factor can cause."""
    allocated = method_two.groupBy("fund_name", "nav_date").agg(
        F.count(F.lit(1)).alias("companies"), _sum_or_null("company_nav").alias("allocated_nav"),
        F.coalesce(F.sum("valuation_amount"), F.lit(0)).alias("total"),
    )
    nav = fund_nav.select("fund_name", "nav_date", F.col("nav").cast(MONEY_TOTAL).alias("fund_nav"))
    diff = (F.col("allocated_nav") - F.col("fund_nav")).cast("decimal(29,2)")
    # Both sides times 2e10, so that no decimal is rounded.
    within = F.abs(F.col("difference")) * F.lit(20_000_000_000) <= F.lit(100_000_000) * F.col("companies") + F.abs("total")
    return (
        allocated.join(nav, ["fund_name", "nav_date"], "left")
        .withColumn("difference", diff)
        .withColumn("reconciles", within)
        .select("fund_name", "nav_date", "companies", "allocated_nav", "fund_nav", "difference", "reconciles")
    )


def dropped_company_valuations(valuations: DataFrame, method_one: DataFrame, method_two: DataFrame) -> DataFrame:
    """Valuations missing from at least one company NAV method."""
    keys = ["fund_name", "company_id", "valuation_date"]
    m1 = method_one.select("fund_name", "company_id", F.col("nav_date").alias("valuation_date"), F.lit(True).alias("in_method_1"))
    m2 = method_two.select("fund_name", "company_id", F.col("nav_date").alias("valuation_date"), F.lit(True).alias("in_method_2"))
    return (
        valuations.join(m1, keys, "left")
        .join(m2, keys, "left")
        .select(
            *keys,
            "valuation_amount",
            F.coalesce("in_method_1", F.lit(False)).alias("in_method_1"),
            F.coalesce("in_method_2", F.lit(False)).alias("in_method_2"),
        )
        .filter(~(F.col("in_method_1") & F.col("in_method_2")))
    )


def fact_grain_duplicates(fact: DataFrame, keys: tuple[str, ...] = ("fund_key", "company_key", "nav_date_key")) -> DataFrame:
    """Key combinations occurring more than once in a fact."""
    return fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def company_rows_without_fund(staged_companies: DataFrame, dim_funds: DataFrame) -> DataFrame:
    """Funds named in the company extract that the fund dimension lacks."""
    known = dim_funds.filter(F.col("fund_key") != UNKNOWN_KEY).select("fund_name")
    rows = staged_companies.filter(~is_blank("fund_name")).select(
        entity_name("fund_name").alias("fund_name"),
        F.when(~is_blank("company_id"), entity_name("company_id")).alias("company"),
    )
    return (
        rows.groupBy("fund_name", "company").agg(F.count(F.lit(1)).alias("rows"))
        .join(known, "fund_name", "left_anti")
        .groupBy("fund_name")
        .agg(F.sum("rows").alias("rows"), F.count("company").alias("companies"))
    )


def conform_values(counted: DataFrame, column: str, aliases: DataFrame) -> DataFrame:
    """Each distinct value with its canonical spelling (itself when the
    alias table lacks it; NULL for unknown-like aliases) and whether an
    alias row matched."""
    a = aliases.select(F.col("alias").alias("_alias"), F.col("canonical").alias("_canon"))
    joined = counted.join(a, counted[column] == a["_alias"], "left")
    matched = F.col("_alias").isNotNull()
    return joined.select(
        column,
        F.when(matched, F.col("_canon")).otherwise(F.col(column)).alias(f"canonical_{column}"),
        matched.alias("matched"),
        *[c for c in counted.columns if c != column],
    )


def fund_performance_multiples(staged_funds: DataFrame, nav_as_of: DataFrame, report_date: str) -> DataFrame:
    """Investor performance multiples per fund on ``report_date``.

    committed, paid_in (calls) and distributed (distributions, turned
    positive: the extracts deliver them as negative amounts) are summed over
    events dated on or before the report date; nav is the fund's NAV that
    day. unfunded = committed - paid_in; DPI = distributed / paid_in,
    RVPI = nav / paid_in, TVPI = (distributed + nav) / paid_in, each to 10
    places and NULL when paid_in is 0 or a part is NULL. One grouped pass
    over the ledger, then a join with the per-fund NAV (one row per fund)."""
    from fundlake.functions.money import ratio
    from fundlake.functions.text import entity_name, is_blank

    t = F.col("transaction_type")
    amt = F.col("transaction_amount")
    rd = F.lit(report_date).cast("date")
    rows = staged_funds.filter(
        ~is_blank("fund_name")
        & F.col("transaction_date").isNotNull()
        & (F.col("transaction_date") <= rd)
        & t.isin("COMMITMENT", "CALL", "DISTRIBUTION", "VALUATION")
    )

    def total(kind: str):
        return F.coalesce(F.sum(F.when(t == kind, amt)), F.lit(0)).cast(MONEY_TOTAL)

    sums = rows.groupBy(entity_name("fund_name").alias("fund_name")).agg(
        total("COMMITMENT").alias("committed"),
        total("CALL").alias("paid_in"),
        (-total("DISTRIBUTION")).cast(MONEY_TOTAL).alias("distributed"),
    )
    out = sums.join(nav_as_of.select("fund_name", "nav"), "fund_name", "left")
    paid = F.col("paid_in")
    return out.select(
        "fund_name",
        rd.alias("report_date"),
        "committed",
        "paid_in",
        (F.col("committed") - paid).cast("decimal(29,2)").alias("unfunded"),
        "distributed",
        "nav",
        ratio(F.col("distributed"), paid).alias("dpi"),
        ratio(F.col("nav"), paid).alias("rvpi"),
        ratio(F.col("distributed") + F.col("nav"), paid).alias("tvpi"),
    )


def fund_cash_flow_by_quarter(staged_funds: DataFrame) -> DataFrame:
    """Commitment pacing: per fund and calendar quarter, from the quarter of
    its first dated commitment, call or distribution to that of its last
    (quiet quarters included), the quarter's committed, called and
    distributed amounts (distributions as delivered, normally negative),
    their running totals and paid_in_ratio = cumulative called /
    cumulative committed (10 places, NULL when nothing is committed).

    Amounts are summed per (fund, quarter) with map-side combining first;
    the running totals are a per-fund window over at most one row per
    quarter."""
    from pyspark.sql import Window

    from fundlake.functions.money import ratio
    from fundlake.functions.text import entity_name, is_blank

    t = F.col("transaction_type")
    amt = F.col("transaction_amount")
    d = F.col("transaction_date")
    rows = staged_funds.filter(
        ~is_blank("fund_name") & d.isNotNull() & t.isin("COMMITMENT", "CALL", "DISTRIBUTION")
    )
    q_index = F.year(d) * 4 + F.quarter(d) - 1

    def total(kind: str):
        return F.coalesce(F.sum(F.when(t == kind, amt)), F.lit(0)).cast(MONEY_TOTAL)

    quarters = rows.groupBy(entity_name("fund_name").alias("fund_name"), q_index.alias("q")).agg(
        total("COMMITMENT").alias("committed"),
        total("CALL").alias("called"),
        total("DISTRIBUTION").alias("distributed"),
    )
    spans = quarters.groupBy("fund_name").agg(F.min("q").alias("lo"), F.max("q").alias("hi"))
    grid = spans.select("fund_name", F.explode(F.sequence("lo", "hi")).alias("q"))
    zero = F.lit(0).cast(MONEY_TOTAL)
    filled = grid.join(quarters, ["fund_name", "q"], "left").select(
        "fund_name",
        "q",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("committed", "called", "distributed")],
    )
    running = Window.partitionBy("fund_name").orderBy("q").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    quarter_end = F.last_day(
        F.make_date(F.floor(F.col("q") / 4).cast("int"), (F.pmod(F.col("q"), F.lit(4)) * 3 + 3).cast("int"), F.lit(1))
    )
    out = filled.select(
        "fund_name",
        quarter_end.alias("quarter_end"),
        "committed",
        "called",
        "distributed",
        F.sum("committed").over(running).cast(MONEY_TOTAL).alias("cumulative_committed"),
        F.sum("called").over(running).cast(MONEY_TOTAL).alias("cumulative_called"),
        F.sum("distributed").over(running).cast(MONEY_TOTAL).alias("cumulative_distributed"),
    )
    return out.withColumn("paid_in_ratio", ratio(F.col("cumulative_called"), F.col("cumulative_committed")))


def fund_nav_by_quarter_and_region(quarter_nav: DataFrame, dim_funds: DataFrame) -> DataFrame:
    """Quarterly allocation view: per quarter end and fund region (as held
    in the fund dimension; NULL is its own group), the number of funds with
    a NAV that quarter and their summed non-NULL NAV."""
    regions = dim_funds.filter(F.col("fund_key") != UNKNOWN_KEY).select("fund_name", "region")
    return (
        quarter_nav.join(regions, "fund_name", "left")
        .groupBy("quarter_end", "region")
        .agg(F.count(F.lit(1)).alias("funds"), _sum_or_null("nav").alias("nav"))
    )


def _quarter_close(day):
    return F.last_day(F.add_months(F.trunc(day, "quarter"), 2))


def company_nav_history_by(method_one: DataFrame, dim_company: DataFrame, column: str, end: str) -> DataFrame:
    """Holdings and summed Method 1 NAV per value of ``column`` at every quarter end.

    Each holding counts with its latest row from the quarter end on or after
    that row's date until the one before its next row takes over."""
    from pyspark.sql import Window

    rows = method_one.select("fund_name", "company_id", "nav_date", "company_nav").repartition("fund_name", "company_id")
    following = F.lead("nav_date").over(Window.partitionBy("fund_name", "company_id").orderBy("nav_date"))
    first = _quarter_close(F.col("nav_date"))
    # The last quarter end before the next row, or the last one of the report.
    last = F.coalesce(F.add_months(_quarter_close(following), -3), F.lit(end).cast("date"))
    spans = rows.withColumns({"first": first, "last": F.least(F.last_day(last), F.lit(end).cast("date"))})
    quarters = spans.filter("first <= last").select(
        "company_id", "company_nav", F.explode(F.expr("sequence(trunc(first, 'MM'), last, interval 3 months)")).alias("month")
    )
    per_company = quarters.groupBy("company_id", F.last_day("month").alias("quarter_end")).agg(
        F.count(F.lit(1)).alias("holdings"), F.sum("company_nav").alias("company_nav")
    )
    attributes = dim_company.filter(F.col("company_key") != UNKNOWN_KEY).select("company_id", column)
    return per_company.join(attributes, "company_id", "left").groupBy("quarter_end", column).agg(
        F.sum("holdings").alias("holdings"), _sum_or_null("company_nav").alias("company_nav")
    )


def fund_nav_bridge_by_quarter(quarter_ends: DataFrame, staged_funds: DataFrame) -> DataFrame:
    """Opening NAV, calls, distributions, revaluation and closing NAV of each quarter."""
    kind, amount = F.col("transaction_type"), F.col("transaction_amount")
    flows = staged_funds.filter(~is_blank("fund_name") & kind.isin("CALL", "DISTRIBUTION")).groupBy(
        entity_name("fund_name").alias("fund_name"), _quarter_close(F.col("transaction_date")).alias("quarter_end")
    ).agg(F.sum(F.when(kind == "CALL", amount)).alias("called"),
          F.sum(F.when(kind == "DISTRIBUTION", amount)).alias("distributed"))
    opening = quarter_ends.select(
        "fund_name", F.last_day(F.add_months("quarter_end", 3)).alias("quarter_end"), F.col("nav").alias("opening_nav")
    )
    closing = quarter_ends.select("fund_name", "quarter_end", F.col("nav").alias("closing_nav"))
    keys = ["fund_name", "quarter_end"]
    whole = lambda name: F.coalesce(name, F.lit(0)).cast(MONEY_TOTAL).alias(name)
    return closing.join(opening, keys).join(flows, keys, "left").select(
        *keys, F.col("opening_nav").cast(MONEY_TOTAL).alias("opening_nav"), whole("called"), whole("distributed"),
        F.col("closing_nav").cast(MONEY_TOTAL).alias("closing_nav"),
    ).select(
        *keys, "opening_nav", "called", "distributed",
        (F.col("closing_nav") - F.col("opening_nav") - F.col("called") - F.col("distributed")).cast("decimal(30,2)")
        .alias("revaluation"), "closing_nav",
    )
