"""One valuation per entity and day.

Several valuations can land on one fund-day or holding-day. The winner is
picked with a grouped ``min`` over a struct of ranking keys rather than a
``row_number`` window: for funds the aggregate runs partially on the map side,
so a hot fund with thousands of rows per day is reduced before the shuffle. The
shuffle is keyed by (entity, day), which spreads a large fund over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.text import entity_name, is_blank


def _null_last(c: Column) -> Column:
    """Rank key placing NULL after every value when minimised."""
    return F.when(c.isNull(), F.lit(1)).otherwise(F.lit(0))


def _valuation_rows(staged: DataFrame) -> DataFrame:
    return staged.filter(
        (F.col("transaction_type") == "VALUATION")
        & F.col("transaction_date").isNotNull()
        & ~is_blank("fund_name")
    )


def fund_valuations(staged: DataFrame, pick: str = "index") -> DataFrame:
    """One valuation of our stake per (fund, day) from staged fund events.

    ``pick="index"``: highest ``transaction_index`` wins (NULL last), then
    the higher amount (NULL last). ``pick="amount"``: the highest non-NULL
    amount of the day. Output: fund_name (upper-cased trimmed),
    valuation_date, valuation_amount."""
    rows = _valuation_rows(staged).select(
        entity_name("fund_name").alias("fund_name"),
        F.col("transaction_date").alias("valuation_date"),
        F.col("transaction_index").alias("idx"),
        F.col("transaction_amount").alias("amount"),
    )
    if pick == "amount":
        return rows.groupBy("fund_name", "valuation_date").agg(
            F.max("amount").alias("valuation_amount")
        )
    if pick != "index":
        raise ValueError(f"unknown pick rule {pick!r}")
    best = F.min(
        F.struct(
            _null_last(F.col("idx")).alias("k1"),
            (-F.col("idx")).alias("k2"),
            _null_last(F.col("amount")).alias("k3"),
            (-F.col("amount")).alias("k4"),
            F.col("amount").alias("amount"),
        )
    ).alias("best")
    return rows.groupBy("fund_name", "valuation_date").agg(best).select(
        "fund_name", "valuation_date", F.col("best.amount").alias("valuation_amount")
    )


def company_valuations(staged: DataFrame, pick: str = "index") -> DataFrame:
    """One company valuation per (fund, company, day) from staged company
    events.

    ``pick="index"``: lowest index first (NULL last), then higher amount
    (NULL last), then smallest company_name in binary order (NULL last).
    ``pick="amount"``: higher amount first, then lowest index, then name.
    Fund and company are upper-cased trimmed; the name keeps its case."""
    rows = _valuation_rows(staged).filter(~is_blank("company_id")).select(
        entity_name("fund_name").alias("fund_name"),
        entity_name("company_id").alias("company_id"),
        F.col("company_name"),
        F.col("transaction_date").alias("valuation_date"),
        F.col("transaction_index").alias("idx"),
        F.col("transaction_amount").alias("amount"),
    )
    index_keys = [_null_last(F.col("idx")).alias("i1"), F.col("idx").alias("i2")]
    amount_keys = [_null_last(F.col("amount")).alias("a1"), (-F.col("amount")).alias("a2")]
    if pick == "index":
        ranks = index_keys + amount_keys
    elif pick == "amount":
        ranks = amount_keys + index_keys
    else:
        raise ValueError(f"unknown pick rule {pick!r}")
    best = F.min(
        F.struct(
            *ranks,
            _null_last(F.col("company_name")).alias("n1"),
            F.col("company_name").alias("company_name"),
            F.col("amount").alias("amount"),
        )
    ).alias("best")
    # Nearly every row has a day of its own. So the rows are moved first, as sorting
    # them before that, to combine some, takes memory for a whole input split.
    # Facts are made per fund and day, which then lie together.
    keys = ["fund_name", "company_id", "valuation_date"]
    return rows.repartition("fund_name", "valuation_date").groupBy(*keys).agg(best).select(
        "fund_name",
        "company_id",
        F.col("best.company_name").alias("company_name"),
        "valuation_date",
        F.col("best.amount").alias("valuation_amount"),
    )


def valuation_intervals(valuations: DataFrame) -> DataFrame:
    """Each fund valuation with the date of the fund's next one; the last is
    open-ended (NULL). The window holds one row per valuation day, so its
    partition size is bounded by the calendar, not by input volume."""
    w = Window.partitionBy("fund_name").orderBy("valuation_date")
    return valuations.select(
        "fund_name",
        "valuation_date",
        "valuation_amount",
        F.lead("valuation_date").over(w).alias("next_valuation_date"),
    )


def missing_quarters(valuations: DataFrame, subject: list[str], until: str) -> DataFrame:
    """Runs of calendar quarters without a valuation, up to the quarter that ends on ``until``.

    One row for each run after a subject's first valuation, with the last one before
    it; a subject valued at 0 then is an exit and misses nothing. A run lies
    between two neighbouring valuations, so each valuation is only compared with the next."""
    end = F.lit(until).cast("date")
    known = valuations.filter(F.col("valuation_amount").isNotNull() & (F.col("valuation_date") <= end))
    next_date = F.lead("valuation_date").over(Window.partitionBy(*subject).orderBy("valuation_date"))
    count = lambda day: F.year(day) * 4 + F.quarter(day)
    return (
        known.withColumn("next_date", F.coalesce(next_date, F.date_add(end, 1)))
        .withColumn("quarters", (count("next_date") - count("valuation_date") - 1).cast("int"))
        .filter((F.col("quarters") > 0) & (F.col("valuation_amount") != 0))
        .select(
            *subject, F.date_sub(F.add_months(F.trunc("valuation_date", "quarter"), 6), 1).alias("missing_from"),
            F.date_sub(F.trunc("next_date", "quarter"), 1).alias("missing_to"), "quarters",
            F.col("valuation_date").alias("last_valuation_date"), F.col("valuation_amount").alias("last_amount"),
        )
        .withColumn("is_overdue", F.col("missing_to") == end)
    )


def marks_against_peers(valuations: DataFrame) -> DataFrame:
    """How each fund values its companies beside the other funds that hold them on the same day.

    ``markup`` is the geometric mean, over a fund's shared valuations, of its amount
    over the geometric mean of the others' amounts. Logarithms are summed per company
    and day, so no pairs of funds are formed. Amounts of 0 or less don't count."""
    rows = valuations.filter("valuation_amount > 0").withColumn("log", F.ln(F.col("valuation_amount").cast("double")))
    held = Window.partitionBy("company_id", "valuation_date")
    shared = rows.withColumn("funds", F.count(F.lit(1)).over(held)).withColumn("logs", F.sum("log").over(held)).filter("funds > 1")
    others = (F.col("logs") - F.col("log")) / (F.col("funds") - 1)
    per_company = shared.groupBy("fund_name", "company_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("log") - others).alias("above"))
    return per_company.groupBy("fund_name").agg(
        F.sum("n").alias("shared_valuations"), F.count(F.lit(1)).alias("shared_companies"), F.exp(F.sum("above") / F.sum("n")).alias("markup"))
