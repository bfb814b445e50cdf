"""Feed monitoring: arrival volumes, lateness, duplication and profiles of
the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.parse import parse_day_first_date
from fundlake.functions.text import entity_name, is_blank

LATE_AFTER_DAYS = 30


def arrival_day(c: str = "received_at"):
    """UTC calendar day of an arrival timestamp, whatever the session zone."""
    return F.to_date(F.to_utc_timestamp(F.col(c), F.current_timezone()))


def late_arrivals(raw: DataFrame, extract: str, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per fund: rows whose arrival day is more than ``late_after`` days
    after their (parseable) transaction date."""
    d = parse_day_first_date("transaction_date")
    rows = raw.filter(~is_blank("fund_name")).select(
        entity_name("fund_name").alias("fund_name"),
        d.alias("tx_date"),
        F.datediff(arrival_day(), d).alias("lag_days"),
    ).filter(F.col("tx_date").isNotNull() & (F.col("lag_days") > late_after))
    return rows.groupBy("fund_name").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max("lag_days").alias("max_lag_days"),
        F.min("tx_date").alias("earliest_late_date"),
    ).select(F.lit(extract).alias("extract"), "*")


def repeated_rows(raw: DataFrame, table: str, arrival: str = "received_at") -> DataFrame:
    """Rows, distinct contents (all columns but the arrival time) and
    distinct rows of an extract, hence re-sent copies and exact repeats.

    Two grouped counts: the first collapses exact repeats, the second
    collapses re-sent copies; both aggregate partially before shuffling."""
    content = [c for c in raw.columns if c != arrival]
    exact = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    by_content = exact.groupBy(*content).agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("n"))
    totals = by_content.agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_content"),
        F.sum("variants").cast("long").alias("distinct_rows"),
    )
    return totals.select(
        F.lit(table).alias("table_name"),
        F.coalesce("rows", F.lit(0)).alias("rows"),
        "distinct_content",
        F.coalesce("distinct_rows", F.lit(0)).alias("distinct_rows"),
    ).withColumns(
        {
            "resent_copies": F.col("distinct_rows") - F.col("distinct_content"),
            "exact_repeats": F.col("rows") - F.col("distinct_rows"),
        }
    )


def column_profile(raw: DataFrame, table: str, lg_k: int = 14) -> DataFrame:
    """Per column: row count, NULL count and approximate distinct count of
    the non-NULL values (a DataSketches HLL sketch with 2^lg_k buckets;
    14 gives a relative standard error near 0.8%, far inside 5%).

    Rows are unpivoted to (column, 64-bit hash of the value) and aggregated
    by column, so each task keeps one sketch per column and merges them
    map-side; hashing the typed value avoids rendering every cell as text.
    The sketch is a single binary aggregation buffer, so a precise sketch
    costs no code-generation time."""
    cells = raw.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias("h"),
                    )
                    for c in raw.columns
                ]
            )
        ).alias("cell")
    ).select("cell.*")
    stats = cells.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("h").isNull()).cast("long").alias("null_rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("h", lg_k)), F.lit(0))
        .cast("long")
        .alias("approx_distinct"),
    )
    return stats.select(F.lit(table).alias("table_name"), "column_name", "rows", "null_rows", "approx_distinct")


def daily_arrivals(raw: DataFrame, extract: str) -> DataFrame:
    return raw.groupBy(arrival_day().alias("arrival_day")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(extract).alias("extract"), "arrival_day", "rows"
    )


def feed_monitor(daily: DataFrame, trailing_days: int = 28, spike_sigmas: float = 3.0) -> DataFrame:
    """Daily volume per extract on a gap-free day range with missing days,
    trailing mean / sample stddev over the preceding ``trailing_days`` days,
    spikes and days since the previous day with rows.

    Input: extract, arrival_day, rows (days with rows). The range of each
    extract is generated with ``sequence`` and left-joined; the windows are
    partitioned by extract and hold one row per day."""
    bounds = daily.groupBy("extract").agg(F.min("arrival_day").alias("lo"), F.max("arrival_day").alias("hi"))
    days = bounds.select("extract", F.explode(F.sequence("lo", "hi")).alias("arrival_day"))
    filled = days.join(daily, ["extract", "arrival_day"], "left").withColumn(
        "rows", F.coalesce("rows", F.lit(0)).cast("long")
    )
    ordered = Window.partitionBy("extract").orderBy("arrival_day")
    trailing = ordered.rowsBetween(-trailing_days, -1)
    enough = F.count(F.lit(1)).over(trailing) >= trailing_days
    mean = F.when(enough, F.avg("rows").over(trailing))
    sd = F.when(enough, F.stddev_samp("rows").over(trailing))
    last_seen = F.max(F.when(F.col("rows") > 0, F.col("arrival_day"))).over(
        ordered.rowsBetween(Window.unboundedPreceding, -1)
    )
    out = filled.withColumns(
        {
            "is_missing": F.col("rows") == 0,
            "trailing_mean": mean.cast("double"),
            "trailing_stddev": sd.cast("double"),
            "days_since_last": F.datediff("arrival_day", last_seen),
        }
    )
    spike = F.coalesce(
        F.col("rows") > F.col("trailing_mean") + F.lit(spike_sigmas) * F.col("trailing_stddev"), F.lit(False)
    )
    return out.withColumn("is_spike", spike).select(
        "extract", "arrival_day", "rows", "is_missing", "trailing_mean", "trailing_stddev",
        "is_spike", "days_since_last",
    )


WEEKS, QUARTERS_BACK = 13, 8


def _quarter_week(day):
    """The week of its quarter that a day lies in, from 0; the last runs to the quarter's end."""
    return F.least(F.floor(F.datediff(day, F.trunc(day, "quarter")) / 7), F.lit(WEEKS - 1)).cast("int")


def season_alarms(raw: DataFrame, extract: str, width: float = 1.5) -> DataFrame:
    """Weeks with far more or fewer arrivals than the same week of the quarters before.

    ``usual_low`` and ``usual_high`` are the second smallest and largest of the
    eight earlier counts; an alarm lies more than ``width`` times their distance
    outside. The last week is left out, as it may go on, and weeks without eight
    earlier ones raise no alarm. Rows are counted per day first, so what
    follows has one row for each week."""
    days = raw.groupBy(arrival_day().alias("day")).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("day").isNotNull())
    start = lambda day: F.date_add(F.trunc(day, "quarter"), 7 * _quarter_week(day))
    counted = days.groupBy(start(F.col("day")).alias("week_start")).agg(F.sum("rows").alias("rows"))
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first is not null").select(
        start(F.col("first")).alias("first"), start(F.col("last")).alias("last"))
    quarters = F.explode(F.sequence(F.trunc("first", "quarter"), F.trunc("last", "quarter"), F.expr("interval 3 months")))
    weeks = span.select("first", "last", quarters.alias("quarter")).select(
        "first", "last", "quarter", F.explode(F.sequence(F.lit(0), F.lit(WEEKS - 1))).alias("week")
    ).withColumn("week_start", F.date_add("quarter", 7 * F.col("week"))).filter("week_start >= first and week_start < last")
    before = Window.partitionBy("week").orderBy("quarter").rowsBetween(-QUARTERS_BACK, -1)
    usual = weeks.join(counted, "week_start", "left").withColumn("rows", F.coalesce("rows", F.lit(0))).withColumn(
        "earlier", F.array_sort(F.collect_list("rows").over(before))).filter(F.size("earlier") == QUARTERS_BACK)
    low, high = F.try_element_at("earlier", F.lit(2)), F.try_element_at("earlier", F.lit(-2))
    margin = width * (high - low)
    alarm = F.when(F.col("rows") > high + margin, "spike").when(F.col("rows") < low - margin, "drop")
    return usual.select(
        F.lit(extract).alias("extract"), "week_start", "rows", low.alias("usual_low"), high.alias("usual_high"), alarm.alias("alarm")
    ).filter("alarm is not null")
