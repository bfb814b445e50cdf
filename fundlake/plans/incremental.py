"""Incremental refresh of the published fund NAV.

Rows that arrived after the table was built can change a fund's NAV
anywhere in its history (a late valuation re-anchors later days, a late
flow shifts every later value). The refresh therefore recomputes the whole
NAV of each *affected* fund — one with at least one new row — from all its
rows, and keeps every other fund's published rows as they are. The ledger
is summed up to days before it is restricted to affected funds with a
semi-join.

``merge_arrivals`` keeps a stored table up to date in the same sense. Its rows lie
in buckets of funds, and only buckets that new rows touch are written."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.text import entity_name, is_blank
from fundlake.operators import nav
from fundlake.operators.staging import stage_fund_events
from fundlake.sources.sinks import path_exists
from fundlake.streaming.state import FundNavTable


def affected_funds(new_raw: DataFrame) -> DataFrame:
    """Distinct funds (upper-cased trimmed) named by new raw rows."""
    return (
        new_raw.filter(~is_blank("fund_name"))
        .select(entity_name("fund_name").alias("fund_name"))
        .distinct()
    )


def refresh_fund_nav(published: DataFrame, all_raw: DataFrame, new_raw: DataFrame) -> DataFrame:
    """The published table brought up to date: rows of affected funds are
    replaced by their recomputed NAV (superseded rows disappear), rows of
    other funds are kept unchanged. With no new rows it returns the
    published rows."""
    touched = affected_funds(new_raw)
    staged = stage_fund_events(all_raw).filter(~is_blank("fund_name"))
    # Summed up to days first, so that a large fund reaches the join as few rows.
    days = nav.fund_event_days(staged).join(touched, "fund_name", "left_semi")
    recomputed = nav.fund_nav(nav.series_from_days(days))
    kept = published.join(touched, "fund_name", "left_anti").select(*recomputed.columns)
    return kept.unionByName(recomputed)


MERGES = "batch long, after long, upto long, rows long"


def _arrived(rows: DataFrame, after: int | None, upto: int | None = None) -> DataFrame:
    """Rows that arrived within (after, upto], both in microseconds."""
    time = F.col("received_at")
    rows = rows if after is None else rows.filter(time > F.timestamp_micros(F.lit(after)))
    return rows if upto is None else rows.filter(time <= F.timestamp_micros(F.lit(upto)))


def merge_new(raw: DataFrame, record: str, merge: Callable[[DataFrame, int], None]) -> int:
    """Pass on the rows that arrived since the last call; returns their number.

    The folder ``record`` lists the calls: each took the rows of a span of arrival
    times as one batch. If the last span has more rows by now, as rows can share its
    last instant, ``merge`` gets it again under its old number and must replace
    what it made of it. So it does after a failure before the call was recorded.
    Without new rows nothing is called or written. Rows need an arrival time."""
    spark, last = raw.sparkSession, None
    if path_exists(spark, record):
        last = spark.read.schema(MERGES).parquet(record).orderBy(F.desc("batch"), F.desc("upto"), F.desc("rows")).first()
    raw = raw.filter(F.col("received_at").isNotNull())
    batch, after, known = (0, None, 0) if last is None else (last.batch + 1, last.upto, 0)
    if last is not None and _arrived(raw, last.after, last.upto).count() != last.rows:
        batch, after, known = last.batch, last.after, last.rows
    fresh = _arrived(raw, after)
    upto, rows = fresh.agg(F.unix_micros(F.max("received_at")), F.count("*")).first()
    if rows == known:
        return 0
    merge(_arrived(fresh, None, upto), batch)
    spark.createDataFrame([(batch, after, upto, rows)], MERGES).coalesce(1).write.mode("append").parquet(record)
    return rows - known


def merge_arrivals(table: FundNavTable, raw: DataFrame, record: str) -> int:
    """Merge the rows that arrived since the last merge into a stored fund NAV."""
    return merge_new(raw, record, table.apply_batch)
