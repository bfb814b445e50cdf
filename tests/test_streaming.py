"""Streams equal their batch forms whatever the batching, and a restart
neither loses nor repeats rows."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fundlake.operators import dimensions, monitoring, nav, staging, valuations
from fundlake.sources.tables import COMPANY_RAW_SCHEMA, FUND_RAW_SCHEMA, read_table
from fundlake.streaming import arrivals, enrich, state
from fundlake.streaming.sources import read_stream


def _landing(spark, df, folder, parts: int):
    """Write a table as ``parts`` arrival folders, oldest arrivals first, and
    return the glob that streams them in that order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at")))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"arrival_{i:03d}")
        )
    return os.path.join(folder, "*")


@pytest.fixture()
def run_dir(work_dir):
    path = os.path.join(work_dir, f"stream-{uuid.uuid4().hex}")
    os.makedirs(path)
    return path


def _rows(df):
    return sorted(map(lambda r: tuple(r), df.collect()), key=repr)


def test_enriched_fund_events_equal_batch_in_any_batching(spark, sf_small, run_dir):
    raw = read_table(spark, sf_small, "fund_transactions")
    landing = _landing(spark, raw, os.path.join(run_dir, "landing"), 4)
    dim = dimensions.dim_funds(staging.stage_fund_events(raw))
    stream = read_stream(spark, landing, FUND_RAW_SCHEMA, max_files_per_trigger=1)
    sink = os.path.join(run_dir, "sink")
    enrich.append_to_sink(enrich.enrich_fund_events(stream, dim), sink, os.path.join(run_dir, "ck"))
    got = spark.read.parquet(sink)
    want = enrich.enrich_fund_events(raw, dim)
    assert got.count() == raw.count()
    assert _rows(got) == _rows(want)


def test_restart_neither_loses_nor_repeats(spark, sf_small, run_dir):
    raw = read_table(spark, sf_small, "fund_transactions")
    landing = os.path.join(run_dir, "landing")
    dim = dimensions.dim_funds(staging.stage_fund_events(raw))
    sink, ck = os.path.join(run_dir, "sink"), os.path.join(run_dir, "ck")
    # First run sees half of the arrivals, the restart sees all of them.
    half = raw.filter(F.col("received_at") < F.lit("2023-01-01T00:00:00Z").cast("timestamp"))
    rest = raw.filter(F.col("received_at") >= F.lit("2023-01-01T00:00:00Z").cast("timestamp"))
    half.coalesce(1).write.parquet(os.path.join(landing, "a"))
    stream = read_stream(spark, landing + "/*", FUND_RAW_SCHEMA)
    enrich.append_to_sink(enrich.enrich_fund_events(stream, dim), sink, ck)
    assert spark.read.parquet(sink).count() == half.count()
    rest.coalesce(1).write.parquet(os.path.join(landing, "b"))
    stream = read_stream(spark, landing + "/*", FUND_RAW_SCHEMA)
    enrich.append_to_sink(enrich.enrich_fund_events(stream, dim), sink, ck)
    # A third run with nothing new changes nothing.
    stream = read_stream(spark, landing + "/*", FUND_RAW_SCHEMA)
    enrich.append_to_sink(enrich.enrich_fund_events(stream, dim), sink, ck)
    assert _rows(spark.read.parquet(sink)) == _rows(enrich.enrich_fund_events(raw, dim))


def test_company_valuation_table_equals_batch(spark, sf_small, run_dir):
    raw = read_table(spark, sf_small, "company_transactions")
    landing = _landing(spark, raw, os.path.join(run_dir, "landing"), 5)
    table = state.company_valuation_table(os.path.join(run_dir, "state"), buckets=8)
    table.run(read_stream(spark, landing, COMPANY_RAW_SCHEMA, max_files_per_trigger=1), os.path.join(run_dir, "ck"))
    want = valuations.company_valuations(staging.stage_company_events(raw))
    assert _rows(table.read(spark).select(*want.columns)) == _rows(want)


def test_fund_nav_table_equals_batch(spark, sf_small, run_dir):
    raw = read_table(spark, sf_small, "fund_transactions")
    landing = _landing(spark, raw, os.path.join(run_dir, "landing"), 5)
    table = state.fund_nav_table(os.path.join(run_dir, "state"), buckets=8)
    table.run(read_stream(spark, landing, FUND_RAW_SCHEMA, max_files_per_trigger=1), os.path.join(run_dir, "ck"))
    want = nav.fund_nav(nav.nav_series_from_ledger(staging.stage_fund_events(raw)))
    assert _rows(table.read(spark).select(*want.columns)) == _rows(want)


def test_arrival_counts_equal_batch(spark, sf_small, run_dir):
    raw = read_table(spark, sf_small, "fund_transactions")
    landing = _landing(spark, raw, os.path.join(run_dir, "landing"), 3)
    rows = arrivals.arrival_rows(read_stream(spark, landing, FUND_RAW_SCHEMA, max_files_per_trigger=1), "fund")
    sink = os.path.join(run_dir, "counts")
    arrivals.run_arrival_counts(arrivals.arrival_counts(rows), sink, os.path.join(run_dir, "ck"))
    want = arrivals.arrival_counts(arrivals.arrival_rows(raw, "fund"))
    assert _rows(spark.read.parquet(sink).select(*want.columns)) == _rows(want)
    daily = monitoring.daily_arrivals(raw, "fund")
    assert _rows(daily) == _rows(want.select("extract", "arrival_day", "rows"))


def test_maintained_tables_before_the_first_row_and_with_one_large_fund(spark, work_dir):
    """The fund's events are made up for the test."""
    table = state.company_valuation_table(os.path.join(work_dir, "nothing-yet", "company"))
    assert table.read(spark).count() == 0 and "valuation_date" in table.read(spark).columns
    large = state.fund_nav_table(os.path.join(work_dir, "large-fund"))
    assert large.read(spark).count() == 0
    raw = spark.range(2000).selectExpr(
        "'one fund' fund_name", "'1,000' fund_size", "if(id % 2 = 0, 'Valuation', 'Call') transaction_type", "'1' transaction_index",
        "date_format(date_add(date '2021-01-01', cast(id % 300 as int)), 'dd/MM/yyyy') transaction_date",
        "cast(id as string) transaction_amount", "'x' sector", "'y' country", "'z' region", "timestamp '2022-01-01' received_at",
    )
    # As in a stream; elsewhere Spark would join such small partitions again.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        large.apply_batch(raw, 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(spark.read.parquet(large.ledger).inputFiles()) > 1
    assert sorted(large.read(spark).collect()) == sorted(large.of_all(raw).collect())
