"""The warehouse under its names, and the stored fund NAV that new arrivals are merged into."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fundlake.operators import nav, staging
from fundlake.plans import catalog, incremental, jobs
from fundlake.sources.tables import read_table
from fundlake.streaming import state


def _files(path) -> dict[str, tuple[int, int]]:
    """Data files below a path with their size and time of change."""
    found = [os.path.join(at, name) for at, _, names in os.walk(path) for name in names if name.endswith(".parquet")]
    return {name: (os.stat(name).st_size, os.stat(name).st_mtime_ns) for name in found}


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def lines(spark, sf_small):
    return read_table(spark, sf_small, "extract_lines")


def test_relations_are_named_and_replaced(spark, lines, tmp_path):
    root = str(tmp_path / "it's")
    found = {r.relation_name: r for r in catalog.publish_from_landing(spark, lines, root).collect()}
    assert list(found) == list(catalog.RELATIONS)
    assert found["fund_ownership_v"][:4] == ("SILVER_PROD", "ANALYTICS_STAGING", "fund_ownership_v", "view")
    assert found["dim_date"][:4] == ("GOLD_PROD", "ANALYTICS", "dim_date", "table") and found["dim_date"].row_count == 5845
    funds = spark.table("bronze_prod_seeds.fund_data")
    assert _rows(spark.table("silver_prod_analytics_staging.fund_events_v")) == _rows(staging.stage_fund_events(funds))
    want = nav.fund_nav(nav.nav_series_from_ledger(staging.stage_fund_events(funds)))
    assert _rows(spark.sql("SELECT * FROM gold_prod_analytics.fact_fund_nav_over_time")) == _rows(want)
    assert spark.table("bronze_prod_seeds.rejected_fund_lines").count() > 0
    assert all(found[name].row_count == spark.table(catalog.relation_name(name)).count() for name in found)

    before, few = _files(root), lines.filter("file_name < 'landing/fund' or line_number < 40")
    again = {r.relation_name: r.row_count for r in catalog.publish_from_landing(spark, few, root, "dev").collect()}
    assert _files(root).items() >= before.items()  # the other target's files are as they were
    assert again["fund_data"] < found["fund_data"].row_count == spark.table("bronze_prod_seeds.fund_data").count()
    catalog.publish_from_landing(spark, few, root).collect()
    assert spark.table("bronze_prod_seeds.fund_data").count() == again["fund_data"]
    prod = [name for name in _files(root) if "_PROD/" in name]
    assert sum(spark.read.parquet(name).count() for name in prod if "/dim_funds/" in name) == again["dim_funds"]
    assert catalog.publish_from_landing(spark, lines.filter("false"), root).filter("relation_name = 'dim_funds'").first().row_count == 1


def test_gold_tables_of_a_target_leave_the_other(spark, sf_small):
    jobs.publish_dim_funds(spark, sf_small)
    root = jobs.job_dir(spark, "warehouse", sf_small)
    before = _files(os.path.join(root.removeprefix("file:"), "GOLD_PROD"))
    assert jobs.publish_dim_funds(spark, sf_small, "dev").count() > 1
    assert _files(os.path.join(root.removeprefix("file:"), "GOLD_PROD")) == before != {}


def test_only_new_arrivals_are_merged(spark, sf_small, tmp_path):
    raw = read_table(spark, sf_small, "fund_transactions")
    table, record = state.fund_nav_table(str(tmp_path / "state"), buckets=16), str(tmp_path / "merges")
    of_all = lambda rows: _rows(nav.fund_nav(nav.nav_series_from_ledger(staging.stage_fund_events(rows))))
    early = raw.filter("received_at < '2024-01-01'")
    assert incremental.merge_arrivals(table, early, record) == early.count()
    assert _rows(table.read(spark)) == of_all(early)
    assert incremental.merge_arrivals(table, raw, record) == raw.count() - early.count()
    assert _rows(table.read(spark)) == of_all(raw)
    before = _files(tmp_path)
    assert incremental.merge_arrivals(table, raw, record) == 0 and _files(tmp_path) == before

    # A late flow of one fund that shares the last instant with rows merged before.
    last = raw.orderBy(F.desc("received_at")).limit(1)
    late = raw.union(last.select(
        F.lit("HARBOUR LATE FUND").alias("fund_name"), "fund_size", F.lit("Valuation"), "transaction_index", F.lit("01/02/2023"),
        F.lit("5,000"), "sector", "country", "region", "received_at"))
    assert incremental.merge_arrivals(table, late, record) == 1
    assert _rows(table.read(spark)) == of_all(late)
    more = late.union(last.withColumn("fund_name", F.lit("harbour late fund")).withColumn("received_at", F.expr("received_at + interval 1 day")))
    before = _files(tmp_path / "state" / "table")
    assert incremental.merge_arrivals(table, more, record) == 1
    changed = {name.split("/bucket=")[1].split("/")[0] for name, state_ in before.items() if _files(tmp_path / "state" / "table").get(name) != state_}
    assert len(changed) <= 1 and _rows(table.read(spark)) == of_all(more)


def test_repaired_ledger_has_each_event_once(spark, odd_dir, tmp_path):
    for name in ("fund_transactions", "company_transactions", "country_aliases"):
        rows = read_table(spark, odd_dir, name)
        (rows if name == "country_aliases" else rows.unionAll(rows)).write.parquet(f"{tmp_path}/{name}.parquet")
    once = jobs.repair_fund_ledger(spark, odd_dir)
    total = once.agg(F.sum("deliveries")).first()[0]
    rejects = spark.table("silver_prod_analytics_staging.fund_ledger_rejects").count()
    assert total + rejects == read_table(spark, odd_dir, "fund_transactions").count() and once.count() < total
    assert once.select(*staging.STAGED_FUND_COLUMNS).distinct().count() == once.count()
    assert once.filter("fund_name != upper(trim(fund_name)) or transaction_date is null").count() == 0
    before = _rows(once.drop("deliveries"))
    twice = jobs.repair_fund_ledger(spark, str(tmp_path))
    assert _rows(twice.drop("deliveries")) == before and twice.agg(F.sum("deliveries")).first()[0] == 2 * total
    assert spark.sql("SELECT * FROM silver_prod_analytics_staging.fund_ledger").count() == twice.count()
