"""Properties of the jobs that have no reference SQL, and plan shapes."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from fundlake.plans import jobs
from fundlake.sources.sinks import gold_path, table_location
from fundlake.sources.tables import read_table, table_path


def test_profile_counts_are_exact_and_distincts_within_five_percent(spark, sf_small):
    prof = {(r.table_name, r.column_name): r for r in jobs.approx_feed_profile(spark, sf_small).collect()}
    con = duckdb.connect()
    for table in ("fund_transactions", "company_transactions"):
        path = table_path(sf_small, table)
        cols = [c[0] for c in con.execute(f"DESCRIBE SELECT * FROM read_parquet('{path}')").fetchall()]
        for c in cols:
            rows, nulls, distinct = con.execute(
                f'SELECT count(*), count(*) FILTER (WHERE "{c}" IS NULL), count(DISTINCT "{c}") '
                f"FROM read_parquet('{path}')"
            ).fetchall()[0]
            p = prof[(table, c)]
            assert (p.rows, p.null_rows) == (rows, nulls)
            assert abs(p.approx_distinct - distinct) <= 0.05 * distinct, (table, c, p.approx_distinct, distinct)


def test_incremental_refresh_equals_full_build(spark, sf_small):
    refreshed = jobs.refresh_fund_nav_incremental(spark, sf_small)
    full = jobs.fund_nav(spark, sf_small)
    assert sorted(map(tuple, refreshed.select(*full.columns).collect()), key=repr) == sorted(
        map(tuple, full.collect()), key=repr
    )


def test_refresh_without_new_rows_changes_nothing(spark, sf_small):
    from fundlake.plans import incremental

    published = jobs.fund_nav(spark, sf_small)
    raw = read_table(spark, sf_small, "fund_transactions")
    again = incremental.refresh_fund_nav(published, raw, raw.limit(0))
    assert again.subtract(published).count() == 0 and published.subtract(again).count() == 0


def test_results_do_not_depend_on_row_order(spark, sf_small):
    from fundlake.operators import nav, staging

    raw = read_table(spark, sf_small, "fund_transactions")
    shuffled = raw.orderBy(F.rand(7)).repartition(5)
    a = nav.fund_nav(nav.nav_series_from_ledger(staging.stage_fund_events(raw)))
    b = nav.fund_nav(nav.nav_series_from_ledger(staging.stage_fund_events(shuffled)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_method_two_residue_is_bounded_by_rounding(spark, sf_small):
    """Each allocation is rounded to cents and the scale to 10 places, so a
    fund-date total can miss the fund NAV by at most half a cent per company
    plus 5e-11 of the companies' total valuation."""
    rec = jobs.reconcile_allocation(spark, sf_small)
    scale = jobs.fund_scale_factors(spark, sf_small).select("fund_name", "nav_date", "total_valuation")
    rows = rec.join(scale, ["fund_name", "nav_date"]).filter(F.col("difference").isNotNull()).collect()
    assert rows
    for r in rows:
        bound = 0.005 * r.companies + 5e-11 * abs(float(r.total_valuation)) + 1e-9
        assert abs(float(r.difference)) <= bound, r


def test_table_locations():
    assert table_location("gold", "prod") == ("GOLD_PROD", "ANALYTICS")
    assert table_location("gold", "dev") == ("GOLD_DEV", "ANALYTICS")
    assert table_location("silver", "ci_prod")[0] == "SILVER_DEV"
    assert table_location("bronze", "ops_x", profile_schema="team")[1] == "TEAM"
    with pytest.raises(ValueError):
        table_location("gold", "staging")


BANNED = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize(
    "name",
    [
        "fund_nav", "fund_nav_daily", "fund_ownership", "company_nav_by_ownership",
        "company_nav_by_allocation", "company_nav_comparison", "company_nav_by_ownership_all_prior",
        "feed_monitor", "valuation_conflicts", "dim_date_with_holidays",
    ],
)
def test_plans_have_no_nested_loops_or_python(spark, sf_small, name):
    plan = getattr(jobs, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    for op in BANNED:
        assert op not in plan, f"{name} plans a {op}"
    # Windows always have a partition key.
    assert "Exchange SinglePartition" not in plan


def test_size_checked_broadcast(spark):
    from fundlake.operators.dimensions import parse_bytes, size_checked_broadcast

    assert parse_bytes("10485760b") == 10485760 and parse_bytes("64MB") == 64 << 20 and parse_bytes("-1") == -1
    small = spark.range(10).withColumnRenamed("id", "k")
    big_side = spark.range(1000).withColumnRenamed("id", "k")
    plan = big_side.join(size_checked_broadcast(small, max_bytes=1 << 20), "k")._jdf.queryExecution()
    assert "BroadcastHashJoin" in plan.executedPlan().toString()
    plan = big_side.join(size_checked_broadcast(small, max_bytes=100), "k")._jdf.queryExecution()
    assert "broadcast" not in plan.logical().toString().lower()


def test_check_report_counts_match_direct_counts(spark, sf_small):
    """The raw-extract checks of the suite, counted independently."""
    report = {r.check_name: r.failures for r in jobs.run_data_tests(spark, sf_small).collect()}
    assert len(report) == 65
    con = duckdb.connect()
    f = table_path(sf_small, "fund_transactions")
    c = table_path(sf_small, "company_transactions")

    def one(sql):
        return con.execute(sql).fetchall()[0][0]

    assert report["not_null_fund_data_fund_name"] == one(f"SELECT count(*) FROM '{f}' WHERE fund_name IS NULL")
    assert report["not_null_fund_data_fund_size"] == one(f"SELECT count(*) FROM '{f}' WHERE fund_size IS NULL")
    assert report["accepted_values_fund_data_transaction_type"] == one(
        f"SELECT count(*) FROM '{f}' WHERE transaction_type NOT IN ('Commitment', 'Valuation', 'Call', 'Distribution')"
    )
    assert report["accepted_values_company_data_transaction_type"] == one(
        f"SELECT count(*) FROM '{c}' WHERE transaction_type <> 'Valuation'"
    )
    assert report["not_null_company_data_company_name"] == one(f"SELECT count(*) FROM '{c}' WHERE company_name IS NULL")
    assert report["date_parses_fund_data_transaction_date"] == one(
        f"SELECT count(*) FROM '{f}' WHERE NOT coalesce(regexp_full_match(transaction_date, "
        f"'[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND try_strptime(transaction_date, '%d/%m/%Y') IS NOT NULL, false)"
    )
    names = one(
        f"SELECT count(*) FROM (SELECT company_id FROM '{c}' GROUP BY company_id "
        f"HAVING count(DISTINCT company_name) > 1)"
    )
    assert report["dup_company_names_for_same_id"] == names
    assert report["unique_dim_funds_fund_key"] == 0 and report["unique_dim_date_date"] == 0


def test_scans_read_only_needed_columns(spark, sf_small):
    """Column pruning reaches the Parquet scan of the fund ledger."""
    plan = jobs.fund_nav(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas
    for line in schemas:
        read = line.split("ReadSchema: ")[1]
        assert "sector" not in read and "received_at" not in read and "fund_size" not in read


def test_holding_window_partitions_on_all_keys(spark, sf_small):
    plan = jobs.company_nav_by_ownership(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(fund_name" in plan and "company_id" in plan
    assert any("hashpartitioning(fund_name" in line and "company_id" in line for line in plan.splitlines())
