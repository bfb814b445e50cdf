"""Key hashes are made where the facts are written, not sent between tasks."""

from __future__ import annotations

from fundlake.operators import company_nav


def test_rows_move_without_key_hashes(spark):
    values = spark.createDataFrame([], "fund_name string, company_id string, company_name string, valuation_date date, valuation_amount decimal(18,2)")
    steps = spark.createDataFrame([], "fund_name string, step_date date, upto date, ownership_pct decimal(19,10)")
    scale = spark.createDataFrame([], "fund_name string, nav_date date, scale_to_fund decimal(19,10)")
    facts = (company_nav.company_nav_by_ownership(values, steps), company_nav.company_nav_by_allocation(values, scale),
             company_nav.company_nav_comparison(values, steps, scale))
    for fact in facts:
        plan = fact._jdf.queryExecution().analyzed().toString()
        above, moved = plan.split("RepartitionByExpression", 1)
        assert "md5" in above and "md5" not in moved


def test_prior_days_move_without_key_hashes(spark):
    values = spark.createDataFrame([], "fund_name string, company_id string, company_name string, valuation_date date, valuation_amount decimal(18,2)")
    steps = spark.createDataFrame([], "fund_name string, step_date date, upto date, ownership_pct decimal(19,10)")
    plan = company_nav.company_nav_by_ownership_all_prior(values, steps)._jdf.queryExecution().optimizedPlan().toString()
    above, joined = plan.split("Join", 1)
    assert "md5" in above and "md5" not in joined
    # Hashed below both steps that multiply rows.
    assert above.rindex("md5") > above.rindex("Generate")
