"""One job per published relation or report.

Each job takes a Spark session and the folder of landed tables and returns
the lazy result DataFrame; writing or collecting it runs the job. Defaults
for dates (as-of, report date) are the reporting parameters of the current
cycle and can be overridden by calling the operators directly."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.text import entity_name, is_blank

from fundlake.operators import (
    calendar,
    company_nav,
    dimensions,
    flows,
    forecast,
    monitoring,
    names,
    nav,
    ownership,
    quality,
    reporting,
    returns,
    staging,
    valuations,
)
from fundlake.plans import catalog, data_tests, incremental, releases, warehouse
from fundlake.plans.inputs import (
    AS_OF,
    QUARTER_END_LIMIT,
    REPORT_DATE,
    nav_series,
    staged_companies,
    staged_funds,
)
from fundlake.sources import extracts
from fundlake.sources.sinks import job_dir, path_exists, publish, run_dir, write_table
from fundlake.sources.tables import COMPANY_RAW_SCHEMA, FUND_RAW_SCHEMA, read_table, table_path
from fundlake.streaming import arrivals, enrich, late_members, state
from fundlake.streaming.sources import read_stream

# Arrival time from which rows count as new for the incremental refresh and the release check.
REFRESH_CUTOFF = "2025-01-01T00:00:00Z"
# Last quarter whose valuations are due.
CHASE_UNTIL = "2026-03-31"
# Most files that one micro-batch of a stream-maintained table takes.
FILES_PER_BATCH = 1000


# -- staging -----------------------------------------------------------------

def stage_fund_events(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_fund_events(read_table(spark, root, "fund_transactions"))


def stage_company_events(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_company_events(read_table(spark, root, "company_transactions"))


# -- valuations and flows ----------------------------------------------------

def fund_valuations(spark: SparkSession, root: str) -> DataFrame:
    return valuations.fund_valuations(staged_funds(spark, root))


def fund_valuations_by_amount(spark: SparkSession, root: str) -> DataFrame:
    return valuations.fund_valuations(staged_funds(spark, root), pick="amount")


def company_valuations(spark: SparkSession, root: str) -> DataFrame:
    return valuations.company_valuations(staged_companies(spark, root))


def company_valuations_by_amount(spark: SparkSession, root: str) -> DataFrame:
    return valuations.company_valuations(staged_companies(spark, root), pick="amount")


def valuation_intervals(spark: SparkSession, root: str) -> DataFrame:
    return valuations.valuation_intervals(valuations.fund_valuations(staged_funds(spark, root)))


def daily_net_flows(spark: SparkSession, root: str) -> DataFrame:
    return flows.daily_net_flows(staged_funds(spark, root))


def daily_commitments(spark: SparkSession, root: str) -> DataFrame:
    return flows.daily_commitments(staged_funds(spark, root))


def fund_size_latest(spark: SparkSession, root: str) -> DataFrame:
    return flows.fund_size_latest(staged_funds(spark, root))


def fund_cash_flow_summary(spark: SparkSession, root: str) -> DataFrame:
    return flows.fund_cash_flow_summary(staged_funds(spark, root))


# -- fund NAV ----------------------------------------------------------------

def fund_nav(spark: SparkSession, root: str) -> DataFrame:
    return nav.fund_nav(nav_series(spark, root))


def fund_nav_next_day_flows(spark: SparkSession, root: str) -> DataFrame:
    return nav.fund_nav(nav_series(spark, root, same_day_flows=False))


def fund_nav_daily(spark: SparkSession, root: str) -> DataFrame:
    return nav.fund_nav_daily(nav_series(spark, root))


def fund_nav_daily_next_day_flows(spark: SparkSession, root: str) -> DataFrame:
    return nav.fund_nav_daily(nav_series(spark, root, same_day_flows=False))


def fund_nav_on_transaction_dates(spark: SparkSession, root: str) -> DataFrame:
    return nav.fund_nav_on_transaction_dates(nav_series(spark, root))


def fund_nav_as_of(spark: SparkSession, root: str) -> DataFrame:
    return nav.fund_nav_as_of(nav_series(spark, root), REPORT_DATE)


def fund_nav_quarter_end(spark: SparkSession, root: str) -> DataFrame:
    return nav.fund_nav_quarter_end(nav_series(spark, root), QUARTER_END_LIMIT)


# -- ownership ---------------------------------------------------------------

def _steps(spark: SparkSession, root: str) -> DataFrame:
    staged = staged_funds(spark, root)
    return ownership.commitment_steps(flows.daily_commitments(staged), flows.fund_size_latest(staged), AS_OF)


def commitment_spine(spark: SparkSession, root: str) -> DataFrame:
    return ownership.commitment_spine(staged_funds(spark, root), AS_OF)


def fund_ownership(spark: SparkSession, root: str) -> DataFrame:
    return ownership.fund_ownership(_steps(spark, root))


def fund_ownership_as_of(spark: SparkSession, root: str) -> DataFrame:
    return ownership.ownership_as_of(_steps(spark, root), REPORT_DATE)


def ownership_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    return ownership.ownership_out_of_range(fund_ownership(spark, root))


# -- dimensions and calendar -------------------------------------------------

def dim_funds(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_funds(staged_funds(spark, root))


def dim_company(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_company(staged_companies(spark, root))


def dim_date_with_holidays(spark: SparkSession, root: str) -> DataFrame:
    return calendar.dim_date(spark, holidays=read_table(spark, root, "holidays")).select(
        "date_key", "date", "is_weekend", "is_holiday", "is_business_day",
        "business_day_of_month", "is_last_business_day_of_month",
    )


def dim_date_fiscal(spark: SparkSession, root: str) -> DataFrame:
    """The whole calendar with fiscal years that start in April."""
    return calendar.dim_date(spark, fiscal_start_month=4, holidays=read_table(spark, root, "holidays"))


def business_day_calendar_numbering(spark: SparkSession, root: str) -> DataFrame:
    cal = calendar.dim_date(spark, holidays=read_table(spark, root, "holidays"), numbering="calendar")
    return cal.filter(F.col("date").isNotNull()).select(
        "date", "is_business_day", "business_day_of_month", "is_last_business_day_of_month"
    )


# -- company NAV -------------------------------------------------------------

class _CompanyInputs:
    def __init__(self, spark: SparkSession, root: str):
        funds = staged_funds(spark, root)
        self.companies = staged_companies(spark, root)
        self.valuations = valuations.company_valuations(self.companies)
        self.steps = ownership.commitment_steps(
            flows.daily_commitments(funds), flows.fund_size_latest(funds), AS_OF
        )
        self.dim_company = dimensions.dim_company(self.companies)
        series = nav.nav_series_from_ledger(funds)
        self.fund_nav = nav.fund_nav(series)
        self.series = series

    def scale(self) -> DataFrame:
        return company_nav.fund_scale_factors(self.valuations, self.fund_nav)

    def method_one(self) -> DataFrame:
        return company_nav.company_nav_by_ownership(self.valuations, self.steps)

    def method_two(self) -> DataFrame:
        return company_nav.company_nav_by_allocation(self.valuations, self.scale())

    def holdings(self) -> DataFrame:
        return reporting.current_company_holdings(self.method_one(), self.dim_company)


def company_nav_by_ownership(spark: SparkSession, root: str) -> DataFrame:
    return _CompanyInputs(spark, root).method_one()


def company_nav_by_ownership_all_prior(spark: SparkSession, root: str) -> DataFrame:
    c = _CompanyInputs(spark, root)
    return company_nav.company_nav_by_ownership_all_prior(c.valuations, c.steps)


def fund_scale_factors(spark: SparkSession, root: str) -> DataFrame:
    return _CompanyInputs(spark, root).scale()


def company_nav_by_allocation(spark: SparkSession, root: str) -> DataFrame:
    return _CompanyInputs(spark, root).method_two()


def company_nav_comparison(spark: SparkSession, root: str) -> DataFrame:
    c = _CompanyInputs(spark, root)
    return company_nav.company_nav_comparison(c.valuations, c.steps, c.scale(), "exact")


def company_nav_comparison_asof(spark: SparkSession, root: str) -> DataFrame:
    c = _CompanyInputs(spark, root)
    return company_nav.company_nav_comparison(c.valuations, c.steps, c.scale(), "asof")


def reconcile_allocation(spark: SparkSession, root: str) -> DataFrame:
    c = _CompanyInputs(spark, root)
    return reporting.reconcile_allocation(c.method_two(), c.fund_nav)


def current_company_holdings(spark: SparkSession, root: str) -> DataFrame:
    return _CompanyInputs(spark, root).holdings()


def company_exposure(spark: SparkSession, root: str) -> DataFrame:
    c = _CompanyInputs(spark, root)
    return reporting.company_exposure(c.holdings(), c.dim_company)


def portfolio_nav_by_sector(spark: SparkSession, root: str) -> DataFrame:
    return reporting.portfolio_nav_by(_CompanyInputs(spark, root).holdings(), "sector")


def company_nav_history_by_sector(spark: SparkSession, root: str) -> DataFrame:
    c = _CompanyInputs(spark, root)
    return reporting.company_nav_history_by(c.method_one(), c.dim_company, "sector", QUARTER_END_LIMIT)


def portfolio_nav_by_country(spark: SparkSession, root: str) -> DataFrame:
    holdings = _CompanyInputs(spark, root).holdings()
    conformed = reporting.conform_column(holdings, "country", read_table(spark, root, "country_aliases"))
    return reporting.portfolio_nav_by(conformed, "country")


def fund_nav_by_region(spark: SparkSession, root: str) -> DataFrame:
    funds = staged_funds(spark, root)
    return reporting.fund_nav_by_region(
        nav.fund_nav_as_of(nav_series(spark, root), REPORT_DATE), dimensions.dim_funds(funds)
    )


def dropped_company_valuations(spark: SparkSession, root: str) -> DataFrame:
    c = _CompanyInputs(spark, root)
    return reporting.dropped_company_valuations(c.valuations, c.method_one(), c.method_two())


def fact_grain_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return reporting.fact_grain_duplicates(_CompanyInputs(spark, root).method_one())


def company_rows_without_fund(spark: SparkSession, root: str) -> DataFrame:
    return reporting.company_rows_without_fund(
        staged_companies(spark, root), dimensions.dim_funds(staged_funds(spark, root))
    )


# -- data quality ------------------------------------------------------------

def _raw_funds(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fund_transactions")


def _raw_companies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "company_transactions")


def missing_required_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.count_nulls(
        _raw_funds(spark, root), "fund_transactions",
        ["fund_name", "fund_size", "transaction_date", "transaction_amount"],
    ).unionByName(
        quality.count_nulls(_raw_companies(spark, root), "company_transactions", ["company_name", "transaction_amount"])
    )


def unparseable_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.unparseable_values(
        _raw_funds(spark, root), "fund_transactions", ["transaction_date"],
        {"fund_size": 2, "transaction_index": 6, "transaction_amount": 2},
    ).unionByName(
        quality.unparseable_values(_raw_companies(spark, root), "company_transactions",
                                   ["transaction_date"], {"transaction_amount": 2})
    )


def invalid_transaction_types(spark: SparkSession, root: str) -> DataFrame:
    raw_f = _raw_funds(spark, root)
    return (
        quality.invalid_values(raw_f, "fund_raw", F.col("transaction_type"), list(data_tests.RAW_FUND_TYPES))
        .unionByName(quality.invalid_values(
            _raw_companies(spark, root), "company_raw", F.col("transaction_type"), list(data_tests.RAW_COMPANY_TYPES)))
        .unionByName(quality.invalid_values(
            raw_f, "fund_staged", F.upper(F.trim(F.col("transaction_type"))), list(data_tests.STAGED_FUND_TYPES)))
    )


def conflicting_company_names(spark: SparkSession, root: str) -> DataFrame:
    return quality.conflicting_company_names(_raw_companies(spark, root))


def valuation_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.valuation_conflicts(staged_funds(spark, root))


def fund_attribute_drift(spark: SparkSession, root: str) -> DataFrame:
    staged = staged_funds(spark, root).filter(~is_blank("fund_name")).withColumn(
        "fund", entity_name("fund_name")
    )
    out = quality.attribute_drift(
        staged, "fund",
        {"fund_size": "sizes", "sector": "sectors", "country": "countries", "region": "regions"},
    )
    return out.withColumnRenamed("fund", "fund_name")


def company_attribute_drift(spark: SparkSession, root: str) -> DataFrame:
    staged = staged_companies(spark, root).filter(~is_blank("company_id")).withColumn(
        "company", entity_name("company_id")
    )
    out = quality.attribute_drift(
        staged, "company",
        {"company_name": "names", "sector": "sectors", "country": "countries", "region": "regions"},
        missing=lambda c: is_blank(c) | (c == "N/A"),
    )
    return out.withColumnRenamed("company", "company_id")


def run_data_tests(spark: SparkSession, root: str) -> DataFrame:
    raw_c = _raw_companies(spark, root)
    store = warehouse.TableStore(spark, job_dir(spark, "data_tests", root))
    rel = warehouse.relations(spark, _raw_funds(spark, root), raw_c,
                              read_table(spark, root, "holidays"), AS_OF, keep=store)
    report = quality.run_checks(rel, data_tests.declared_checks())
    return report.unionByName(data_tests.duplicate_name_report(raw_c))


# -- reference data ----------------------------------------------------------

def conform_countries(spark: SparkSession, root: str) -> DataFrame:
    values = _raw_funds(spark, root).select(F.trim("country").alias("country")).unionByName(
        _raw_companies(spark, root).select(F.trim("country").alias("country"))
    ).filter(F.col("country").isNotNull())
    counted = values.groupBy("country").agg(F.count(F.lit(1)).alias("rows"))
    aliases = read_table(spark, root, "country_aliases")
    return reporting.conform_values(counted, "country", aliases)


def conform_fund_names(spark: SparkSession, root: str) -> DataFrame:
    return names.conform_fund_names(
        _raw_funds(spark, root).select("fund_name").unionByName(_raw_companies(spark, root).select("fund_name"))
    )


def _masters(spark: SparkSession, root: str) -> DataFrame:
    """The fund names with their masters, made once for the jobs that read them several times."""
    return conform_fund_names(spark, root).checkpoint()


# -- published gold tables ---------------------------------------------------

def _publish(spark: SparkSession, root: str, target: str, name: str, df: DataFrame, *order: str) -> DataFrame:
    return publish(df, job_dir(spark, "warehouse", root), name, list(order), target)


def publish_fund_nav(spark: SparkSession, root: str, target: str = "prod") -> DataFrame:
    return _publish(spark, root, target, "fact_fund_nav_over_time", fund_nav(spark, root), "fund_name", "nav_date")


def publish_dim_funds(spark: SparkSession, root: str, target: str = "prod") -> DataFrame:
    return _publish(spark, root, target, "dim_funds", dim_funds(spark, root), "fund_name")


def publish_dim_company(spark: SparkSession, root: str, target: str = "prod") -> DataFrame:
    return _publish(spark, root, target, "dim_company", dim_company(spark, root), "company_id")


def publish_company_nav_by_ownership(spark: SparkSession, root: str, target: str = "prod") -> DataFrame:
    return _publish(spark, root, target, "fact_company_nav_over_time_m_one", company_nav_by_ownership(spark, root),
                    "fund_name", "company_id", "nav_date")


def publish_company_nav_by_allocation(spark: SparkSession, root: str, target: str = "prod") -> DataFrame:
    return _publish(spark, root, target, "fact_company_nav_over_time_m_two", company_nav_by_allocation(spark, root),
                    "fund_name", "company_id", "nav_date")


def publish_company_nav_comparison(spark: SparkSession, root: str, target: str = "prod") -> DataFrame:
    return _publish(spark, root, target, "fact_company_nav_all", company_nav_comparison(spark, root),
                    "fund_name", "company_id", "nav_date")


def register_fund_events(spark: SparkSession, root: str) -> DataFrame:
    """The staged ledger, which SQL can then read as ``stg_fund_data``."""
    staged = stage_fund_events(spark, root)
    warehouse.register_views({"stg_fund_data": staged})
    return staged


# -- feed monitoring ---------------------------------------------------------

def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.late_arrivals(_raw_funds(spark, root), "fund").unionByName(
        monitoring.late_arrivals(_raw_companies(spark, root), "company")
    )


def repeated_extract_rows(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.repeated_rows(_raw_funds(spark, root), "fund_transactions").unionByName(
        monitoring.repeated_rows(_raw_companies(spark, root), "company_transactions")
    )


def approx_feed_profile(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.column_profile(_raw_funds(spark, root), "fund_transactions").unionByName(
        monitoring.column_profile(_raw_companies(spark, root), "company_transactions")
    )


def feed_monitor(spark: SparkSession, root: str) -> DataFrame:
    daily = monitoring.daily_arrivals(_raw_funds(spark, root), "fund").unionByName(
        monitoring.daily_arrivals(_raw_companies(spark, root), "company")
    )
    return monitoring.feed_monitor(daily)


# -- landing ingestion -------------------------------------------------------

def _ingest(spark: SparkSession, root: str, parse, name: str) -> DataFrame:
    rows, bad = parse(read_table(spark, root, "extract_lines"))
    work = run_dir(spark, name, root)
    write_table(bad, os.path.join(work, "quarantine"))
    path = write_table(rows, os.path.join(work, "raw"), sort_by=["file_name", "line_number"])
    return spark.read.parquet(path)


def ingest_fund_extract(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, extracts.ingest_fund_extract, "fund_extract")


def ingest_company_extract(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, extracts.ingest_company_extract, "company_extract")


def quarantine_fund_events(spark: SparkSession, root: str) -> DataFrame:
    clean, quarantined = staging.split_fund_events(staged_funds(spark, root))
    work = job_dir(spark, "fund_ledger", root)
    write_table(clean, os.path.join(work, "ledger"))
    path = write_table(quarantined, os.path.join(work, "quarantine"))
    return spark.read.parquet(path)


# -- the whole build ---------------------------------------------------------

def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.build_warehouse(
        spark, _raw_funds(spark, root), _raw_companies(spark, root),
        job_dir(spark, "warehouse", root), holidays=read_table(spark, root, "holidays"),
    )


def compare_warehouse_builds(spark: SparkSession, root: str) -> DataFrame:
    """How the rows that arrived since REFRESH_CUTOFF change each gold table; the changed rows are stored
    beside the two builds, and published tables stay as they are."""
    raw = _raw_funds(spark, root), _raw_companies(spark, root)
    before = [rows.filter(F.col("received_at") < F.lit(REFRESH_CUTOFF).cast("timestamp")) for rows in raw]
    work = job_dir(spark, "release_check", root)
    old = releases.build_tables(spark, *before, os.path.join(work, "old"))
    new = releases.build_tables(spark, *raw, os.path.join(work, "new"))
    return releases.compare_builds(old, new, os.path.join(work, "changes"))


def publish_warehouse_from_landing(spark: SparkSession, root: str, target: str = "prod") -> DataFrame:
    """All relations built from the landed files and named in the catalog, with their row counts."""
    work = job_dir(spark, "named_warehouse", root)
    return catalog.publish_from_landing(spark, read_table(spark, root, "extract_lines"), work, target)


def refresh_fund_nav_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The published fund NAV, brought up to date with the rows that arrived since the last call.

    The first call publishes what had arrived by REFRESH_CUTOFF and then merges the rest."""
    raw = _raw_funds(spark, root)
    work = job_dir(spark, "fund_nav_merged", root)
    table, record = state.fund_nav_table(os.path.join(work, "state")), os.path.join(work, "merges")
    if not path_exists(spark, record):
        incremental.merge_arrivals(table, raw.filter(F.col("received_at") < F.lit(REFRESH_CUTOFF).cast("timestamp")), record)
    incremental.merge_arrivals(table, raw, record)
    return table.read(spark)


# -- streams -----------------------------------------------------------------

def _stored_dimension(spark: SparkSession, dim: DataFrame, path: str) -> DataFrame:
    """Write a dimension once and read it back, so every micro-batch joins
    the same snapshot without recomputing it."""
    return spark.read.parquet(write_table(dim, path))


def _frequent(spark: SparkSession, staged: DataFrame, column: str, work: str) -> DataFrame:
    """The names that very many rows have, stored likewise."""
    found = dimensions.frequent_names(staged.filter(~is_blank(column)).select(entity_name(column).alias(column)), column)
    return _stored_dimension(spark, found, os.path.join(work, f"frequent_{column}"))


def enrich_fund_event_stream(spark: SparkSession, root: str) -> DataFrame:
    work = job_dir(spark, "enriched_fund_events", root)
    dim = _stored_dimension(spark, dimensions.dim_funds(staged_funds(spark, root)), os.path.join(work, "dim_funds"))
    stream = read_stream(spark, table_path(root, "fund_transactions"), FUND_RAW_SCHEMA)
    frequent = _frequent(spark, staged_funds(spark, root), "fund_name", work)
    enrich.append_to_sink(enrich.enrich_fund_events(stream, dim, frequent), os.path.join(work, "sink"),
                          os.path.join(work, "checkpoint"))
    return spark.read.parquet(os.path.join(work, "sink"))


def enrich_company_valuation_stream(spark: SparkSession, root: str) -> DataFrame:
    work = job_dir(spark, "enriched_company_events", root)
    dim_f = _stored_dimension(spark, dimensions.dim_funds(staged_funds(spark, root)), os.path.join(work, "dim_funds"))
    dim_c = _stored_dimension(
        spark, dimensions.dim_company(staged_companies(spark, root)), os.path.join(work, "dim_company")
    )
    stream = read_stream(spark, table_path(root, "company_transactions"), COMPANY_RAW_SCHEMA)
    frequent = [_frequent(spark, staged_companies(spark, root), column, work) for column in ("fund_name", "company_id")]
    enrich.append_to_sink(enrich.enrich_company_events(stream, dim_f, dim_c, *frequent), os.path.join(work, "sink"),
                          os.path.join(work, "checkpoint"))
    return spark.read.parquet(os.path.join(work, "sink"))


def stream_company_valuations(spark: SparkSession, root: str) -> DataFrame:
    work = job_dir(spark, "company_valuations", root)
    table = state.company_valuation_table(os.path.join(work, "state"))
    stream = read_stream(spark, table_path(root, "company_transactions"), COMPANY_RAW_SCHEMA, FILES_PER_BATCH)
    table.run(stream, os.path.join(work, "checkpoint"))
    return table.read(spark)


def stream_fund_nav(spark: SparkSession, root: str) -> DataFrame:
    work = job_dir(spark, "fund_nav_stream", root)
    table = state.fund_nav_table(os.path.join(work, "state"))
    stream = read_stream(spark, table_path(root, "fund_transactions"), FUND_RAW_SCHEMA, FILES_PER_BATCH)
    table.run(stream, os.path.join(work, "checkpoint"))
    return table.read(spark)


def stream_arrival_counts(spark: SparkSession, root: str) -> DataFrame:
    work = job_dir(spark, "arrival_counts", root)
    rows = arrivals.arrival_rows(
        read_stream(spark, table_path(root, "fund_transactions"), FUND_RAW_SCHEMA), "fund"
    ).unionByName(
        arrivals.arrival_rows(
            read_stream(spark, table_path(root, "company_transactions"), COMPANY_RAW_SCHEMA), "company"
        )
    )
    sink = os.path.join(work, "counts")
    arrivals.run_arrival_counts(arrivals.arrival_counts(rows), sink, os.path.join(work, "checkpoint"))
    return spark.read.parquet(sink)


# -- investor reporting ------------------------------------------------------

def fund_irr(spark: SparkSession, root: str) -> DataFrame:
    return returns.fund_irr(fund_nav_as_of(spark, root), daily_net_flows(spark, root))


def fund_nav_restatements(spark: SparkSession, root: str) -> DataFrame:
    staged = staging.stage_fund_events(_raw_funds(spark, root), keep=("received_at",))
    return nav.fund_nav_restatements(staged, fund_nav_quarter_end(spark, root), QUARTER_END_LIMIT)


def forecast_fund_cash_flows(spark: SparkSession, root: str) -> DataFrame:
    """Calls and distributions to expect in the eight quarters after the report date, from funds of the same age."""
    events = names.with_master_names(staged_funds(spark, root), _masters(spark, root))
    return forecast.forecast_cash_flows(events, REPORT_DATE)


def fund_performance_multiples(spark: SparkSession, root: str) -> DataFrame:
    return reporting.fund_performance_multiples(
        staged_funds(spark, root), nav.fund_nav_as_of(nav_series(spark, root), REPORT_DATE), REPORT_DATE
    )


def fund_cash_flow_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    return reporting.fund_cash_flow_by_quarter(staged_funds(spark, root))


def fund_nav_by_quarter_and_region(spark: SparkSession, root: str) -> DataFrame:
    return reporting.fund_nav_by_quarter_and_region(
        nav.fund_nav_quarter_end(nav_series(spark, root), QUARTER_END_LIMIT),
        dimensions.dim_funds(staged_funds(spark, root)),
    )


def fund_nav_bridge_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    return reporting.fund_nav_bridge_by_quarter(
        nav.fund_nav_quarter_end(nav_series(spark, root), QUARTER_END_LIMIT), staged_funds(spark, root)
    )


def dim_funds_history(spark: SparkSession, root: str) -> DataFrame:
    staged = reporting.conform_column(staged_funds(spark, root), "country", read_table(spark, root, "country_aliases"))
    return dimensions.dim_funds_history(staged)


def allocate_fund_nav_exactly(spark: SparkSession, root: str) -> DataFrame:
    """Company NAVs for statements, which add up to the fund NAV to the cent."""
    return company_nav.allocate_exactly(company_valuations(spark, root), fund_nav(spark, root))


# -- histories and proposals ---------------------------------------------------

def propose_company_names(spark: SparkSession, root: str) -> DataFrame:
    """A master for each misspelled or varying company name."""
    return names.propose_names(_raw_companies(spark, root), "company_name")


def feed_alarms_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Weeks in which an extract had unusually many or few rows for that point of the quarter."""
    return monitoring.season_alarms(_raw_funds(spark, root), "fund").unionByName(
        monitoring.season_alarms(_raw_companies(spark, root), "company"))


def data_test_history(spark: SparkSession, root: str) -> DataFrame:
    """Failures of the raw extracts' tests per arrival day; each call tests only what arrived since the last."""
    work = job_dir(spark, "data_test_history", root)
    results = os.path.join(work, "results")
    schema = "table_name string, column_name string, test string, arrival_day date, rows long, failures long"
    for table, raw, tests in (("fund_transactions", _raw_funds(spark, root), data_tests.fund_raw_tests()),
                              ("company_transactions", _raw_companies(spark, root), data_tests.company_raw_tests())):
        incremental.merge_new(raw, os.path.join(work, f"tested_{table}"), lambda rows, batch: write_table(
            quality.daily_failures(rows, table, tests), os.path.join(results, f"{table}-{batch}")))
    if not path_exists(spark, results):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{results}/*").groupBy("table_name", "column_name", "test", "arrival_day").agg(
        F.sum("rows").alias("rows"), F.sum("failures").alias("failures"))


def resolve_early_company_events(spark: SparkSession, root: str) -> DataFrame:
    """Company events with their fund's key, also where the fund arrives after them."""
    work = job_dir(spark, "early_company_events", root)
    waiting = late_members.WaitingEvents(os.path.join(work, "state"))
    companies = read_stream(spark, table_path(root, "company_transactions"), COMPANY_RAW_SCHEMA, FILES_PER_BATCH)
    funds = read_stream(spark, table_path(root, "fund_transactions"), FUND_RAW_SCHEMA, FILES_PER_BATCH)
    waiting.run(late_members.arrivals(companies, funds), os.path.join(work, "checkpoint"))
    return waiting.read(spark)


def missing_valuations(spark: SparkSession, root: str) -> DataFrame:
    """Funds and holdings whose valuation is missing for whole quarters, to be asked for."""
    masters = _masters(spark, root)
    funds = valuations.fund_valuations(names.with_master_names(staged_funds(spark, root), masters))
    holdings = valuations.company_valuations(names.with_master_names(staged_companies(spark, root), masters))
    columns = ["fund_name", "company_id", "valuation_date", "valuation_amount"]
    both = funds.withColumn("company_id", F.lit(None).cast("string")).select(*columns).unionByName(holdings.select(*columns))
    return valuations.missing_quarters(both, ["fund_name", "company_id"], CHASE_UNTIL)


def repair_fund_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One clean ledger of fund events, so that no call or distribution counts twice.

    SQL reads it as ``silver_prod_analytics_staging.fund_ledger``, and the unusable rows
    with their reasons as ``fund_ledger_rejects`` beside it."""
    work = job_dir(spark, "repaired_ledger", root)
    clean, rejected = staging.split_fund_events(staging.stage_fund_events(_raw_funds(spark, root), keep=("received_at",)))
    masters = _masters(spark, root)
    unnamed = clean.join(masters.select(F.col("fund_name").alias("known")), entity_name("fund_name") == F.col("known"), "left_anti")
    catalog.store_table(
        rejected.unionByName(unnamed.withColumn("reasons", F.array(F.lit("blank_fund")))), "silver", "fund_ledger_rejects", work)
    named = reporting.conform_column(names.with_master_names(clean, masters), "country", read_table(spark, root, "country_aliases"))
    return catalog.store_table(staging.merge_deliveries(named), "silver", "fund_ledger", work)


def fund_marks_against_peers(spark: SparkSession, root: str) -> DataFrame:
    """Funds that value shared companies higher or lower than others do; company 1 stands for other assets in each."""
    rows = names.with_master_names(staged_companies(spark, root), _masters(spark, root))
    return valuations.marks_against_peers(valuations.company_valuations(rows).filter("company_id != '1'"))
