"""Shared inputs of the composed jobs: staged extracts and their derived
relations, built lazily from a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.operators import nav, staging
from fundlake.sources.tables import read_table

# Default parameters of the published reports.
AS_OF = "2026-06-30"
REPORT_DATE = "2025-12-31"
QUARTER_END_LIMIT = "2026-06-30"


def staged_funds(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_fund_events(read_table(spark, root, "fund_transactions"))


def staged_companies(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_company_events(read_table(spark, root, "company_transactions"))


def nav_series(spark: SparkSession, root: str, same_day_flows: bool = True) -> DataFrame:
    return nav.nav_series_from_ledger(staged_funds(spark, root), same_day_flows=same_day_flows)
