"""The declared data-quality suite of the warehouse: 64 warning-level
checks on the raw extracts, silver views, dimensions and facts, plus the
duplicate-company-name check."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlake.functions.parse import parse_day_first_date, parse_plain_decimal
from fundlake.operators.quality import Check

# Accepted transaction types: raw fund, raw company and staged fund values.
RAW_FUND_TYPES = ("Commitment", "Valuation", "Call", "Distribution")
RAW_COMPANY_TYPES = ("Valuation",)
STAGED_FUND_TYPES = ("COMMITMENT", "CALL", "DISTRIBUTION", "VALUATION")

_NOT_NULL_KEYS = "fund_key is not null and nav_date_key is not null"
_NOT_NULL_COMPANY_KEYS = _NOT_NULL_KEYS + " and company_key is not null"


def _nn(table: str, *cols: str) -> list[Check]:
    return [Check(table, "not_null", c) for c in cols]


def _unique(table: str, *cols: str) -> list[Check]:
    return [Check(table, "unique", c) for c in cols]


def _rel(table: str, col: str, parent: str, parent_field: str) -> Check:
    return Check(table, "relationship", col, parent=parent, parent_field=parent_field)


def _company_fact(table: str) -> list[Check]:
    return [
        Check(table, "unique_combination", "fund_key,company_key,nav_date_key",
              columns=("fund_key", "company_key", "nav_date_key"), where=_NOT_NULL_COMPANY_KEYS),
        *_nn(table, "fund_key"),
        _rel(table, "fund_key", "dim_funds", "fund_key"),
        *_nn(table, "company_key"),
        _rel(table, "company_key", "dim_company", "company_key"),
        *_nn(table, "nav_date_key"),
        _rel(table, "nav_date_key", "dim_date", "date_key"),
        Check(table, "accepted_values", "is_current_company", values=(True, False)),
    ]


def declared_checks() -> list[Check]:
    """The suite, in declaration order (64 checks)."""
    return [
        # raw fund extract (8)
        *_nn("fund_data", "fund_name"),
        Check("fund_data", "accepted_values", "transaction_type", values=RAW_FUND_TYPES),
        *_nn("fund_data", "transaction_date"),
        Check("fund_data", "expression", "transaction_date", name="date_parses_fund_data_transaction_date",
              predicate=parse_day_first_date("transaction_date").isNotNull()),
        *_nn("fund_data", "fund_size"),
        Check("fund_data", "expression", "fund_size", name="number_parses_fund_data_fund_size",
              predicate=parse_plain_decimal("fund_size", 18, 2).isNotNull()),
        Check("fund_data", "expression", "transaction_index", name="number_parses_fund_data_transaction_index",
              predicate=parse_plain_decimal("transaction_index", 18, 6).isNotNull()),
        *_nn("fund_data", "transaction_amount"),
        # raw company extract (4)
        Check("company_data", "expression", "transaction_date", name="date_parses_company_data_transaction_date",
              predicate=parse_day_first_date("transaction_date").isNotNull()),
        *_nn("company_data", "company_name"),
        Check("company_data", "accepted_values", "transaction_type", values=RAW_COMPANY_TYPES),
        *_nn("company_data", "transaction_amount"),
        # fund events view (5)
        *_nn("fund_events_v", "fund_name", "transaction_date", "transaction_type"),
        Check("fund_events_v", "accepted_values", "transaction_type", values=STAGED_FUND_TYPES),
        *_nn("fund_events_v", "transaction_amount"),
        # company valuations view (5)
        Check("company_valuations_v", "unique_combination", "fund_name,company_id,valuation_date",
              columns=("fund_name", "company_id", "valuation_date")),
        *_nn("company_valuations_v", "fund_name", "company_id", "valuation_date", "valuation_amount"),
        # ownership view (4)
        Check("fund_ownership_v", "unique_combination", "fund_name,asof_date", columns=("fund_name", "asof_date")),
        *_nn("fund_ownership_v", "fund_name", "asof_date", "ownership_pct"),
        # dimensions (4 + 4 + 5)
        *_nn("dim_funds", "fund_key"), *_unique("dim_funds", "fund_key"),
        *_nn("dim_funds", "fund_name"), *_unique("dim_funds", "fund_name"),
        *_nn("dim_company", "company_key"), *_unique("dim_company", "company_key"),
        *_nn("dim_company", "company_id"), *_unique("dim_company", "company_id"),
        *_nn("dim_date", "date_key"), *_unique("dim_date", "date_key"),
        *_nn("dim_date", "date_id"), *_unique("dim_date", "date_id"),
        *_unique("dim_date", "date"),
        # fund NAV fact (5)
        Check("fact_fund_nav_over_time", "unique_combination", "fund_key,nav_date_key",
              columns=("fund_key", "nav_date_key"), where=_NOT_NULL_KEYS),
        *_nn("fact_fund_nav_over_time", "fund_key"),
        _rel("fact_fund_nav_over_time", "fund_key", "dim_funds", "fund_key"),
        *_nn("fact_fund_nav_over_time", "nav_date_key"),
        _rel("fact_fund_nav_over_time", "nav_date_key", "dim_date", "date_key"),
        # company NAV facts (8 + 8)
        *_company_fact("fact_company_nav_over_time_m_one"),
        *_company_fact("fact_company_nav_over_time_m_two"),
        # comparison fact (4)
        _rel("fact_company_nav_all", "fund_key", "dim_funds", "fund_key"),
        _rel("fact_company_nav_all", "company_key", "dim_company", "company_key"),
        _rel("fact_company_nav_all", "nav_date_key", "dim_date", "date_key"),
        *_nn("fact_company_nav_all", "company_nav_m1"),
    ]


def duplicate_name_report(raw_companies):
    """The duplicate-company-name check as one report row."""
    from fundlake.operators.quality import conflicting_company_names

    bad = conflicting_company_names(raw_companies)
    return bad.agg(
        F.lit("company_data").alias("table_name"),
        F.lit("dup_company_names_for_same_id").alias("check_name"),
        F.lit("distinct_names").alias("check_kind"),
        F.lit("company_id").alias("column_name"),
        F.lit("warn").alias("severity"),
        F.count(F.lit(1)).alias("failures"),
    )


def raw_tests(types: tuple[str, ...], filled: tuple[str, ...], parsed: dict[str, Column]) -> dict[tuple[str, str], Column]:
    """Conditions for rows that fail, by column and test, over one raw extract.

    ``filled`` columns may not be NULL, the transaction type must be one of
    ``types`` or NULL, and ``parsed`` gives the staged values of columns that must have one."""
    kind = F.col("transaction_type")
    return (
        {(column, "not_null"): F.col(column).isNull() for column in filled}
        | {("transaction_type", "accepted_values"): ~kind.isin(*types)}
        | {(column, "parses"): value.isNull() for column, value in parsed.items()}
    )


def fund_raw_tests() -> dict[tuple[str, str], Column]:
    return raw_tests(RAW_FUND_TYPES, ("fund_name", "fund_size", "transaction_date", "transaction_amount"), {
        "transaction_date": parse_day_first_date("transaction_date"), "fund_size": parse_plain_decimal("fund_size"),
        "transaction_index": parse_plain_decimal("transaction_index", 18, 6)})


def company_raw_tests() -> dict[tuple[str, str], Column]:
    return raw_tests(RAW_COMPANY_TYPES, ("company_name", "transaction_amount"), {"transaction_date": parse_day_first_date("transaction_date")})
