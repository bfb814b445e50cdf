"""Staging: type the raw all-text extracts into event ledgers.

Every input row gives one output row (repeats stay repeated); text is
trimmed of U+0020 spaces with its case kept, the transaction type is
upper-cased, numbers and dates go through the strict parsers, and signs are
never changed. All of it is one projection, so it fuses with the Parquet scan
in a single whole-stage-codegen stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.parse import parse_day_first_date, parse_plain_decimal
from fundlake.functions.text import entity_name, is_blank, trim_spaces

EVENT_TYPES = ("COMMITMENT", "CALL", "DISTRIBUTION", "VALUATION")
FLOW_TYPES = ("CALL", "DISTRIBUTION")

STAGED_FUND_COLUMNS = (
    "fund_name",
    "fund_size",
    "transaction_type",
    "transaction_index",
    "transaction_date",
    "transaction_amount",
    "sector",
    "country",
    "region",
)
STAGED_COMPANY_COLUMNS = (
    "fund_name",
    "company_id",
    "company_name",
    "transaction_type",
    "transaction_index",
    "transaction_date",
    "transaction_amount",
    "sector",
    "country",
    "region",
)


def _typed_event_columns() -> dict[str, Column]:
    return {
        "transaction_type": F.upper(trim_spaces("transaction_type")),
        "transaction_index": parse_plain_decimal("transaction_index", 18, 6),
        "transaction_date": parse_day_first_date("transaction_date"),
        "transaction_amount": parse_plain_decimal("transaction_amount", 18, 2),
    }


def stage_fund_events(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type raw fund rows into the fund event ledger.

    ``keep`` names extra raw columns (such as ``received_at``) to carry
    through unchanged after the staged ones."""
    typed = _typed_event_columns()
    cols = [
        trim_spaces("fund_name").alias("fund_name"),
        parse_plain_decimal("fund_size", 18, 2).alias("fund_size"),
        typed["transaction_type"].alias("transaction_type"),
        typed["transaction_index"].alias("transaction_index"),
        typed["transaction_date"].alias("transaction_date"),
        typed["transaction_amount"].alias("transaction_amount"),
        trim_spaces("sector").alias("sector"),
        trim_spaces("country").alias("country"),
        trim_spaces("region").alias("region"),
    ]
    return raw.select(*cols, *[F.col(k) for k in keep])


def stage_company_events(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type raw company valuation rows; ``company_id`` stays text and the two
    unnamed trailing columns are dropped."""
    typed = _typed_event_columns()
    cols = [
        trim_spaces("fund_name").alias("fund_name"),
        trim_spaces("company_id").alias("company_id"),
        trim_spaces("company_name").alias("company_name"),
        typed["transaction_type"].alias("transaction_type"),
        typed["transaction_index"].alias("transaction_index"),
        typed["transaction_date"].alias("transaction_date"),
        typed["transaction_amount"].alias("transaction_amount"),
        trim_spaces("sector").alias("sector"),
        trim_spaces("country").alias("country"),
        trim_spaces("region").alias("region"),
    ]
    return raw.select(*cols, *[F.col(k) for k in keep])


def fund_events(staged: DataFrame) -> DataFrame:
    """The canonical fund ledger: staged fund events, unchanged."""
    return staged.select("*")


def keyed_fund_events(staged: DataFrame) -> DataFrame:
    """Staged fund rows with a usable fund: ``fund`` is the upper-cased
    trimmed name; rows with a NULL or blank name are left out."""
    return staged.filter(~is_blank("fund_name")).withColumn("fund", entity_name("fund_name"))


def quarantine_reasons(staged: DataFrame) -> Column:
    """Ordered reasons why a staged fund row cannot take part in NAV or
    ownership; an empty array means the row is usable."""
    t = F.col("transaction_type")
    reasons = [
        F.when(is_blank("fund_name"), F.lit("blank_fund")),
        F.when(t.isNull() | ~t.isin(*EVENT_TYPES), F.lit("bad_type")),
        F.when(F.col("transaction_date").isNull(), F.lit("bad_date")),
        F.when(F.col("transaction_amount").isNull(), F.lit("bad_amount")),
    ]
    return F.filter(F.array(*reasons), lambda r: r.isNotNull())


def split_fund_events(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged fund events into ``(clean, quarantined)``.

    Every staged row lands in exactly one side; the quarantined side carries
    an ``array<string>`` of reasons. Both sides come from one projection, so
    they can be written from a single persisted scan."""
    tagged = staged.withColumn("reasons", quarantine_reasons(staged))
    clean = tagged.filter(F.size("reasons") == 0).drop("reasons")
    quarantined = tagged.filter(F.size("reasons") > 0)
    return clean, quarantined


def merge_deliveries(events: DataFrame) -> DataFrame:
    """One row per event, however often it was delivered: rows that are equal in
    all staged columns, NULL included, with their number and arrival times."""
    return events.groupBy(*STAGED_FUND_COLUMNS).agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"))
