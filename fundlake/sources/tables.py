"""Readers for the landed tables.

A data root is a folder holding one Parquet dataset per table, named
``<table>.parquet``. Raw extracts are all-text by design: every value is
kept exactly as delivered and typed later by the staging operators."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


FUND_COLUMNS = (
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
COMPANY_COLUMNS = (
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

FUND_RAW_SCHEMA = T.StructType(
    _text(*FUND_COLUMNS) + [T.StructField("received_at", T.TimestampType(), True)]
)
COMPANY_RAW_SCHEMA = T.StructType(
    _text(*COMPANY_COLUMNS, "_c10", "_c11")
    + [T.StructField("received_at", T.TimestampType(), True)]
)
EXTRACT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_number", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)
HOLIDAYS_SCHEMA = T.StructType(
    [
        T.StructField("holiday_date", T.DateType(), True),
        T.StructField("holiday_name", T.StringType(), True),
    ]
)
COUNTRY_ALIASES_SCHEMA = T.StructType(_text("alias", "canonical"))

SCHEMAS = {
    "fund_transactions": FUND_RAW_SCHEMA,
    "company_transactions": COMPANY_RAW_SCHEMA,
    "extract_lines": EXTRACT_LINES_SCHEMA,
    "holidays": HOLIDAYS_SCHEMA,
    "country_aliases": COUNTRY_ALIASES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (no inference)."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def _csv_reader(spark: SparkSession, width: int):
    schema = T.StructType([T.StructField(f"_f{i}", T.StringType(), True) for i in range(width)])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def read_fund_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read fund extract CSV files (a file, folder or glob) as all-text rows.

    The header line of each file is skipped and fields are bound by
    position, so padded or misspelled header names do not matter; values
    keep their padding and thousands commas for the staging parsers."""
    df = _csv_reader(spark, len(FUND_COLUMNS)).csv(path)
    return df.toDF(*FUND_COLUMNS)


def read_company_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read company extract CSV files as all-text rows: ten named fields
    bound by position; the two unnamed trailing fields are dropped."""
    df = _csv_reader(spark, len(COMPANY_COLUMNS) + 2).csv(path)
    return df.toDF(*COMPANY_COLUMNS, "_c10", "_c11").drop("_c10", "_c11")
