"""A small hand-made ledger covering the edge cases of the NAV rules.

All rows are made up for the tests. Amounts and sizes are written the way
the raw extracts write them (padding, thousands commas)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.sources.tables import COMPANY_RAW_SCHEMA, FUND_RAW_SCHEMA

AS_OF = "2021-02-01"

# fund_name, fund_size, transaction_type, transaction_index, transaction_date, transaction_amount
FUND_ROWS = [
    ("Alder", "1,000", "Call", "1", "31/12/2020", "5"),            # flow before any valuation
    ("Alder", "1,000", "Commitment", "1", "01/01/2021", "100"),
    ("Alder", "1,000", "Commitment", "2", "01/01/2021", "50"),     # same-day commitments
    ("Alder", "1,000", "Valuation", "1", "02/01/2021", "120"),
    ("Alder", "1,000", "Valuation", "1.5", "02/01/2021", "100"),   # higher index, lower amount
    ("Alder", "1,000", "Call", "1", "02/01/2021", "10"),           # flow on a valuation day
    ("Alder", "1,000", "Call", "1", "03/01/2021", "20"),
    ("Alder", "800", "Commitment", "1", "04/01/2021", "1,050"),    # smaller size, above 100%
    ("Alder", "800", "Distribution", "1", "05/01/2021", "-20"),    # NAV returns to 110
    ("Alder", "800", "Valuation", "1", "07/01/2021", "200"),       # anchor reset
    ("Birch", "0", "Commitment", "1", "01/01/2021", "10"),         # zero size
    ("Birch", "0", "Valuation", "1", "01/01/2021", "30"),
    ("Birch", "0", "Valuation", "1", "31/02/2021", "99"),          # impossible date
    ("Cedar", "500", "Fee", "1", "01/01/2021", "abc"),             # bad type and amount
]

# fund_name, company_id, company_name, transaction_index, transaction_date, transaction_amount
COMPANY_ROWS = [
    ("Alder", "ash", "Ash", "1", "02/01/2021", "300"),
    ("Alder", "ash", "Ash", "2", "02/01/2021", "999"),       # lowest index wins
    ("Alder", "bay", "Bay", "1", "02/01/2021", "600"),
    ("Alder", "ash", "Ash Ltd", "1", "05/01/2021", "400"),   # second name; no fund NAV that day
    ("Alder", "ash", "Ash", "1", "07/01/2021", "0"),         # zero total
    ("Birch", "bay", "Bay", "1", "01/01/2021", "50"),        # NULL ownership
]


def raw_funds(spark: SparkSession) -> DataFrame:
    rows = [r + (None, None, None, None) for r in FUND_ROWS]
    return spark.createDataFrame(rows, FUND_RAW_SCHEMA)


def raw_companies(spark: SparkSession) -> DataFrame:
    rows = [
        (f, cid, name, "Valuation", idx, d, amt, None, None, None, None, None, None)
        for f, cid, name, idx, d, amt in COMPANY_ROWS
    ]
    return spark.createDataFrame(rows, COMPANY_RAW_SCHEMA)
