"""Stream-maintained tables: deduplicated company valuations and the
published fund NAV.

Arriving rows are kept in a *ledger* partitioned by ``slice`` — a hash
bucket of the entity plus the year (or month) of the transaction date — and by
micro-batch. Each micro-batch:

1. writes its rows into ``ledger/slice=*/batch=<id>`` with dynamic partition
   overwrite, so a replayed batch replaces exactly its own files;
2. recomputes only the slices it touched from the ledger (partition
   pruning reads just those slices) and replaces them in the derived tables.

Work per batch therefore follows the slices it touched, not the whole
history, even when one fund holds a large share of all rows: a late row
re-reads one period (a year by default) of one bucket. The fund NAV needs a fund's whole
history, so it is rebuilt from day-level rows (one per fund and day), kept
per slice, for the touched buckets only."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.text import entity_name, is_blank
from fundlake.operators import nav, valuations
from fundlake.operators.staging import stage_company_events, stage_fund_events
from fundlake.sources.sinks import path_exists
from fundlake.sources.tables import COMPANY_RAW_SCHEMA, FUND_RAW_SCHEMA
from fundlake.streaming.sources import run_to_completion

# Defaults sized for a small deployment; a large one raises the bucket count
# and may slice by month ("yyyyMM") instead of year.
DEFAULT_BUCKETS = 8
DEFAULT_PERIOD = "yyyy"
# Tasks that share the rows of one slice when it is written.
WRITERS = 4


def bucket_of(cols: list[Column], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def slice_of(bucket: Column, day: Column, period: str = DEFAULT_PERIOD) -> Column:
    """Partition label ``<bucket>-<period>`` of an entity bucket and a day."""
    return F.format_string("%d-%s", bucket, F.date_format(day, period))


def _dynamic_overwrite(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the partitions present in ``df``; several tasks write each, as
    one large fund may fill most of a slice."""
    (
        df.repartition(*partition_by, F.pmod(F.xxhash64(*df.columns), F.lit(WRITERS)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


class _Maintained:
    """Shared mechanics: a sliced ledger, a result table and a stream runner."""

    def __init__(self, root: str, buckets: int, period: str = DEFAULT_PERIOD):
        self.root = root
        self.buckets = buckets
        self.period = period
        self.ledger = os.path.join(root, "ledger")
        self.table = os.path.join(root, "table")

    def _append(self, rows: DataFrame, batch_id: int) -> tuple[list[str], list[int]]:
        """Write a batch into the ledger; return the touched slices and
        buckets (at most buckets x months small values)."""
        rows = rows.withColumn("batch", F.lit(int(batch_id))).persist()
        try:
            touched = rows.select("slice", "bucket").distinct().collect()
            if touched:
                _dynamic_overwrite(rows.drop("bucket"), self.ledger, ["slice", "batch"])
        finally:
            rows.unpersist()
        return sorted({r.slice for r in touched}), sorted({r.bucket for r in touched})

    def _history(self, spark: SparkSession, slices: list[str]) -> DataFrame:
        return spark.read.parquet(self.ledger).filter(F.col("slice").isin(slices)).drop("batch")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def of_all(self, raw: DataFrame) -> DataFrame:
        """What the table holds once all of the raw rows have arrived."""
        raise NotImplementedError

    def read(self, spark: SparkSession) -> DataFrame:
        """The table so far; empty while no usable row has arrived."""
        if not path_exists(spark, self.table):
            return self.of_all(spark.createDataFrame([], self.raw_schema))
        return spark.read.parquet(self.table).drop("slice", "bucket")

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        q = (
            stream.writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        run_to_completion(q)


class CompanyValuationTable(_Maintained):
    """One valuation per (fund, company, day) under the lowest-index rule,
    kept equal to the batch result over all rows seen so far."""

    raw_schema = COMPANY_RAW_SCHEMA

    def of_all(self, raw: DataFrame) -> DataFrame:
        return valuations.company_valuations(stage_company_events(raw))

    def _prepare(self, batch: DataFrame) -> DataFrame:
        staged = stage_company_events(batch).filter(
            (F.col("transaction_type") == "VALUATION")
            & F.col("transaction_date").isNotNull()
            & ~is_blank("fund_name")
            & ~is_blank("company_id")
        )
        bucket = bucket_of([entity_name("fund_name"), entity_name("company_id")], self.buckets)
        return staged.withColumn("bucket", bucket).withColumn(
            "slice", slice_of(F.col("bucket"), F.col("transaction_date"), self.period)
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        slices, _ = self._append(self._prepare(batch), batch_id)
        if not slices:
            return
        best = valuations.company_valuations(self._history(batch.sparkSession, slices))
        bucket = bucket_of([F.col("fund_name"), F.col("company_id")], self.buckets)
        _dynamic_overwrite(
            best.withColumn("slice", slice_of(bucket, F.col("valuation_date"), self.period)), self.table, ["slice"]
        )


class FundNavTable(_Maintained):
    """The published fund NAV. Touched slices refresh the fund-day rows;
    touched buckets rebuild their funds' NAV from those day rows, so late
    valuations and flows revise or remove earlier rows."""

    raw_schema = FUND_RAW_SCHEMA

    def __init__(self, root: str, buckets: int, period: str = DEFAULT_PERIOD):
        super().__init__(root, buckets, period)
        self.days = os.path.join(root, "days")

    def of_all(self, raw: DataFrame) -> DataFrame:
        return nav.fund_nav(nav.nav_series_from_ledger(stage_fund_events(raw)))

    def _prepare(self, batch: DataFrame) -> DataFrame:
        staged = stage_fund_events(batch).filter(
            F.col("transaction_type").isin("VALUATION", "CALL", "DISTRIBUTION")
            & F.col("transaction_date").isNotNull()
            & ~is_blank("fund_name")
        )
        return staged.withColumn("bucket", bucket_of([entity_name("fund_name")], self.buckets)).withColumn(
            "slice", slice_of(F.col("bucket"), F.col("transaction_date"), self.period)
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        slices, buckets = self._append(self._prepare(batch), batch_id)
        if not slices:
            return
        days = nav.fund_event_days(self._history(spark, slices))
        bucket = bucket_of([F.col("fund_name")], self.buckets)
        days = days.withColumn("bucket", bucket).withColumn("slice", slice_of(F.col("bucket"), F.col("nav_date"), self.period))
        _dynamic_overwrite(days, self.days, ["bucket", "slice"])
        fund_days = spark.read.parquet(self.days).filter(F.col("bucket").isin(buckets)).drop("slice")
        published = nav.fund_nav(nav.series_from_days(fund_days.drop("bucket")))
        _dynamic_overwrite(
            published.withColumn("bucket", bucket_of([F.col("fund_name")], self.buckets)), self.table, ["bucket"]
        )


def company_valuation_table(
    root: str, buckets: int = DEFAULT_BUCKETS, period: str = DEFAULT_PERIOD
) -> CompanyValuationTable:
    return CompanyValuationTable(root, buckets, period)


def fund_nav_table(root: str, buckets: int = DEFAULT_BUCKETS, period: str = DEFAULT_PERIOD) -> FundNavTable:
    return FundNavTable(root, buckets, period)
