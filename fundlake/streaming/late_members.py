"""Company events that wait for their fund.

Both extracts are read as streams. An event whose fund is known gets the
fund's key and is passed on; others wait, in a stored table, until a row with
their fund's name arrives. At the end of the input, those whose fund never came are
released with the unknown key.

A micro-batch reads what the one before it left waiting and the funds known
by then, and writes its own. These tables alternate between two places, and
what is passed on lies in a partition for each batch, so a batch that is repeated after a
failure replaces its own rows and nothing else."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.keys import UNKNOWN_KEY, surrogate_key
from fundlake.functions.text import entity_name, is_blank
from fundlake.operators.dimensions import size_checked_broadcast
from fundlake.operators.staging import stage_company_events
from fundlake.sources.sinks import path_exists
from fundlake.streaming.sources import run_to_completion

EVENT = "fund_name string, company_id string, transaction_date date, transaction_amount decimal(18,2), received_at timestamp"
RESOLVED = f"fund_key string, {EVENT}, fund_arrived_at timestamp, waited boolean"


def _fund(name: str = "fund_name"):
    return F.when(~is_blank(name), entity_name(name)).alias("fund")


def arrivals(companies: DataFrame, funds: DataFrame) -> DataFrame:
    """One stream of both extracts: staged company events, and fund rows as (fund, received_at)."""
    events = stage_company_events(companies, keep=("received_at",)).select(
        F.lit(False).alias("is_fund"), _fund(), "fund_name", "company_id", "transaction_date", "transaction_amount", "received_at")
    return events.unionByName(funds.select(F.lit(True).alias("is_fund"), _fund(), "received_at"), allowMissingColumns=True)


class WaitingEvents:
    """Company events with their fund's key, kept under ``root`` as both extracts arrive."""

    def __init__(self, root: str):
        self.passed, self.released, self.batches = (os.path.join(root, name) for name in ("passed", "released", "batches"))
        self.places = [{name: os.path.join(root, f"{name}-{k}") for name in ("funds", "waiting")} for k in range(2)]

    def _left(self, spark: SparkSession, name: str, batch: int, schema: str) -> DataFrame:
        """What a batch left; nothing before the first."""
        return spark.read.schema(schema).parquet(self.places[batch % 2][name]) if batch >= 0 else spark.createDataFrame([], schema)

    def apply_batch(self, rows: DataFrame, batch: int) -> None:
        spark, place = rows.sparkSession, self.places[batch % 2]
        came = rows.filter("is_fund and fund is not null").select("fund", F.col("received_at").alias("fund_arrived_at"))
        funds = "fund string, fund_arrived_at timestamp"
        known = self._left(spark, "funds", batch - 1, funds).unionByName(came).groupBy("fund").agg(F.min("fund_arrived_at").alias("fund_arrived_at"))
        known.write.mode("overwrite").parquet(place["funds"])
        events = self._left(spark, "waiting", batch - 1, f"fund string, {EVENT}").unionByName(rows.filter("not is_fund").drop("is_fund"))
        # Batches of a stream are planned without runtime statistics, so the size is checked here.
        found = events.join(size_checked_broadcast(self._left(spark, "funds", batch, funds)), "fund", "left")
        self._resolved(found.filter("fund_arrived_at is not null")).write.mode("overwrite").parquet(f"{self.passed}/batch={batch}")
        found.filter("fund_arrived_at is null").drop("fund_arrived_at").write.mode("overwrite").parquet(place["waiting"])
        spark.createDataFrame([(batch,)], "number long").coalesce(1).write.mode("append").parquet(self.batches)

    @staticmethod
    def _resolved(found: DataFrame) -> DataFrame:
        arrived = F.col("fund_arrived_at")
        return found.select(
            F.when(arrived.isNull(), UNKNOWN_KEY).otherwise(surrogate_key("fund")).alias("fund_key"), "fund_name", "company_id",
            "transaction_date", "transaction_amount", "received_at", arrived, F.coalesce(arrived > F.col("received_at"), F.lit(False)).alias("waited"))

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        """Take in all input there is, then release what still waits.

        Should more input come later, released events take their key from a fund that arrives then."""
        spark = stream.sparkSession
        run_to_completion(stream.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        last = spark.read.schema("number long").parquet(self.batches).agg(F.max("number")).first()[0] if path_exists(spark, self.batches) else -1
        waiting = self._left(spark, "waiting", last, f"fund string, {EVENT}").withColumn("fund_arrived_at", F.lit(None).cast("timestamp"))
        self._resolved(waiting).write.mode("overwrite").parquet(self.released)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every event once: those passed on, and those released at the end."""
        released = spark.read.schema(RESOLVED).parquet(self.released)
        if not path_exists(spark, self.passed):
            return released
        return spark.read.schema(RESOLVED).parquet(f"{self.passed}/*").unionByName(released)
