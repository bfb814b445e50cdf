"""Stateless enrichment of arriving extract rows with dimension keys.

Each row depends only on itself and the dimensions, so results do not
depend on batching. The dimensions are static DataFrames joined to every
micro-batch (stream-static left join)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.keys import UNKNOWN_KEY
from fundlake.functions.text import entity_name, is_blank
from fundlake.operators.dimensions import share_out, size_checked_broadcast
from fundlake.operators.staging import (
    STAGED_COMPANY_COLUMNS,
    STAGED_FUND_COLUMNS,
    stage_company_events,
    stage_fund_events,
)
from fundlake.streaming.sources import run_to_completion


def _lookup(df: DataFrame, dim: DataFrame, name: str, key: str, frequent: DataFrame | None) -> DataFrame:
    """``key`` of the member with the row's ``name``. Micro-batches may be planned without
    runtime statistics, so rows of ``frequent`` names are dealt to several tasks here."""
    keys = dim.filter(F.col(key) != UNKNOWN_KEY).select(name, F.col(key).alias("_key"))
    if frequent is None:
        frequent = df.sparkSession.createDataFrame([], "_frequent string")
    rows, copies = share_out(df, F.when(~is_blank(name), entity_name(name)), keys, name, frequent)
    joined = rows.join(size_checked_broadcast(copies), ["_name", "_share"], "left")
    return joined.withColumn(key, F.coalesce("_key", F.lit(UNKNOWN_KEY))).drop("_name", "_share", "_key")


def enrich_fund_events(raw_stream: DataFrame, dim_funds: DataFrame, frequent_funds: DataFrame | None = None) -> DataFrame:
    """Staged fund rows with received_at and the fund's dimension key."""
    staged = stage_fund_events(raw_stream, keep=("received_at",))
    out = _lookup(staged, dim_funds, "fund_name", "fund_key", frequent_funds)
    return out.select("fund_key", *STAGED_FUND_COLUMNS, "received_at")


def enrich_company_events(
    raw_stream: DataFrame, dim_funds: DataFrame, dim_company: DataFrame,
    frequent_funds: DataFrame | None = None, frequent_companies: DataFrame | None = None,
) -> DataFrame:
    """Staged company rows with received_at, fund key and company key."""
    staged = stage_company_events(raw_stream, keep=("received_at",))
    out = _lookup(staged, dim_funds, "fund_name", "fund_key", frequent_funds)
    out = _lookup(out, dim_company, "company_id", "company_key", frequent_companies)
    return out.select("fund_key", "company_key", *STAGED_COMPANY_COLUMNS, "received_at")


def append_to_sink(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append a stream to a Parquet sink, processing all available input
    and stopping."""
    q = (
        stream.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(q)
