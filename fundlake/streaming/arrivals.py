"""Running arrival counts per extract and UTC arrival day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.parse import parse_day_first_date
from fundlake.operators.monitoring import LATE_AFTER_DAYS, arrival_day
from fundlake.streaming.sources import run_to_completion


def arrival_rows(raw_stream: DataFrame, extract: str, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    d = parse_day_first_date("transaction_date")
    day = arrival_day()
    return raw_stream.select(
        F.lit(extract).alias("extract"),
        day.alias("arrival_day"),
        d.isNull().alias("undated"),
        F.coalesce(F.datediff(day, d) > late_after, F.lit(False)).alias("late"),
    )


def arrival_counts(rows: DataFrame) -> DataFrame:
    """Counts per (extract, arrival_day). No watermark: a row arriving long
    after others still counts toward its own day; the state holds one row
    per extract and day."""
    return rows.groupBy("extract", "arrival_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("undated").cast("long").alias("undated_rows"),
        F.count_if("late").cast("long").alias("late_rows"),
    )


def run_arrival_counts(counts: DataFrame, sink: str, checkpoint: str) -> None:
    """Keep the sink equal to the running counts: every micro-batch writes
    the complete result, so a replayed batch rewrites the same table."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    q = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(q)
