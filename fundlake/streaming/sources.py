"""File-stream sources and query runners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landed table, be it a folder or a single file.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each
    micro-batch."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A pattern that fits this name alone: unlike a plain path, it may name a file.
    path = path.rstrip("/")
    return reader.parquet(path if path[-1] in "*?]}" else f"{path[:-1]}[{path[-1]}]")


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, re-raising
    any failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
