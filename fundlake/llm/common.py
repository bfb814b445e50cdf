"""Helpers shared by the corpus operators: tables, word splitting, storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A stored table of a folder; works for any file system Spark reads."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def words(text: str | None) -> list[bytes]:
    """The words of a text: runs of bytes other than space and \\t to \\r."""
    return text.encode().split() if text else []


def lower_words(text: str | None) -> list[bytes]:
    """The words of a text with A-Z lower-cased and no other letter changed."""
    return text.encode().lower().split() if text else []


def by_text(function: Callable[[str | None], tuple], schema: str) -> Callable[[Column], Column]:
    """A column function giving a struct for each text, in Arrow batches."""
    names = [part.split()[0] for part in schema.split(",")]

    @F.pandas_udf(schema)
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([function(text) for text in batch], columns=names)

    return apply


def work_path(spark: SparkSession, name: str) -> str:
    """A new folder name in the shared folder that the session names."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Later steps then start from the files, not from the steps before, also
    when executors are lost."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_ids(documents: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The documents whose doc_id is among ``ids``, or not among them (``left_anti``); null equals null.

    The ids grow with the documents, so they are never broadcast: both sides
    are sorted and merged, whatever their size."""
    return documents.join(ids.hint("merge"), documents["doc_id"].eqNullSafe(ids["doc_id"]), how)
