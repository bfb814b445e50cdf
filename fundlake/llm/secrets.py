"""Secrets in texts, with a ledger of what has been scanned.

A text is known by its content: equal texts, in whichever documents or versions, are one
blob. The ledger has a row for each blob and version of the rules that was
scanned, and only pairs that it lacks are. Findings are then joined back to
every document that holds the blob."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.common import stored
from fundlake.sources.sinks import path_exists

#: Changes whenever a rule does.
VERSION = "1"
#: Kind, pattern, the group whose length counts, and its least length. The first three are the base.
RULES = (
    ("assign",
     r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Runs of 24 or more, tried only where a run begins.
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
    ("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0),
    ("forge", r"(?<![A-Za-z0-9])gh[opsru]_[A-Za-z0-9]{36,}", 0, 0),
    ("chat", r"(?<![A-Za-z0-9])xox[abeprs]-[A-Za-z0-9-]{10,}", 0, 0),
    ("jwt", r"(?<![A-Za-z0-9])eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 0),
)
BASE = ("assign", "access", "hex")
_SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
_LEDGER = f"blob string, version string, spans {_SPANS}"


def _spans(text: Column, rank: int) -> Column:
    """The matches of a rule with their places in characters.

    The places add up from the lengths of the matches and of what lies between them."""
    kind, pattern, group, least = RULES[rank]
    both = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def add(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["gap"])
        end = start + F.length(item["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        kept = F.length(item["value"]) >= least
        return F.struct(end.alias("at"), F.when(kept, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(_SPANS)
    found = F.aggregate(both, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def scan(blobs: DataFrame) -> DataFrame:
    """Rows (blob, version, spans) for rows (blob, text)."""
    spans = F.array_sort(F.concat(*(_spans(F.col("text"), rank) for rank in range(len(RULES)))))
    return blobs.select("blob", F.lit(VERSION).alias("version"), spans.alias("spans"))


def scan_new(documents: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Ledger rows of the blobs of ``documents`` that were not yet scanned under the present rules."""
    blobs = documents.select(F.coalesce("text", F.lit("")).alias("text")).select(F.sha2("text", 256).alias("blob"), "text")
    if ledger is not None:
        blobs = blobs.join(ledger.filter(F.col("version") == VERSION).select("blob"), "blob", "left_anti")
    return scan(blobs.dropDuplicates(["blob"]))


def update_ledger(documents: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """The ledger with all blobs of ``documents`` scanned under the present rules."""
    new = stored(scan_new(documents, ledger), "secret-ledger")
    return new if ledger is None else ledger.unionByName(new)


def update_stored_ledger(documents: DataFrame, path: str) -> DataFrame:
    """The same for a ledger that lasts at ``path``; new rows are added to its files.

    Two runs at once may both add a blob, which then counts once."""
    spark = documents.sparkSession
    ledger = spark.read.schema(_LEDGER).parquet(path) if path_exists(spark, path) else None
    scan_new(documents, ledger).write.mode("append").parquet(path)
    return spark.read.schema(_LEDGER).parquet(path).dropDuplicates(["blob", "version"])


def find_secrets(documents: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Rows (doc_id, spans), one for each document; null texts count as empty.

    ``spans`` holds start, end (exclusive, in characters) and kind, in order. Repeated rows each get theirs."""
    return look_up(documents, update_ledger(documents, ledger))


def look_up(documents: DataFrame, ledger: DataFrame) -> DataFrame:
    """What :func:`find_secrets` returns, from a ledger that has all blobs of ``documents``."""
    known = ledger.filter((F.col("version") == VERSION) & (F.size("spans") > 0))
    blobs = documents.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"))
    return blobs.join(known.select("blob", "spans"), "blob", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans")
    )


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))
