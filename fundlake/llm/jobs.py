"""The corpus operators applied to the stored tables, one function per job.

Each takes a Spark session and the folder of tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm import (
    bpe, decontaminate, interactions, language_model, licenses, mixing, personal, quality, repeats, secrets, simhash, urls,
)
from fundlake.llm.common import read
from fundlake.sources.sinks import job_dir

#: Names the key in the environment; without it, surrogates are made with a public one.
SURROGATE_KEY = "SURROGATE_KEY"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def surrogate_key() -> str:
    return os.environ.get(SURROGATE_KEY, "surrogates")


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of each document's token ids and decoded text."""
    tokens = read(spark, folder, "documents").select("doc_id", bpe.round_trip("text", tokenizer_file()).alias("both"))
    return tokens.select(
        "doc_id", F.size("both.ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("both.ids", ","), 256).alias("ids_sha256"),
        F.sha2("both.decoded", 256).alias("decoded_sha256"),
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the documents and the groups that near ones form."""
    return simhash.group_near_copies(read(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of all documents, which lie in folders by source and language.

    A document that is nothing but a licence text covers those of its folder that have no notice."""
    path = F.concat_ws("/", "source", "lang", F.concat("doc_id", F.lit(".txt")))
    foldered = F.col("source").isNotNull() & F.col("lang").isNotNull()
    files = read(spark, folder, "documents").select("doc_id", "text", path.alias("path"), foldered.alias("foldered"))
    return licenses.find_licenses(files, unnamed=F.col("foldered"))


def replace_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with surrogates for personal data."""
    return personal.report(read(spark, folder, "documents"), surrogate_key())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures of each document and whether it is kept."""
    judged = quality.judge(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "junk"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontaminate.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the documents under a model of those that are not held out."""
    return language_model.score_documents(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of smaller ones."""
    return repeats.remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.expr("size(spans) div 2").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts, a digest of the base kinds, all places.

    The folder's ledger lasts, so another run scans only texts that are new."""
    documents = read(spark, folder, "documents")
    ledger = secrets.update_stored_ledger(documents, job_dir(spark, "secret_ledger", folder))
    found = secrets.look_up(documents, ledger)
    spans = F.col("spans")
    return found.select(
        "doc_id", *(F.size(secrets.of_kinds(spans, kind)).cast("long").alias(f"n_{kind}") for kind in secrets.BASE),
        F.sha2(secrets.listed(secrets.of_kinds(spans, *secrets.BASE)), 256).alias("base_sha256"),
        secrets.listed(spans).alias("spans"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of each page's address."""
    return urls.judge_pages(read(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    mixed = mixing.mix_sources(read(spark, folder, "documents"), (5, 2, 1))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove per language, together and alone, in each order."""
    verdicts = interactions.document_verdicts(read(spark, folder, "documents"), read(spark, folder, "labels"))
    filters = {"A": "short", "B": "wordy", "C": "loud", "D": "marked", "E": "copied"}
    return interactions.audit_filters(verdicts.withColumn("lang", F.coalesce("lang", F.lit(""))), "lang", filters)
