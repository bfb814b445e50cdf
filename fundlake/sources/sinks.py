"""Gold-table sinks and the workspace for intermediate tables.

Gold tables are replaced whole on every build. Their location follows the
environment: database ``<LAYER>_PROD`` for target ``prod`` and
``<LAYER>_DEV`` otherwise; schema ``ANALYTICS`` (gold), ``ANALYTICS_STAGING``
(silver), ``RAW`` (bronze) or ``SEEDS`` for ``prod`` and ``dev``, the
profile's schema for ``ops_*`` targets, and ``$CI_SCHEMA`` (default
``UNKNOWN_PR``) for ``ci_*`` targets."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

LAYER_SCHEMAS = {
    "seeds": "SEEDS",
    "bronze": "RAW",
    "silver": "ANALYTICS_STAGING",
    "gold": "ANALYTICS",
}
LAYER_DATABASES = {"seeds": "BRONZE", "bronze": "BRONZE", "silver": "SILVER", "gold": "GOLD"}


def table_location(layer: str, target: str, profile_schema: str | None = None) -> tuple[str, str]:
    """(database, schema) of a relation of ``layer`` built for ``target``."""
    target = target.strip().lower()
    if layer not in LAYER_SCHEMAS:
        raise ValueError(f"unknown layer {layer!r}")
    suffix = "PROD" if target == "prod" else "DEV"
    database = f"{LAYER_DATABASES[layer]}_{suffix}".strip().upper()
    if target in ("prod", "dev"):
        schema = LAYER_SCHEMAS[layer]
    elif target.startswith("ops_"):
        if not profile_schema:
            raise ValueError("ops targets need the profile's schema")
        schema = profile_schema
    elif target.startswith("ci_"):
        schema = os.environ.get("CI_SCHEMA", "UNKNOWN_PR")
    else:
        raise ValueError(f"unknown target {target!r}")
    return database, schema.strip().upper()


def gold_path(root: str, name: str, target: str = "dev", layer: str = "gold") -> str:
    database, schema = table_location(layer, target)
    return os.path.join(root, database, schema, name)


def write_table(df: DataFrame, path: str, sort_by: list[str] | None = None, partition_by: list[str] | None = None) -> str:
    """Replace the table at ``path`` whole (Parquet), optionally ordered
    within each output file."""
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder: ``spark.checkpoint.dir`` of the
    session, or the context's checkpoint folder."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach before running jobs that write"
        )
    return path


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The lasting folder of a job over one folder of landed tables. Another
    run replaces its tables, and its streams go on where they stopped."""
    name = hashlib.md5(source.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "fundlake", name, job)


def run_dir(spark: SparkSession, job: str, source: str) -> str:
    """A new folder for one run of a job, whose earlier results stay readable."""
    return os.path.join(job_dir(spark, job, source), uuid.uuid4().hex)


def publish(df: DataFrame, root: str, name: str, order: list[str], target: str = "prod") -> DataFrame:
    """Replace a gold table, ordered over all its files, and read it back."""
    path = gold_path(root, name, target)
    df.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
