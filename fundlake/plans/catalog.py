"""The warehouse as named relations in Spark's catalog, built from landed files.

Every relation has a database and a schema by its layer and the build's target;
together they name one database of the catalog, such as
``gold_prod.analytics`` as ``gold_prod_analytics``. Tables lie at fixed places and
are replaced whole. A view in the catalog is SQL text, which can't hold the
operators' column expressions, so each build stores what a view shows and the view
reads that. With a lasting metastore, other sessions see all of it."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators.quality import conflicting_company_names
from fundlake.plans import warehouse
from fundlake.sources import extracts
from fundlake.sources.sinks import table_location, write_table
from fundlake.sources.tables import COMPANY_COLUMNS, FUND_COLUMNS

#: Layer of each published relation; those of the layers in VIEWS are views.
RELATIONS = {
    "fund_data": "seeds", "company_data": "seeds",
    "stg_fund_data": "bronze", "stg_company_data": "bronze", "stg_dup_company_names_for_same_id": "bronze",
    "fund_events_v": "silver", "company_valuations_v": "silver", "fund_ownership_v": "silver",
    **dict.fromkeys(warehouse.GOLD_TABLES, "gold"),
}
VIEWS = "bronze", "silver"


def catalog_database(layer: str, target: str) -> str:
    """The catalog's name for the database and schema of a layer."""
    return "_".join(table_location(layer, target)).lower()


def relation_name(name: str, target: str = "prod") -> str:
    """The name by which SQL reads a published relation."""
    return f"{catalog_database(RELATIONS[name], target)}.{name}"


def _create_database(spark: SparkSession, name: str, path: str) -> None:
    quoted = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{quoted}'")


def _create_table(spark: SparkSession, name: str, path: str) -> None:
    """Name the files at a path; a table of that name is replaced, its files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path, "parquet")


def store_table(df: DataFrame, layer: str, name: str, root: str, target: str = "prod") -> DataFrame:
    """Replace a table of a layer whole, so that SQL reads it by its name, and return it."""
    spark, place = df.sparkSession, os.path.join(root, *table_location(layer, target))
    _create_database(spark, catalog_database(layer, target), place)
    full = f"{catalog_database(layer, target)}.{name}"
    _create_table(spark, full, write_table(df, os.path.join(place, name)))
    return spark.table(full)


def publish_from_landing(spark: SparkSession, lines: DataFrame, root: str, target: str = "prod") -> DataFrame:
    """Build and name every relation; returns one row for each with its row count.

    ``lines`` are the landed files' lines. Malformed ones become the tables
    ``rejected_fund_lines`` and ``rejected_company_lines`` beside the raw data. Building
    again replaces everything, other targets stay as they are."""
    places = {name: os.path.join(root, *table_location(layer, target)) for name, layer in RELATIONS.items()}
    for layer in dict.fromkeys(RELATIONS.values()):
        _create_database(spark, catalog_database(layer, target), os.path.join(root, *table_location(layer, target)))
    store = warehouse.TableStore(
        spark, os.path.join(root, f"_work_{target}"), {name: os.path.join(place, name) for name, place in places.items()}, warehouse.GOLD_ORDER
    )
    raw = {}
    for name, parse, columns in (("fund", extracts.ingest_fund_extract, FUND_COLUMNS), ("company", extracts.ingest_company_extract, COMPANY_COLUMNS)):
        rows, rejected = parse(lines)
        raw[name] = store(f"{name}_data", rows.select(*columns))
        bad = f"rejected_{name}_lines"
        store.paths[bad] = os.path.join(places[f"{name}_data"], bad)
        store(bad, rejected)
        _create_table(spark, f"{catalog_database('seeds', target)}.{bad}", store.paths[bad])
    frames = warehouse.relations(spark, raw["fund"], raw["company"], keep=store)
    frames["stg_dup_company_names_for_same_id"] = conflicting_company_names(raw["company"])
    counts = []
    for name, layer in RELATIONS.items():
        if name not in store.written:
            store(name, frames[name])
        full = relation_name(name, target)
        if layer in VIEWS:
            spark.sql(f"CREATE OR REPLACE VIEW {full} AS SELECT * FROM parquet.`{store.paths[name].replace('`', '``')}`")
        else:
            _create_table(spark, full, store.paths[name])
        database, schema = table_location(layer, target)
        counts.append(spark.table(full).agg(F.count("*").alias("row_count")).select(
            F.lit(database).alias("database_name"), F.lit(schema).alias("schema_name"), F.lit(name).alias("relation_name"),
            F.lit("view" if layer in VIEWS else "table").alias("kind"), "row_count",
        ))
    return reduce(DataFrame.unionAll, counts)
