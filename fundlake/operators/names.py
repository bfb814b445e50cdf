"""One master for fund names that differ only in white space or Unicode form."""

from __future__ import annotations

import math
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.text import entity_name
from fundlake.operators.dimensions import frequent_names, share_out

_SPACES = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"


def conform_fund_names(names: DataFrame) -> DataFrame:
    """One row per distinct fund name with its match key and master.

    ``names`` has a ``fund_name`` for every input row. Rows are counted per
    name first, so only distinct names are normalised and compared. The
    master of a match key is its most frequent name, ties going to the
    smallest."""

    @F.pandas_udf("string")
    def compatible_form(found: pd.Series) -> pd.Series:
        return found.map(lambda name: unicodedata.normalize("NFKC", name))

    counted = names.filter(F.col("fund_name").isNotNull()).groupBy(entity_name("fund_name").alias("fund_name")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    key = F.trim(F.regexp_replace(compatible_form("fund_name"), _SPACES, " "))
    best_first = Window.partitionBy("match_key").orderBy(F.desc("rows"), "fund_name")
    return (
        counted.withColumn("match_key", key)
        .filter("match_key != ''")
        .withColumn("master_name", F.first("fund_name").over(best_first))
        .select("fund_name", "match_key", "rows", "master_name", (F.col("fund_name") == F.col("master_name")).alias("is_master"))
    )


def with_master_names(rows: DataFrame, masters: DataFrame) -> DataFrame:
    """Rows with their ``fund_name`` replaced by its master; those without one are left out.

    A fund with a large part of all rows is looked up in several tasks."""
    known = masters.select("fund_name", F.col("master_name").alias("_master"))
    named, copies = share_out(
        rows.filter(F.col("fund_name").isNotNull()), entity_name("fund_name"), known, "fund_name", frequent_names(masters, "fund_name", "rows"))
    return named.join(copies, ["_name", "_share"]).withColumn("fund_name", F.col("_master")).select(*rows.columns)


def propose_names(names: DataFrame, column: str, least: float = 0.7) -> DataFrame:
    """One row per distinct name with the most used name that is alike as its proposed master.

    Names are compared in capitals, with white space as single spaces, by their
    pieces of three characters: alike are those that share at least ``least`` of
    all pieces that either has. Two such names must share one of their rarest
    pieces, so only names that do are compared; how many of its pieces a name
    must offer for that follows from ``least``, and no pair is lost. The most
    frequent of the alike names wins, ties going to the smallest.

    The names that offer a piece are listed from the best to the worst, and each
    name reads its lists in growing blocks, no further than the best alike name
    found so far. So a large group of names that are all alike is not paired
    with itself. Intermediate tables go to the checkpoint folder."""
    clean = F.trim(F.regexp_replace(F.upper(column), _SPACES, " "))
    counted = names.select(clean.alias("name")).filter("name != ''").groupBy("name").agg(F.count(F.lit(1)).alias("rows"))
    # A smaller place is a better name.
    counted = counted.orderBy(F.desc("rows"), "name").withColumn("place", F.monotonically_increasing_id()).checkpoint()
    pieces = F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.length("name")), lambda at: F.substring(F.concat(F.lit("  "), "name"), at, F.lit(3))))
    single = counted.select("place", F.explode(pieces).alias("piece"))
    letter = lambda at: F.ascii(F.substring("piece", at, 1)).cast("long")
    holders = single.groupBy("piece").agg(F.count(F.lit(1)).alias("names")).select(
        "piece", "names", ((letter(1) * (1 << 21) + letter(2)) * (1 << 21) + letter(3)).alias("code"))
    ordered = F.array_sort(F.collect_list(F.struct("names", "code")))
    cut = single.join(holders, "piece").groupBy("place").agg(F.transform(ordered, lambda piece: piece.code).alias("codes")).checkpoint()
    best = _best_alike(cut, round(least * 100)).withColumnRenamed("place", "_place")
    masters = counted.select(F.col("place").alias("_master"), F.col("name").alias("proposed_name"))
    return counted.join(best, F.col("place") == F.col("_place"), "left").join(
        masters, F.coalesce("best.place", "place") == F.col("_master")
    ).select(F.col("name").alias(column), "rows", "proposed_name", F.coalesce("best.similarity", F.lit(1.0)).alias("similarity"))


def _best_alike(cut: DataFrame, percent: int) -> DataFrame:
    """Rows (place, best) for the names that have a better one alike: its place and similarity.

    ``cut`` has each name's place and the codes of its pieces, the rarest first."""
    size = F.size("codes")
    # A name of n pieces shares at least ceil(least x n) with one alike, so one of the n - that + 1 rarest.
    offered = size - F.ceil(size * F.lit(percent) / 100).cast("int") + 1
    # Names alike are of the same or neighbouring size classes.
    step = 1.01 * max(math.log(100 / percent), 0.1)
    one = cut.select("place", size.alias("size"), F.floor(F.log(size) / step).alias("class"),
                     F.posexplode(F.slice("codes", F.lit(1), offered)).alias("at", "code"))
    number = F.row_number().over(Window.partitionBy("code", "class").orderBy("place")) - 1
    # Blocks of about 16, 64, 256 ... names.
    lists = one.withColumn("block", F.floor(F.log(1 + number * 3 / 16) / math.log(4)).cast("int")).select(
        "code", "class", "block", *(F.col(c).alias(f"other_{c}") for c in ("place", "size", "at"))).checkpoint()
    starts = lists.groupBy("code", "class", "block").agg(F.min("other_place").alias("start"))
    reading = one.withColumn("class", F.explode(F.array(*(F.col("class") + near for near in (-1, 0, 1)))))
    best = cut.select("place", F.lit(None).cast("struct<place:bigint,similarity:double>").alias("best")).filter("false")
    # What follows the first piece that two names share bounds how many they can share; places in a name count from 0.
    most = F.least(F.col("size") - F.col("at"), F.col("other_size") - F.col("other_at"))
    both = F.size(F.array_intersect("codes", "other_codes"))
    either = size + F.size("other_codes") - F.col("both")
    others = cut.select(F.col("place").alias("other_place"), F.col("codes").alias("other_codes"))
    block = 0
    while True:
        # Who has found a name better than all that follow in a list stops reading it.
        reading = reading.join(best, "place", "left").join(starts.filter(F.col("block") == block).drop("block"), ["code", "class"]).filter(
            F.col("start") < F.coalesce("best.place", "place")).drop("start").checkpoint()
        if reading.isEmpty():
            return best
        pairs = reading.join(lists.filter(F.col("block") == block), ["code", "class"]).filter(
            (F.col("other_place") < F.coalesce("best.place", "place"))
            & ((100 + percent) * most >= percent * (F.col("size") + F.col("other_size")))
        ).select("place", "other_place").distinct()
        near = pairs.join(cut, "place").join(others, "other_place").withColumn("both", both).filter(100 * F.col("both") >= percent * either)
        found = near.select("place", F.struct(F.col("other_place").alias("place"), (F.col("both") / either).alias("similarity")).alias("best"))
        best = best.unionAll(found).groupBy("place").agg(F.min("best").alias("best")).checkpoint()
        reading, block = reading.drop("best"), block + 1
