"""Mix documents of several sources to target weights.

Words are added up per source. A source's target over its size is its
repetition rate: each of its documents is taken as often as the whole part of
the rate says, and once more with a probability equal to the fraction. Hashes
decide that, so every run gives the same mix."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.common import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Draws that are compared for each source. With few or very uneven documents a single one can
#: miss the target by far.
DRAWS = 16


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Rows (source, weight) that give the sources, by name and null last, these weights in turn.

    The order is over the names alone, one row for each source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*map(F.lit, map(float, weights)))
    return sources.select("source").distinct().select("source", F.element_at(turn, (place % len(weights) + 1).cast("int")).alias("weight"))


def target_sizes(sources: DataFrame, most: float) -> DataFrame:
    """Adds ``target`` to rows (source, source_size, weight).

    The whole size is shared by weight, but no source gets more than ``most``
    times its own; what is above goes to the others by weight. In order of
    their limits per weight, each source is asked what the rest would get for
    a unit of weight if those before it were at their limits. The greatest
    answer is what all get that stay below theirs."""
    limit = F.col("source_size") * most
    before = Window.orderBy(F.try_divide(limit, F.col("weight")).asc_nulls_last(), "source").rowsBetween(Window.unboundedPreceding, -1)
    after = before.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    per_weight = F.try_divide(left, F.sum("weight").over(after))
    return sources.withColumn("level", per_weight).select(
        *sources.columns, F.least(limit, F.max("level").over(whole) * F.col("weight")).alias("target")
    )


def _draw(seed: Column, number: int) -> Column:
    """A number from 0 up to, not including, 1 for a seed and the number of a draw."""
    return F.shiftrightunsigned(F.xxhash64(seed, F.lit(number)), 11) * 2.0**-53


def mix_sources(documents: DataFrame, weights: DataFrame | tuple[float, ...], most: float = 3.0) -> DataFrame:
    """Rows (doc_id, source, size, source_size, target, copies), one for each document.

    ``weights`` has rows (source, weight), or weights that the sources get in
    turn; sources without a weight are left out of the mix with 0 copies.
    ``size`` counts words (0 for a null text), ``target`` is the source's.
    Of some draws for the extra copies, each source uses the one that comes
    nearest to its target. Rows without an id take part; equal rows share
    their copies. A source without words has no target and no copies."""
    sized = stored(
        documents.select(
            "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64("doc_id", "text").alias("seed"),
        ), "sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if not isinstance(weights, DataFrame):
        weights = cycled_weights(sources, weights)
    given = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
    weighted = sources.join(given, F.col("source").eqNullSafe(F.col("named")), "left").select(
        "source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")
    )
    rate = F.least(F.lit(float(most)), F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    rates = stored(
        target_sizes(weighted, most).select(
            F.col("source").alias("named"), "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
            F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("rest"),
        ), "rates",
    )

    def with_rates(rows: DataFrame, of: DataFrame) -> DataFrame:
        return rows.join(of, F.col("source").eqNullSafe(F.col("named"))).drop("named")

    extra = [F.sum(F.when(_draw(F.col("seed"), k) < F.col("rest"), F.col("size")).otherwise(0)).alias(f"draw{k}") for k in range(DRAWS)]
    drawn = with_rates(sized, rates).groupBy("source").agg(F.first("source_size").alias("n"), F.first("rest").alias("rest"), *extra)
    misses = F.array(*(F.struct(F.abs(F.col(f"draw{k}") - F.col("n") * F.col("rest")).alias("miss"), F.lit(k).alias("k")) for k in range(DRAWS)))
    best = drawn.select(F.col("source").alias("other"), F.array_min(misses)["k"].alias("draw"))
    chosen = stored(rates.join(best, F.col("named").eqNullSafe(F.col("other"))).drop("other"), "chosen-rates")
    one_more = F.shiftrightunsigned(F.xxhash64("seed", "draw"), 11) * 2.0**-53 < F.col("rest")
    return with_rates(sized, chosen).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + one_more.cast("long")).alias("copies")
    )


def repeated(documents: DataFrame, copies: str = "copies") -> DataFrame:
    """Each row as often as its column ``copies`` says, without that column."""
    return documents.withColumn(copies, F.explode(F.array_repeat(F.lit(0), F.col(copies).cast("int")))).drop(copies)
