"""Star-schema dimensions and key lookups.

Dimensions hold one row per entity plus an unknown member that unmatched
facts point to. Their size grows with the number of funds or companies, not
with the event volume; lookups are plain left joins so Spark's adaptive
execution broadcasts a dimension only after measuring it against
``spark.sql.autoBroadcastJoinThreshold`` and otherwise keeps a shuffle join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.keys import UNKNOWN_KEY, UNKNOWN_NAME, surrogate_key
from fundlake.functions.text import entity_name, is_blank


def _unknown_first(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.orderBy(F.when(F.col(key) == UNKNOWN_KEY, 0).otherwise(1), name)


def with_unknown_member(dim: DataFrame, key: str, names: dict[str, str]) -> DataFrame:
    """Add the sentinel row: ``key = '_UNKNOWN'``, the given name columns
    set to their labels and every other column NULL."""
    spark = dim.sparkSession
    cols = []
    for f in dim.schema.fields:
        if f.name == key:
            cols.append(F.lit(UNKNOWN_KEY).alias(f.name))
        elif f.name in names:
            cols.append(F.lit(names[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    unknown = spark.range(1).select(*cols)
    return unknown.unionByName(dim)


def dim_funds(staged: DataFrame) -> DataFrame:
    """One row per fund (upper-cased trimmed name): hash key, largest size
    and the largest value of each attribute, taken independently."""
    funds = (
        staged.filter(~is_blank("fund_name"))
        .groupBy(entity_name("fund_name").alias("fund_name"))
        .agg(
            F.max("fund_size").alias("fund_size_latest"),
            F.max("sector").alias("sector"),
            F.max("country").alias("country"),
            F.max("region").alias("region"),
        )
        .select(
            surrogate_key("fund_name").alias("fund_key"),
            "fund_name",
            "fund_size_latest",
            "sector",
            "country",
            "region",
        )
    )
    return with_unknown_member(funds, "fund_key", {"fund_name": UNKNOWN_NAME})


def dim_company(staged: DataFrame) -> DataFrame:
    """One row per company id (upper-cased trimmed) across all funds: hash
    key and the largest name, sector, country and region, independently."""
    companies = (
        staged.filter(~is_blank("company_id"))
        .groupBy(entity_name("company_id").alias("company_id"))
        .agg(
            F.max("company_name").alias("company_name"),
            F.max("sector").alias("sector"),
            F.max("country").alias("country"),
            F.max("region").alias("region"),
        )
        .select(
            surrogate_key("company_id").alias("company_key"),
            "company_id",
            "company_name",
            "sector",
            "country",
            "region",
        )
    )
    return with_unknown_member(
        companies, "company_key", {"company_id": UNKNOWN_NAME, "company_name": UNKNOWN_NAME}
    )


def sorted_dimension(dim: DataFrame, key: str, name: str) -> DataFrame:
    """Display order of a dimension: unknown member first, then by name
    (a global sort, for reports and small extracts)."""
    return _unknown_first(dim, key, name)


def attach_key(
    fact: DataFrame,
    dim: DataFrame,
    fact_col: str,
    dim_col: str,
    key: str,
    fallback: bool = True,
) -> DataFrame:
    """Left-join a dimension's key onto a fact by natural key.

    A miss (including a NULL natural key) gets ``'_UNKNOWN'``, or stays NULL
    when ``fallback`` is False."""
    lookup = dim.filter(F.col(key) != UNKNOWN_KEY).select(
        F.col(dim_col).alias("_nk"), F.col(key).alias("_key")
    )
    joined = fact.join(lookup, fact[fact_col] == lookup["_nk"], "left")
    value: Column = F.col("_key")
    if fallback:
        value = F.coalesce(value, F.lit(UNKNOWN_KEY))
    return joined.withColumn(key, value).drop("_nk", "_key")


def flag_latest(df: DataFrame, keys: list[str], date: str, name: str) -> DataFrame:
    """``name`` is true on every row whose ``date`` is the latest of its
    ``keys`` group; a NULL date compares false.

    The rows are hash-partitioned on all of ``keys`` first. Without that,
    Spark would accept an input already partitioned on a prefix of the keys
    (say, the fund alone) and put a whole large fund into one task; with it
    each window partition holds the dates of one holding."""
    w = Window.partitionBy(*keys)
    return df.repartition(*keys).withColumn(
        name, F.coalesce(F.col(date) == F.max(date).over(w), F.lit(False))
    )


# Bytes assumed per dimension row when sizing a broadcast (keys, names and
# attributes as text).
DIMENSION_ROW_BYTES = 256


_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
          "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}


def parse_bytes(text: str) -> int:
    """Spark's size notation (``10485760b``, ``64MB``, ``-1``) in bytes."""
    t = str(text).strip().lower()
    digits = t.lstrip("-").rstrip("kmgtb")
    unit = t[len(t) - len(t.lstrip("-")) + len(digits):]
    value = int(digits) * _UNITS[unit]
    return -value if t.startswith("-") else value


def size_checked_broadcast(dim: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Mark a dimension for broadcast only after checking its size.

    Streaming micro-batches are planned without adaptive execution, so a
    stream-static lookup cannot rely on runtime statistics. The dimension's
    rows are counted once (a single number comes back to the driver) and it
    is broadcast when ``rows x DIMENSION_ROW_BYTES`` fits ``max_bytes``
    (default: the session's ``spark.sql.autoBroadcastJoinThreshold``);
    otherwise it is left to a shuffle join."""
    if max_bytes is None:
        max_bytes = parse_bytes(dim.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB"))
    if max_bytes < 0:
        return dim
    rows = dim.count()
    return F.broadcast(dim) if rows * DIMENSION_ROW_BYTES <= max_bytes else dim


# Tasks that share the rows of one frequent name in a lookup.
SHARES = 64


def frequent_names(names: DataFrame, column: str, rows: str | None = None) -> DataFrame:
    """Names that more than one in a thousand rows has, so fewer than a thousand names.

    ``rows`` is the column with a name's number of rows if they are counted already."""
    counted = names.groupBy(column).agg(F.sum(rows or F.lit(1)).alias("_rows"))
    total = counted.agg(F.sum("_rows").alias("_total"))
    return counted.crossJoin(F.broadcast(total)).filter(
        F.col(column).isNotNull() & (F.col("_rows") * 1000 > F.col("_total"))).select(F.col(column).alias("_frequent"))


def share_out(rows: DataFrame, name: Column, members: DataFrame, member: str, frequent: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of a lookup of ``name`` among ``members``, to be joined on ``_name`` and ``_share``.

    The rows of a frequent name, and those without a name, are dealt to several
    tasks, and the frequent name's member is copied to each of them."""
    few = F.broadcast(frequent)
    share = F.pmod(F.xxhash64(*rows.columns), F.lit(SHARES)).cast("int")
    dealt = rows.withColumn("_name", name).join(few, F.col("_name") == F.col("_frequent"), "left").withColumn(
        "_share", F.when(F.col("_name").isNull() | F.col("_frequent").isNotNull(), share).otherwise(0)).drop("_frequent")
    shares = F.when(F.col("_frequent").isNotNull(), F.sequence(F.lit(0), F.lit(SHARES - 1))).otherwise(F.array(F.lit(0)))
    copied = members.withColumnRenamed(member, "_name").join(few, F.col("_name") == F.col("_frequent"), "left").withColumn(
        "_share", F.explode(shares)).drop("_frequent")
    return dealt, copied


def dim_funds_history(staged_funds: DataFrame) -> DataFrame:
    """The size, sector and geography of each fund with the dates they held.

    Each date's values are its largest known ones, or else carried over; dates
    on which nothing changes belong to one row."""
    names = ("fund_size", "sector", "country", "region")
    known = lambda name: F.when(~F.coalesce(F.col(name).cast("string").isin("", "N/A"), F.lit(True)), F.col(name))
    days = staged_funds.filter(~is_blank("fund_name") & F.col("transaction_date").isNotNull()).groupBy(
        entity_name("fund_name").alias("fund_name"), F.col("transaction_date").alias("valid_from")
    ).agg(*(F.max(known(name)).alias(name) for name in names))
    by_fund = Window.partitionBy("fund_name").orderBy("valid_from")
    carried = days.withColumns({name: F.last(name, ignorenulls=True).over(by_fund) for name in names})
    state, before = F.struct(*names), F.lag("state").over(by_fund)
    changed = carried.withColumn("state", state).withColumn("new", before.isNull() | ~before.eqNullSafe(F.col("state")))
    following = F.lead("valid_from").over(by_fund)
    return changed.filter("new").select(
        surrogate_key("fund_name").alias("fund_key"), "fund_name", "valid_from", following.alias("valid_to"),
        *names, following.isNull().alias("is_current"),
    )
