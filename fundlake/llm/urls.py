"""Addresses allowed or blocked by rules, and by the words in their names.

Where no rule fits, the names decide. Hosts often run words together, so each
name is split into the most probable sequence of words by the Viterbi
algorithm over word frequencies; a multinomial naive Bayes classifier, which
learns from the addresses that the rules decide and from a few labelled names, then
scores the words of host and path. Words are counted, looked up and weighed by joins, all of them,
so their number may grow with the pages."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.common import stored

#: Verdict and address start; the longest that fits wins.
RULES = (
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"),
)
#: Labelled names that the classifier learns from besides the addresses.
BLOCKED = (
    "casino win", "free bets", "cheap pills", "adult", "spam farm", "ads track", "poker bonus", "xxx cams", "escort girls",
    "viagra shop", "payday loans", "slots jackpot", "porn videos", "malware download", "click ads", "replica watches",
)
ALLOWED = (
    "news blog", "city library", "open science", "school board", "health guide", "garden club", "history museum", "daily times",
    "music review", "travel notes", "family recipes", "book store", "weather report", "public data", "sports results", "www blog",
    "mail home", "docs help", "video lessons", "photo album", "research lab", "town council", "art gallery", "science forum",
)
#: Letters of the longest word that is found within a longer name; a name that is a word itself may have any length.
LONGEST = 24
_NAMES = "[a-z]{2,}"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _CAPITALS, _SMALL), path


def fitting_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule for the host or a domain above it, and its verdict."""
    name = verdict = F.lit(None).cast("string")
    for decision, rule in sorted(rules, key=lambda rule: len(rule[1])):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, decision).otherwise(verdict)
    return name, verdict


def split_name(name: str, weight: dict[str, float], unknown: float) -> list[str]:
    """The most probable words whose letters make up a name.

    ``weight`` has log probabilities. A run of letters that is no known word costs
    ``unknown`` for each letter and once more, so known words are preferred. Time
    grows with the name's length only, as words within it have at most LONGEST letters."""
    if len(name) > LONGEST and name in weight:
        return [name]
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(max(
            (best[start][0] + weight.get(name[start:end], unknown * (end - start + 1)), start)
            for start in range(max(0, end - LONGEST), end)
        ))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def count_words(pages: DataFrame, examples: DataFrame) -> DataFrame:
    """Rows (word, times) for the words of all addresses and examples.

    Counted are words in paths and beside hyphens; other names may be several words."""
    words = F.explode(F.regexp_extract_all(F.lower("url"), F.lit(r"(?<=-|[^/]/)[a-z]{2,}|[a-z]{2,}(?=-)"), F.lit(0)))
    return pages.select(words.alias("word")).unionAll(examples.select("word")).groupBy("word").agg(F.count("*").alias("times"))


def split_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """``names``, one row for each, with ``words``, the most probable words of its name.

    Each name meets only the counted words that it contains."""
    size = words.agg(F.sum("times")).first()[0] or 1

    @F.pandas_udf("array<string>")
    def split(names: pd.Series, found: pd.Series, times: pd.Series) -> pd.Series:
        return pd.Series([
            split_name(name, {} if known is None else {word: math.log(n / size) for word, n in zip(known, counts)}, -math.log(size + 26.0))
            for name, known, counts in zip(names, found, times)
        ], dtype=object)

    length = F.length("name")
    starts = names.select("name", F.explode(F.sequence(F.lit(1), length)).alias("start"))
    sizes = F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST), length - F.col("start") + 1)))
    pieces = starts.select("name", "start", sizes.alias("size")).select("name", F.substring("name", F.col("start"), F.col("size")).alias("word"))
    whole = names.filter(length > LONGEST).select("name", F.col("name").alias("word"))
    known = pieces.unionAll(whole).join(words, "word").groupBy("name").agg(F.collect_set(F.struct("word", "times")).alias("known"))
    return names.join(known, "name", "left").withColumn("words", split("name", "known.word", "known.times")).drop("known")


def weigh_names(split: DataFrame, examples: DataFrame) -> DataFrame:
    """Rows (name, words, odds): the log odds of being blocked that the words of a name add.

    ``split`` also has the number of blocked and allowed addresses with the name."""
    words = split.select("name", F.explode("words").alias("word"), "blocked", "allowed")
    counts = words.select("word", "blocked", "allowed").unionAll(examples).groupBy("word").agg(
        F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed")).filter("blocked + allowed > 0")
    known, blocked, allowed = counts.agg(F.count("*"), F.sum("blocked"), F.sum("allowed")).first()
    share = lambda side, total: (F.col(side) + 1) / F.lit(float((total or 0) + known))
    weights = counts.select("word", F.log(share("blocked", blocked) / share("allowed", allowed)).alias("odds"))
    odds = words.select("name", "word").join(weights, "word").groupBy("name").agg(F.sum("odds").alias("odds"))
    return split.select("name", "words").join(odds, "name", "left")


def judge_pages(pages: DataFrame, rules=RULES, examples: list[tuple[str, bool]] | None = None, held_out: Column | None = None) -> DataFrame:
    """Rows (page_id, host, path, rule, verdict, words, odds), one for each page.

    ``odds`` are the log odds of being blocked by the address's words; over zero
    blocks where no rule fits. Without words they are zero. A null url has neither host nor path and is
    allowed. The classifier doesn't learn from pages for which ``held_out`` is true, so
    that it can be measured on them."""
    spark = pages.sparkSession
    examples = examples or [(name, True) for name in BLOCKED] + [(name, False) for name in ALLOWED]
    labelled = spark.createDataFrame(
        [(word, int(blocked), int(not blocked)) for name, blocked in examples for word in name.split()], "word string, blocked long, allowed long")
    host, path = host_and_path(F.col("url"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    teaches = F.lit(True) if held_out is None else ~F.coalesce(held_out, F.lit(False))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), teaches.alias("teaches")).withColumns({"rule": rule, "ruling": verdict})
    # The top-level domain says nothing about the contents.
    site = F.regexp_replace("host", r"\.[^.]*$", "")
    names = F.regexp_extract_all(F.lower(F.concat_ws(" ", site, "path")), F.lit(_NAMES), F.lit(0))
    taught = lambda ruling: F.count_if(F.col("teaches") & (F.col("ruling") == ruling))
    sides = taught("block").alias("blocked"), taught("allow").alias("allowed")
    found = judged.select(F.explode(names).alias("name"), "teaches", "ruling").groupBy("name").agg(*sides)
    weighed = weigh_names(stored(split_names(found, count_words(pages, labelled)), "split-names"), labelled)
    total = judged.agg(*sides).first()
    prior = math.log((total.blocked + sum(b for _, b in examples) + 1) / (total.allowed + sum(not b for _, b in examples) + 1))

    # Equal addresses are scored once.
    parts = judged.select("host", "path").distinct().select("host", "path", F.posexplode(names).alias("place", "name"))
    scores = parts.join(weighed, "name").groupBy("host", "path").agg(
        F.array_sort(F.collect_list(F.struct("place", "words"))).alias("placed"), (F.sum(F.coalesce("odds", F.lit(0.0))) + prior).alias("odds"))
    odds = F.coalesce("odds", F.lit(0.0))
    return judged.join(scores, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruling", F.when(odds > 0, "block").otherwise("allow")).alias("verdict"),
        F.coalesce(F.flatten("placed.words"), F.array().cast("array<string>")).alias("words"), odds.alias("odds"),
    )
