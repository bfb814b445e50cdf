"""What filters remove together and alone, for every order of applying them.

Documents are counted by part and by which filters they fail. Per part these
counts form a tensor with one axis for each filter, of length two: passes and
fails. Each figure of each step is a contraction of that tensor that selects
pass, fail or all along every axis, so the documents are read once for all
orders."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.common import by_text, stored, words

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
_CAPITALS = bytes(range(65, 91))
_MARKS = b"#$%&*|"
STEPS = (
    "filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: str | None) -> tuple[bool, ...]:
    """Whether a text is short, wordy, loud or marked up; a null text is empty.

    Short: under 100 words. Wordy: under 80% of the words are distinct. Loud:
    over 10% of the characters are A-Z. Marked up: it has one of ``#$%&*|``."""
    text = text or ""
    raw, found = text.encode(), words(text)
    return (
        len(found) < 100,
        100 * len(set(found)) < 80 * len(found),
        100 * (len(raw) - len(raw.translate(None, _CAPITALS))) > 10 * len(text),
        len(raw.translate(None, _MARKS)) < len(raw),
    )


def contract(counts: np.ndarray, names: str) -> pd.DataFrame:
    """The columns STEPS for every order of filters and every step.

    ``counts`` has the axes (documents, good ones, toxic ones) and one for
    each letter of ``names``, whose filter passes at 0 and fails at 1."""
    size, rows, chosen = len(names), [], []
    for order in permutations(range(size)):
        for step, this in enumerate(order):
            rows.append(("".join(names[k] for k in order), step + 1, this))
            before, after = order[:step], order[step + 1 :]
            for now, earlier, later in ((PASS, PASS, ALL), (FAIL, PASS, ALL), (FAIL, ALL, ALL), (FAIL, PASS, PASS)):
                pick = dict.fromkeys(before, earlier) | {this: now} | dict.fromkeys(after, later)
                chosen.append([pick[k] for k in range(size)])
    select = np.array(chosen, np.int64)
    axes = range(1, size + 1)
    operands = [counts, [0, *axes]]
    for axis in axes:
        operands += [select[:, axis - 1], [size + 1, axis]]
    kept, removed, failing, alone = np.einsum(*operands, [size + 1, 0]).reshape(-1, 4, len(counts)).transpose(1, 2, 0)
    this = np.array([row[2] for row in rows])
    return pd.DataFrame({
        "filter_order": [row[0] for row in rows], "step": np.array([row[1] for row in rows], np.int32), "kept": kept[0],
        "removed": removed[0], "redundant": failing[0] - removed[0], "unique_fails": alone[0],
        "good_lost": removed[1], "toxic_lost": removed[2],
        "shapley": np.array([removed[0][this == k].sum() for k in range(size)])[this],
    })


def audit_filters(verdicts: DataFrame, part: str, filters: dict[str, str], good: str = "good", toxic: str = "toxic") -> DataFrame:
    """Rows (part, *STEPS) for each value of ``part``, order of filters and step.

    ``filters`` names a boolean column, true for failures, by a letter. ``kept`` and
    ``removed`` count documents after and at a step, ``redundant`` those that fail
    its filter but were removed earlier, ``unique_fails`` those that fail no other.
    ``good_lost`` and ``toxic_lost`` are those of the removed that the columns
    ``good`` and ``toxic`` mark. ``shapley`` sums what the filter removes over all
    orders. A null part is a part of its own, other nulls count as false; a
    repeated row counts each time, and no rows give no parts."""
    names = "".join(filters)
    flags = [F.coalesce(F.col(column), F.lit(False)).cast("int") for column in [*filters.values(), good, toxic]]
    fails = sum((flag * (1 << k) for k, flag in enumerate(flags[:-2])), F.lit(0))
    counts = verdicts.select(F.col(part).alias("part"), fails.alias("fails"), flags[-2].alias("good"), flags[-1].alias("toxic")).groupBy(
        "part", "fails"
    ).agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))

    def steps(rows: pd.DataFrame) -> pd.DataFrame:
        tensor = np.zeros((3, 1 << len(names)), np.int64)
        tensor[:, rows["fails"]] = rows[["n", "good", "toxic"]].to_numpy(np.int64).T
        # The last axis has the lowest bit.
        shaped = tensor.reshape(3, *[2] * len(names)).transpose(0, *range(len(names), 0, -1))
        found = contract(shaped, names)
        found.insert(0, "part", rows["part"].iloc[0])
        return found

    kind = dict(counts.dtypes)["part"]
    return counts.groupBy("part").applyInPandas(steps, f"part {kind}, {STEPS}")


def document_verdicts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows (doc_id, lang, short, wordy, loud, marked, copied, good, toxic).

    ``copied`` documents have exactly the text of one with a smaller id; one
    without an id is no copy. An id that is labelled twice has both labels."""
    judged = by_text(text_failures, "short boolean, wordy boolean, loud boolean, marked boolean")
    rows = stored(
        documents.select(
            "doc_id", "lang", judged("text").alias("fails"),
            F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
        ).select("doc_id", "lang", "fails.*", "digest"), "filter-verdicts",
    )
    # A row is the first of its text if it has the least id; ids spread the join however many copies a text has.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic"))
    return rows.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left").select(
        "doc_id", "lang", "short", "wordy", "loud", "marked",
        (F.col("doc_id").isNotNull() & F.col("first").isNull()).alias("copied"), "good", "toxic",
    )
