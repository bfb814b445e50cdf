"""Repaired conversations against a search through all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from fundlake.llm import conversations

SPACES = " \t\n\x0b\x0c\r"


def cheapest(turns):
    """Summary of one conversation of rows (turn, role, text), by trying every edit."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    seen, faults = set(), []
    for _, *said in turns:
        text = said[1].strip(SPACES)
        faults.append("blank" if not text else "duplicate" if tuple(said) in seen else "truncated" if text[-1] not in ".!?" else "")
        seen.add(tuple(said))
    numbers = [row[0] for row in turns if row[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    first = [row[1][:1] for row in turns]

    @lru_cache(None)
    def best(at, last, inserted):
        fits = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        found = [(0, "", ())] if at == len(turns) and last in ("", "a") else []

        def add(cost, edit, line, at, last, inserted=0):
            more, audit, lines = best(at, last, inserted)
            found.append((cost + more, edit + audit, (*line, *lines)))

        for role in ("user", "assistant"):
            if role[0] in fits and inserted < 3:
                add(2, "I", [role + ":"], at, role[0], inserted + 1)
        if at < len(turns):
            _, role, text = turns[at]
            add(3, "D", [], at + 1, last)
            if faults[at] in ("", "truncated"):
                cut = faults[at] == "truncated"
                if role and role[0] in fits:
                    add(cut, "K", [f"{role}:{text}"], at + 1, role[0])
                for other in ("user", "assistant"):
                    if other[0] in fits:
                        add(2 + cut, "R", [f"{other}:{text}"], at + 1, other[0])
        return min(found, default=(1 << 60, "", ()))

    for at in range(len(turns), -1, -1):  # from the end, so that calls don't nest deeply
        cost, audit, lines = [best(at, last, 0) for last in ("u", "a", "s", "")][-1]
    return (
        gaps, *(faults.count(name) for name in conversations.FAULTS), sum(a + b not in ("su", "ua", "au") for a, b in zip(first, first[1:])),
        cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


@pytest.mark.parametrize("batch", [3, 10_000])
def test_repairs_are_the_cheapest(spark, batch):
    rng, rows = random.Random(4), []
    for conv in [*range(150), None]:
        for _ in range(rng.choice([1, 2, 5, 9, 40]) if conv != 7 else 200):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            rows.append((conv, rng.choice([None, *range(12)]), role, rng.choice(["Hi.", "so", "What? ", " \n", "", None, "A. b", "é!"])))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        turns = spark.createDataFrame([(*row, 1, "x") for row in rows], "conv_id long, turn long, role string, text string, part int, code string")
        turns = turns.repartition(5)
        ids = turns.union(spark.createDataFrame([(999, 0, "user", "lost", 1, "x")], turns.schema))
        found = {row[0]: tuple(row[1:]) for row in conversations.summarise(conversations.repair(turns), ids).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    want = {conv: cheapest([row[1:] for row in rows if row[0] == conv]) for conv in {row[0] for row in rows}}
    assert found.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == want


def test_log_and_empty_table(spark):
    long = "Long. " * 50_000
    rows = [("a", 1, "user", "Hi."), ("a", 3, "user", long), ("b", 1, "user", long)]
    turns = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    log = conversations.repair(turns).collect()
    assert sorted((row.conv_id, row.edit, row.turn or 9, row.role, row.text[:5]) for row in log) == [
        ("a", "K", 1, "user", "Hi."), ("a", "R", 3, "assistant", "Long."), ("b", "I", 9, "assistant", ""), ("b", "K", 1, "user", "Long.")]
    none = turns.filter("false")
    assert conversations.summarise(conversations.repair(none), none).count() == 0
