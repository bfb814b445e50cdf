"""Mixes of sources: targets against a plain redistribution, and what is taken."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from fundlake.llm import mixing

SCHEMA = "doc_id long, source string, text string, size int, named string, target string"


def shared(sizes: dict, weights: dict, most: float) -> dict:
    """Targets by capping and sharing again until none is above its limit."""
    target, total = {}, sum(sizes.values())
    while True:
        rest = [s for s in sizes if s not in target]
        left = total - sum(target.values())
        given = {s: left * weights[s] / sum(weights[r] for r in rest) for s in rest}
        above = [s for s in rest if given[s] > most * sizes[s]]
        if not above:
            return target | given
        target |= {s: most * sizes[s] for s in above}


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(1), []
    for source, n in {"a": 40, "B": 300, "c": 5, "é": 60, None: 30, "": 9, "zero": 3}.items():
        rows += [(source, None if source == "zero" or k == 0 else "w \n" * rng.choice([1, 20, 50, 400])) for k in range(n)]
    made = [(k if k % 9 else None, *row, 1, "n", "t") for k, row in enumerate(rows)]
    return spark.createDataFrame(made + made[:3], SCHEMA).repartition(4)


def test_sources_come_near_their_targets(spark, docs):
    found = mixing.mix_sources(docs, (5, 2, 1)).collect()
    assert len(found) == docs.count() and sorted(found, key=str) == sorted(mixing.mix_sources(docs, (5, 2, 1)).collect(), key=str)
    sizes, taken = Counter(), defaultdict(int)
    for row in found:
        sizes[row.source] += row.size
        taken[row.source] += row.size * row.copies
        assert 0 <= row.copies <= 3
    order = sorted((s for s in sizes if s is not None)) + [None]
    weights = {source: (5, 2, 1)[k % 3] for k, source in enumerate(order)}
    target = shared(sizes, weights, 3.0)
    for row in found:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(target[row.source])
        assert row.copies in (int(row.target / max(row.source_size, 1)), int(row.target / max(row.source_size, 1)) + 1)
    for source in sizes:
        assert abs(taken[source] - target[source]) <= max(0.02 * target[source], 25), source
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))


def test_given_weights_and_copies(spark, docs):
    weights = spark.createDataFrame([("a", 1.0), (None, 2.0)], "source string, weight double")
    found = mixing.mix_sources(docs, weights, most=2.0).collect()
    assert {row.copies for row in found if row.source in ("a", None) and row.size} == {2}
    assert not any(row.copies for row in found if row.source not in ("a", None))
    rows = spark.createDataFrame([(1, 0), (2, 3), (3, None)], "doc_id long, copies long")
    assert [row.doc_id for row in mixing.repeated(rows).collect()] == [2, 2, 2]
    assert mixing.mix_sources(docs.filter("false"), (5, 2, 1)).count() == 0
