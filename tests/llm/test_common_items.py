"""Benchmark items whose words are all common among the documents."""

from __future__ import annotations

import random

from fundlake.llm import decontaminate


def test_equal_items_that_leaked_into_many_documents(spark):
    rng = random.Random(4)
    text = lambda n: " ".join("".join(rng.choice("abcdeimnorst") for _ in range(6)) for _ in range(n))
    passage = text(30)
    docs = [(k, f"{text(20)} {passage} {text(20)}" if k % 10 == 0 else text(60)) for k in range(200)]
    items = [(1, passage), (2, passage), (3, passage), (4, text(30)), (5, text(30))]
    found = decontaminate.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, item) for k in range(0, 200, 10) for item in (1, 2, 3)]
