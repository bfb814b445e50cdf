"""What each stage of the corpus pipeline decides, on documents made up for the test."""

from __future__ import annotations

import os
import random

import corpus_pipeline
import pytest
from tokenizers import Tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, m int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(8)
    letters = "abcdefghiklmnoprstuvwz"
    text = lambda n: " ".join("".join(rng.choice(letters) for _ in range(rng.randint(3, 8))) for _ in range(n)) + "."
    question = text(30)
    texts = {k: text(120) for k in range(10)}
    texts |= {10: "too short", 11: "again and " * 90, 12: None, 13: "", 14: texts[2], 15: texts[3].upper(), 16: f"{text(60)} {question} {text(60)}"}
    texts |= {17: f"{text(80)} write to ann.b@mail.example.com {text(10)}"}
    rows = [(k, t, "en" if k % 2 else None, "s", len(t or ""), "r", 1) for k, t in texts.items()]
    rows += [rows[4], (None, text(90), None, None, None, None, None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (None, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_decisions_of_all_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {row.doc_id: row.text for row in docs.collect()}
    good = [*range(10), 14, 15, 16, 17]
    want = [
        [None, *good, 4], [None, *range(10), 16, 17], [None, *range(10), 17], [None, *range(10), 17], [None, *range(10), 17],
    ]
    for (name, stage), ids in zip(corpus_pipeline.STAGES, want, strict=True):
        before, docs = docs, stage(spark, docs, folder)
        rows = docs.collect()
        assert sorted(str(row.doc_id) for row in rows) == sorted(map(str, ids)), name
        if name != "encoding":
            assert docs.columns == before.columns, name
            changed = {row.doc_id for row in rows if row.text != texts[row.doc_id]}
            assert changed == ({17} if name == "personal data" else set()), name
            texts = {row.doc_id: row.text for row in rows}
        docs = spark.createDataFrame(rows, docs.schema)
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert {row.doc_id: row.ids for row in rows} == {k: known.encode(t, add_special_tokens=False).ids for k, t in texts.items()}
    assert "ann.b@" not in texts[17]


def test_run_and_empty_table(spark, folder, tmp_path):
    assert corpus_pipeline.run(spark, folder).count() == 12
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").filter("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
