"""The audit of filters against applying them one after the other."""

from __future__ import annotations

import random
from itertools import permutations

from fundlake.llm import interactions


def applied(rows, names):
    """Rows (order, step, kept, removed, redundant, alone, good, toxic, shapley) by running every order."""
    found, removed_by = [], dict.fromkeys(names, 0)
    for order in permutations(names):
        left = rows
        for step, name in enumerate(order):
            gone = [row for row in left if row[0][name]]
            before = len(rows) - len(left)
            left = [row for row in left if not row[0][name]]
            removed_by[name] += len(gone)
            redundant = sum(row[0][name] for row in rows) - len(gone)
            assert redundant <= before
            alone = sum(row[0][name] and sum(row[0].values()) == 1 for row in rows)
            found.append(("".join(order), step + 1, len(left), len(gone), redundant, alone, sum(r[1] for r in gone), sum(r[2] for r in gone)))
    return {(*row, removed_by[row[0][row[1] - 1]]) for row in found}


def test_audit_equals_applying_the_filters(spark):
    rng = random.Random(2)
    rows = [(part, *(rng.choice([True, False, False, None]) for _ in range(6))) for part in ("en", "de", None, "") for _ in range(60)]
    table = spark.createDataFrame(rows, "lang string, a boolean, b boolean, c boolean, d boolean, good boolean, toxic boolean")
    found = interactions.audit_filters(table, "lang", dict(zip("WXYZ", "abcd"))).collect()
    for part in ("en", "de", None, ""):
        own = [(dict(zip("WXYZ", map(bool, row[1:5]))), bool(row[5]), bool(row[6])) for row in rows if row[0] == part]
        assert {tuple(row)[1:] for row in found if row.part == part} == applied(own, "WXYZ")
    assert len(found) == 4 * 24 * 4
    assert interactions.audit_filters(table.filter("false"), "lang", {"A": "a"}).count() == 0


def test_document_verdicts(spark):
    plain = " ".join(f"w{k}" for k in range(100))
    texts = [plain, plain + "!", plain, "a " * 200, "ABC " + plain, "A" * 60 + plain, None, "", plain + " #", "x" * 100_000]
    rows = [(k, text, "en", "d", True) for k, text in enumerate(texts)] + [(None, plain, "en", "d", True), (0, plain, "en", "d", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, digest string, first boolean")
    labels = spark.createDataFrame([(0, 1, 0), (3, 0, 1), (3, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = {row.doc_id: row for row in interactions.document_verdicts(docs, labels).collect()}
    marked = lambda name: {key for key, row in found.items() if row[name]}
    assert marked("short") == {6, 7, 9} and marked("wordy") == {3} and marked("loud") == {5} and marked("marked") == {8}
    assert marked("copied") == {2, 7} and marked("good") == {0} and marked("toxic") == {3}
    assert interactions.document_verdicts(docs, labels).count() == len(rows)
