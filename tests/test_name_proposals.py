"""Proposed masters of names in a large group that are all alike."""

from __future__ import annotations

from fundlake.operators import names


def _pieces(name: str) -> set[str]:
    return {f"  {name}"[at : at + 3] for at in range(len(name))}


def test_alike_names_are_not_all_paired(spark, monkeypatch):
    # Made-up names: one long common part, and some short ones beside them.
    long = [f"NORTHERN LIGHTS HOLDING AND OPERATING COMPANY FOR MARKETS {k * k:05}" for k in range(300)]
    short = ["ACME LABS", "ACME LABS LTD", "ACNE LABS", "ZETA"]
    used = {name: 1 + (k == 170) + k % 2 for k, name in enumerate(long)} | {name: 5 - k for k, name in enumerate(short)}
    table = spark.createDataFrame([(name,) for name, rows in used.items() for _ in range(rows)], "name string")
    pairs = []
    frame = type(table)
    distinct = frame.distinct
    monkeypatch.setattr(frame, "distinct", lambda self: pairs.append(distinct(self)) or pairs[-1])
    found = {row.name: row for row in names.propose_names(table, "name").collect()}
    assert sum(rows.count() for rows in pairs) < len(long) ** 2 / 4
    pieces = {name: _pieces(name) for name in used}
    for name in used:
        alike = [other for other in used if 10 * len(pieces[name] & pieces[other]) >= 7 * len(pieces[name] | pieces[other])]
        best = min(alike, key=lambda other: (-used[other], other))
        assert (found[name].rows, found[name].proposed_name) == (used[name], best)
        assert found[name].similarity == len(pieces[name] & pieces[best]) / len(pieces[name] | pieces[best])
    assert len(found) == len(used)
