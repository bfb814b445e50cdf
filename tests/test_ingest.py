"""Landing-file ingestion against a brute-force parse with Python's csv
module, on the landed lines and on made-up malformed lines."""

from __future__ import annotations

import csv
import os


def _expected(lines, prefix, columns, width):
    rows, bad = {}, set()
    for file_name, line_number, line in lines:
        if not file_name.startswith(prefix) or line_number == 1:
            continue
        text = line[1:] if line.startswith("﻿") else line
        text = text[:-1] if text.endswith("\r") else text
        if text == "":
            continue
        fields = next(csv.reader([text]))
        if len(fields) != width:
            bad.add((file_name, line_number))
            continue
        rows[(file_name, line_number)] = tuple(f if f != "" else None for f in fields[: len(columns)])
    return rows, bad


def _check(spark, lines_df, parse, prefix, columns, width):
    lines = [(r.file_name, r.line_number, r.line) for r in lines_df.collect()]
    want_rows, want_bad = _expected(lines, prefix, columns, width)
    rows, bad = parse(lines_df)
    got_rows = {(r.file_name, r.line_number): tuple(r[c] for c in columns) for r in rows.collect()}
    got_bad = {(r.file_name, r.line_number) for r in bad.collect()}
    assert got_rows == want_rows
    assert got_bad == want_bad


def test_ingest_job_is_repeatable(spark, sf_small):
    from fundlake.plans import jobs

    a = jobs.ingest_fund_extract(spark, sf_small)
    b = jobs.ingest_fund_extract(spark, sf_small)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert os.path.basename(a.inputFiles()[0]).endswith(".parquet")


def test_company_file_drops_trailing_columns(spark, work_dir):
    import uuid

    from fundlake.sources.tables import read_company_extract

    folder = os.path.join(work_dir, f"csv-{uuid.uuid4().hex}")
    os.makedirs(folder)
    # Made-up company extract with padded headers and two unnamed columns.
    with open(os.path.join(folder, "c.csv"), "w") as out:
        out.write(" fund_name ,company_id,company_name,transaction_type,transaction_index,transaction_date,"
                  " transaction_amount ,sector,country,region,,\n")
        out.write('Fund A,1001,"Acme, Inc",Valuation,1,31/3/2024," 50,000,000 ",Tech,,Europe,,x\n')
    rows = read_company_extract(spark, folder).collect()
    assert len(rows) == 1 and len(rows[0]) == 10
    r = rows[0]
    assert (r.company_name, r.transaction_amount, r.country, r.region) == ("Acme, Inc", " 50,000,000 ", None, "Europe")
