"""Compare a Spark job with its reference SQL run by DuckDB.

Both results are brought into DuckDB as Arrow tables and compared as row
multisets with ``EXCEPT ALL`` in both directions; doubles are rounded to six
places first."""

from __future__ import annotations

import os

import duckdb
import pyarrow as pa

TABLES = ("fund_transactions", "company_transactions", "extract_lines", "holidays", "country_aliases")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _select(table: pa.Table, cols: list[str]) -> str:
    out = []
    for c in cols:
        t = table.schema.field(c).type
        q = f'"{c}"'
        out.append(f"round({q}, 6) AS {q}" if pa.types.is_floating(t) else q)
    return ", ".join(out)


def compare(df, con, sql, max_diff: int = 5):
    """Return a list of differences (empty when the row multisets agree)."""
    cols = df.columns
    want = con.sql(sql).to_arrow_table()
    missing = [c for c in cols if c not in want.column_names]
    if missing:
        return [f"columns missing from SQL: {missing}"]
    got = df.select(*cols).toArrow()
    want = want.select(cols)
    con.register("_spark_rows", got)
    con.register("_sql_rows", want)
    try:
        a = f"SELECT {_select(got, cols)} FROM _spark_rows"
        b = f"SELECT {_select(want, cols)} FROM _sql_rows"
        only_a = con.sql(f"{a} EXCEPT ALL {b}").limit(max_diff).fetchall()
        only_b = con.sql(f"{b} EXCEPT ALL {a}").limit(max_diff).fetchall()
    finally:
        con.unregister("_spark_rows")
        con.unregister("_sql_rows")
    if not only_a and not only_b:
        return []
    out = [f"spark rows={got.num_rows} sql rows={want.num_rows}"]
    out += [f"spark only: {r}" for r in only_a]
    out += [f"sql only:   {r}" for r in only_b]
    return out
