"""Comparing a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return float(v) if v != v.to_integral_value() else int(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), repr(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(df, sql: str, folder: str, limit: int = 5) -> str | None:
    """None when the DataFrame and the SQL give the same multiset of rows, else a report."""
    cols, expected = duckdb_rows(sql, folder)
    got = [tuple(r) for r in df.collect()]
    if [c.lower() for c in df.columns] != [c.lower() for c in cols]:
        return f"columns differ: {df.columns} vs {cols}"
    a, b = normalized(got), normalized(expected)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_spark = [r for r in a if r not in sb][:limit]
    only_sql = [r for r in b if r not in sa][:limit]
    return (f"rows spark={len(a)} sql={len(b)}; only in spark: {only_spark}; "
            f"only in sql: {only_sql}")
