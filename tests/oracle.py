"""Comparison of a DataFrame with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("landing_files", "landing_lines", "processed_files", "txn_versions", "txn_restore_log", "events")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", round(v, 6) if abs(v) < 1e12 else float(f"{v:.10g}"))
    if isinstance(v, int):
        return ("n", round(float(v), 6))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    return v


def compare(df, folder: str, sql: str, columns: list[str] | None = None) -> tuple[bool, str]:
    """Order-insensitive comparison of a DataFrame's rows with the SQL's rows."""
    cols, expected = duckdb_rows(folder, sql)
    names = columns or df.columns
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        if columns is None:
            return False, f"columns differ: spark={df.columns} sql={cols}"
    idx = [cols.index(c) for c in names] if columns else list(range(len(cols)))
    got = Counter(tuple(_norm(r[c]) for c in names) for r in df.collect())
    want = Counter(tuple(_norm(row[i]) for i in idx) for row in expected)
    if got == want:
        return True, f"{sum(got.values())} rows"
    extra = list((got - want).elements())[:3]
    missing = list((want - got).elements())[:3]
    return False, f"spark={sum(got.values())} sql={sum(want.values())} extra={extra} missing={missing}"
