"""Compare a Spark result with DuckDB's answer to the reference SQL.

Rows are compared as multisets: both sides are normalised (decimals and
integers to floats, dates as dates), sorted, and matched pairwise with a
small tolerance for floating-point results.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from ledgerline.sources.schemas import TABLES


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def _close(a, b, rel, abs_tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def mismatches(spark_df, con, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the SQL rows; empty when they agree."""
    cols = spark_df.columns
    mine = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    rel_df = con.execute(sql)
    names = [d[0] for d in rel_df.description]
    theirs_raw = rel_df.fetchall()
    missing = [c for c in cols if c not in names]
    if missing:
        return [f"columns missing from SQL result: {missing}"]
    idx = [names.index(c) for c in cols]
    theirs = [tuple(_norm(r[i]) for i in idx) for r in theirs_raw]
    out = []
    if len(mine) != len(theirs):
        out.append(f"row counts differ: spark {len(mine)} vs sql {len(theirs)}")
    mine.sort(key=_key)
    theirs.sort(key=_key)
    for a, b in zip(mine, theirs):
        if not all(_close(x, y, rel, abs_tol) for x, y in zip(a, b)):
            diff = {c: (x, y) for c, x, y in zip(cols, a, b) if not _close(x, y, rel, abs_tol)}
            out.append(f"row differs: {diff} in {dict(zip(cols, a))}")
            if len(out) >= limit:
                break
    return out
