"""Compare a Spark result with a plain-SQL statement of it run by DuckDB."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{round(v, 6):.6f}")
    if isinstance(v, Decimal):
        return (1, f"{round(float(v), 6):.6f}")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, int):
        return (1, f"{float(v):.6f}")
    if hasattr(v, "isoformat"):
        return (1, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (1, repr([_norm(x) for x in v]))
    return (1, str(v))


def rows_of(df):
    cols = df.columns
    return cols, [tuple(r) for r in df.collect()]


def assert_matches(df, data_dir: str, sql: str) -> None:
    """Multiset equality of ``df`` and ``sql`` (columns taken in ``df`` order)."""
    cols, got = rows_of(df)
    dcols, want = duck(data_dir, sql)
    index = [dcols.index(c) for c in cols]
    want = [tuple(r[i] for i in index) for r in want]
    g = sorted(tuple(_norm(v) for v in r) for r in got)
    w = sorted(tuple(_norm(v) for v in r) for r in want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"first difference: {a} != {b}"
