"""Multiset comparison of a Spark result with DuckDB SQL over Parquet tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def norm(v):
    if v is None or isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return float(f"{float(v):.9g}")
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(sf_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def assert_same(df, sf_dir: str, sql: str):
    cols = df.columns
    got = Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())
    dcols, rows = duck(sf_dir, sql)
    assert sorted(dcols) == sorted(cols), (cols, dcols)
    idx = [dcols.index(c) for c in cols]
    want = Counter(tuple(norm(r[i]) for i in idx) for r in rows)
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])
