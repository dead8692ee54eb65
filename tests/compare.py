"""Order-insensitive comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row

def canon(v):
    if isinstance(v, Row):
        return canon(v.asDict(recursive=False))
    if isinstance(v, dict):
        return ("<map>",) + tuple(sorted((canon(k), canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(data_dir)):
        table, kind = os.path.splitext(name)
        if kind == ".parquet":
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(result: DataFrame, data_dir: str, sql: str, keys_only: bool = False) -> int:
    cols = result.columns
    got = [tuple(canon(r[c]) for c in cols) for r in result.collect()]
    dcols, drows = duck(data_dir, sql)
    assert sorted(dcols) == sorted(cols), (cols, dcols)
    idx = [dcols.index(c) for c in cols]
    want = [tuple(canon(r[i]) for i in idx) for r in drows]
    assert len(got) == len(want), (len(got), len(want))
    got_s = sorted(got, key=repr)
    want_s = sorted(want, key=repr)
    for a, b in zip(got_s, want_s):
        assert a == b, (a, b)
    return len(got)
