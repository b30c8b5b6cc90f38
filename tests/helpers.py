"""Comparison helpers shared by the tests."""

import collections
import datetime as dt
import decimal
import math
import os


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck(sf_dir):
    import duckdb
    con = duckdb.connect()
    for f in sorted(os.listdir(sf_dir)):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, f)}')")
    return con


def duck_rows(con, sql):
    return [tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()]


def same_bag(a, b):
    ca, cb = collections.Counter(a), collections.Counter(b)
    assert ca == cb, (f"only left {list((ca - cb).elements())[:5]} / only right {list((cb - ca).elements())[:5]}")
