"""Result comparison against DuckDB SQL that tolerates row order and float rounding."""

from __future__ import annotations

import math
import os


def duck(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 4)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(actual, expected, tol=1e-6):
    key = lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 2)) for x in r)
    a = sorted(actual, key=repr)
    e = sorted(expected, key=repr)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if a == e:
        return
    # tolerate float rounding in the last digits
    a = sorted(actual, key=key)
    e = sorted(expected, key=key)
    for x, y in zip(a, e):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)):
                assert abs(u - v) <= max(tol, 1e-6 * abs(v)) + 1e-2, (x, y)
            else:
                assert u == v, (x, y)
