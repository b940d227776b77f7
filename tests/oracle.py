"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os
from datetime import datetime

import duckdb


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.replace(tzinfo=None) - (v.utcoffset() or 0)
        return ("t", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", round(float(v), 6))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("s", str(v))


def normalise(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_matches(df, data_dir: str, sql: str):
    cols, expected = duck_rows(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    g, e = normalise(got), normalise(expected)
    assert len(g) == len(e), (len(g), len(e))
    for a, b in zip(g, e):
        assert a == b, (a, b)
