"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(base_dir: str, sql: str):
    """Run `sql` with every `<table>.parquet` of `base_dir` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in sorted(os.listdir(base_dir)):
        if name.endswith(".parquet"):
            t = name[: -len(".parquet")]
            p = os.path.join(base_dir, name)
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(df, base_dir: str, sql: str, show: int = 5):
    cols, expected = duckdb_rows(base_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())
    want = collections.Counter(tuple(_norm(x) for x in r) for r in expected)
    missing = want - got
    extra = got - want
    msg = f"{len(missing)} missing, {len(extra)} extra of {sum(want.values())}\n"
    msg += "missing: " + repr(list(missing)[:show]) + "\nextra: " + repr(list(extra)[:show])
    assert not missing and not extra, msg
