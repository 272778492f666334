"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import json
import math
import os
from collections import Counter

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, json_cols=(), name=None):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if name in json_cols and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def spark_rows(df, json_cols=()):
    cols = df.columns
    return Counter(tuple(norm(r[c], json_cols, c) for c in cols) for r in df.collect()), cols


def duck_rows(tables_dir, sql, cols, json_cols=()):
    con = duck(tables_dir)
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in cols]
    return Counter(tuple(norm(r[i], json_cols, cols[k]) for k, i in enumerate(idx)) for r in rows)


def assert_same(df, tables_dir, sql, json_cols=()):
    got, cols = spark_rows(df, json_cols)
    want = duck_rows(tables_dir, sql, cols, json_cols)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra;\n"
        f" missing e.g. {list(missing)[:3]}\n extra e.g. {list(extra)[:3]}"
    )
    return sum(got.values())
