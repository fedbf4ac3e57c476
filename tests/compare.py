"""Helpers to compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import Row


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v, digits: int = 7):
    """A hashable, order-insensitive-friendly form; floats rounded to ``digits`` significant digits."""
    if isinstance(v, Row):
        return tuple(canon(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(canon(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x, digits) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    return v


def rows_of_spark(df) -> list:
    return [canon(r) for r in df.collect()]


def rows_of_sql(root: str, sql: str) -> tuple[list, list[str]]:
    con = duck(root)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [canon(r) for r in cur.fetchall()], names


def assert_same(df, root: str, sql: str, digits: int = 7) -> None:
    got = Counter(canon(r, digits) for r in df.collect())
    con = duck(root)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = Counter(canon(r, digits) for r in cur.fetchall())
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
