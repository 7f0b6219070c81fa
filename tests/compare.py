"""Multiset comparison of a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from datetime import datetime, timezone
from decimal import Decimal

import duckdb


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, bool) or v is None:
        return ("v", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(sorted((_norm(x) for x in v), key=repr)))
    return ("v", str(v) if not isinstance(v, str) else v)


def norm_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, folder: str, sql: str, columns: list[str] | None = None):
    cols, expected = duckdb_rows(folder, sql)
    got_df = df.select(*(columns or cols))
    got = spark_rows(got_df)
    a, b = norm_rows(got), norm_rows(expected)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} rows vs SQL {len(b)}; only in Spark: {list(sa - sb)[:3]}; "
            f"only in SQL: {list(sb - sa)[:3]}")
