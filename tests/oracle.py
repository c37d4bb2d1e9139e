"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same
Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from datetime import datetime
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def _sort_key(row):
    return repr(row)


def rows_of_spark(df: DataFrame, columns: list[str]) -> list[tuple]:
    return [norm(tuple(r)) for r in df.select(*columns).collect()]


def rows_of_sql(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    cols = rel.columns
    idx = [cols.index(c) for c in columns]
    return [norm(tuple(r[i] for i in idx)) for r in rel.fetchall()]


def diff(df: DataFrame, con, sql: str, columns: list[str] | None = None, show: int = 5) -> str:
    """Empty string when both sides hold the same multiset of rows."""
    columns = columns or df.columns
    got = Counter(rows_of_spark(df, columns))
    want = Counter(rows_of_sql(con, sql, columns))
    if got == want:
        return ""
    extra = sorted((got - want).elements(), key=_sort_key)
    missing = sorted((want - got).elements(), key=_sort_key)
    lines = [f"columns {columns}: {sum(got.values())} rows vs {sum(want.values())} expected",
             f"unexpected {len(extra)}:"] + [f"  {r}" for r in extra[:show]] + \
            [f"missing {len(missing)}:"] + [f"  {r}" for r in missing[:show]]
    return "\n".join(lines)
