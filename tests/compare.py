"""Multiset comparison of a Spark result with a DuckDB result on shared columns."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def canon(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return f"{v:.2f}"
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def multiset(cols, rows, keep):
    idx = [cols.index(c) for c in keep]
    return Counter(tuple(canon(r[i]) for i in idx) for r in rows)


def compare(spark_df, folder: str, sql: str):
    """Return (missing_from_spark, extra_in_spark) over the oracle's columns."""
    ocols, orows = duckdb_rows(folder, sql)
    srows = [tuple(r) for r in spark_df.select(*ocols).collect()]
    a = multiset(ocols, orows, ocols)
    b = multiset(ocols, srows, ocols)
    return a - b, b - a
