"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "api_pages", "source_registry", "calendar_ranges", "load_requests", "etl_task", "etl_message_log",
    "source_changes", "time_entries", "catalog_snapshots",
]


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return int(v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def normalized(rows):
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same(spark_df, root: str, sql: str):
    cols, expected = duckdb_rows(root, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, f"columns differ: {spark_df.columns} vs {cols}"
    a, b = normalized(got), normalized(expected)
    if a != b:
        missing = [r for r in b if r not in set(a)][:5]
        extra = [r for r in a if r not in set(b)][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; missing {missing}; extra {extra}")
