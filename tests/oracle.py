"""Comparing a Spark result with its SQL definition run by DuckDB over the same files."""

import collections
import datetime as dt
import os

import duckdb

TABLES = [
    "genres", "publishers", "authors", "books", "book_authors", "book_genres", "readers", "employees",
    "loans", "penalties", "circulation_log", "access_log",
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(got, expected):
    a, b = collections.Counter(got), collections.Counter(expected)
    only_spark = list((a - b).items())[:5]
    only_sql = list((b - a).items())[:5]
    assert a == b, f"only in Spark: {only_spark}; only in SQL: {only_sql}"
