"""Brute-force feeds in plain Python and DuckDB, to compare the Spark jobs against."""

from __future__ import annotations

import datetime as dt
import decimal
import gzip
import hashlib
import math
import os

import duckdb

import textrules


def con(tables_dir: str, names) -> duckdb.DuckDBPyConnection:
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for n in names:
        c.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, n + '.parquet')}')")
    return c


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0,))
        elif isinstance(v, float) and math.isnan(v):
            key.append((1, 2, 0))
        elif isinstance(v, str):
            key.append((1, 1, v.encode("utf-8")))
        elif isinstance(v, dt.datetime) and v.tzinfo is not None:
            key.append((1, 1, v.astimezone(dt.timezone.utc).replace(tzinfo=None)))
        else:
            key.append((1, 1, v))
    return key


def feed_bytes(columns, rows, delimiter="|", compat=True, order=True) -> bytes:
    """Header, then every row rendered, each line ending in LF; rows sorted by all columns."""
    rows = sorted(rows, key=_sort_key) if order else list(rows)
    text = delimiter.join(columns) + "\n" + "".join(textrules.line(r, delimiter, compat) + "\n" for r in rows)
    return text.encode("utf-8")


def query_feed(c, sql: str, delimiter="|", compat=True) -> bytes:
    cur = c.execute(sql)
    cols = [d[0] for d in cur.description]
    return feed_bytes(cols, cur.fetchall(), delimiter, compat)


def md5(b: bytes) -> str:
    return hashlib.md5(b).hexdigest()


def gunzip(path: str) -> bytes:
    with open(path, "rb") as f:
        return gzip.decompress(f.read())


def normalize(v):
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", round(v, 6))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def multiset(rows):
    from collections import Counter

    return Counter(tuple(normalize(v) for v in r) for r in rows)
