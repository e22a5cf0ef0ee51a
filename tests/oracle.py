"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb

INPUT_TABLES = ("clubs", "lexicon", "captures", "tweet_snapshots", "player_pages", "player_snapshots")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def canon(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.3g}" if isinstance(v, float) else str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    return a == b


def same_rows(got, want) -> bool:
    """Equal as multisets, floats equal within a relative 1e-6."""
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_sort_key)
    return len(g) == len(w) and all(all(_close(x, y) for x, y in zip(a, b)) for a, b in zip(g, w))


def assert_same(spark_df, sql: str, data_dir: str, columns: list[str] | None = None) -> int:
    """Assert the Spark result equals the SQL result as a multiset of rows."""
    cols, expected = duckdb_rows(sql, data_dir)
    columns = columns or cols
    got = [tuple(r) for r in spark_df.select(*columns).collect()]
    idx = [cols.index(c) for c in columns]
    want = [tuple(r[i] for i in idx) for r in expected]
    if not same_rows(got, want):
        g, w = canon(got), canon(want)
        missing = list((w - g).elements())[:3]
        extra = list((g - w).elements())[:3]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}")
    return len(got)
