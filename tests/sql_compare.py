"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

TABLES = ("post_feed", "feed_lines", "stored_posts", "archive_pages", "stored_titles", "feed_rules")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        if name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int | bool):
        return float(v)
    return v


def _split(row):
    """Exact part (everything but floats) and the floats of a row."""
    exact, floats = [], []
    for v in row:
        v = _norm(v)
        if isinstance(v, float):
            exact.append("<float>")
            floats.append(v)
        else:
            exact.append(v)
    return tuple(exact), tuple(floats)


def _close(a: tuple, b: tuple, rel: float) -> bool:
    return all(math.isclose(x, y, rel_tol=rel, abs_tol=rel) for x, y in zip(a, b))


def _grouped(rows):
    groups: dict = {}
    for r in rows:
        exact, floats = _split(r)
        groups.setdefault(exact, []).append(floats)
    for v in groups.values():
        v.sort()
    return groups


def assert_same(df, con, sql: str, rel: float = 1e-9) -> int:
    """Same multiset of rows; floats equal within ``rel`` (relative or absolute)."""
    got = _grouped(df.collect())
    want = _grouped(con.execute(sql).fetchall())
    n_got = sum(len(v) for v in got.values())
    n_want = sum(len(v) for v in want.values())
    problems = []
    for key in set(got) | set(want):
        a, b = got.get(key, []), want.get(key, [])
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append((key, a[:3], b[:3]))
    if problems:
        raise AssertionError(f"rows differ: spark {n_got}, sql {n_want}; first differences: {problems[:3]}")
    return n_got


def assert_frames_close(a, b, rel: float = 1e-9) -> int:
    """Two DataFrames hold the same rows, floats equal within ``rel``."""
    got, want = _grouped(a.collect()), _grouped(b.collect())
    problems = [
        (k, got.get(k, [])[:3], want.get(k, [])[:3])
        for k in set(got) | set(want)
        if len(got.get(k, [])) != len(want.get(k, []))
        or not all(_close(x, y, rel) for x, y in zip(got.get(k, []), want.get(k, [])))
    ]
    if problems:
        raise AssertionError(f"rows differ: {problems[:3]}")
    return sum(len(v) for v in got.values())
