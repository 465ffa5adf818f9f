"""Compare a Spark result with a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("games", "game_lines", "team_game_stats", "sp_ratings", "fpi_ratings",
          "returning_production", "feed_bodies", "model_scores")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return 0.0 if v == 0 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _coarse(row: tuple) -> tuple:
    return tuple(round(v, 3) if isinstance(v, float) else v for v in row)


def _close(a: tuple, b: tuple) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return len(a) == len(b)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def _sort_key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in _coarse(row))


def assert_same(df, root: str, sql: str, max_show: int = 5) -> int:
    """Assert the Spark DataFrame and the SQL statement return the same rows.

    Rows are matched as multisets; doubles agree within 1e-6.
    """
    con = duck(root)
    cols, expected = duck_rows(con, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = spark_rows(df)
    assert len(got) == len(expected), f"{len(got)} spark rows vs {len(expected)} sql rows"
    got_sorted = sorted(got, key=_sort_key)
    exp_sorted = sorted(expected, key=_sort_key)
    bad = [(g, e) for g, e in zip(got_sorted, exp_sorted) if not _close(g, e)]
    if bad:
        a, b = Counter(map(_coarse, got)), Counter(map(_coarse, expected))
        only_spark = list((a - b).elements())[:max_show]
        only_sql = list((b - a).elements())[:max_show]
        raise AssertionError(f"{len(bad)} rows differ\nfirst: {bad[:3]}\n"
                             f"only in spark: {only_spark}\nonly in sql: {only_sql}")
    return len(got)
