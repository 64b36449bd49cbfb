"""Helpers that compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import numpy as np

TABLES = ("vectors", "collections", "svm_lines", "runs", "assignment_lines", "centers", "embeddings")


def duckdb_result(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        v = float(v)
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def _exact_part(v):
    if isinstance(v, float):
        return "<float>"
    if isinstance(v, tuple):
        return tuple(_exact_part(x) for x in v)
    return v


def _floats(v):
    if isinstance(v, float):
        return [v]
    if isinstance(v, tuple):
        return [f for x in v for f in _floats(x)]
    return []


def _close(a, b, rel, tol):
    fa, fb = _floats(a), _floats(b)
    return len(fa) == len(fb) and all(math.isclose(x, y, rel_tol=rel, abs_tol=tol) for x, y in zip(fa, fb))


def diff(spark_df, tables_dir: str, sql: str, places: int = 6, limit: int = 5, rel: float = 1e-7):
    """Empty list when both sides hold the same rows (as multisets), else a few differing rows.

    Doubles are compared to ``places`` decimals; rows that differ only there
    are paired on their other fields and accepted when their rounded doubles
    differ by at most one unit in the last place or a relative tolerance
    (summation order differs between engines).
    """
    tol = 1.01 * 10.0 ** -places
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_result(tables_dir, sql)
    if list(s_cols) != list(d_cols):
        return [("columns", tuple(s_cols), tuple(d_cols))]
    a = Counter(tuple(_norm(v, places) for v in r) for r in s_rows)
    b = Counter(tuple(_norm(v, places) for v in r) for r in d_rows)
    only_spark = sorted((a - b).elements(), key=repr)
    only_sql = sorted((b - a).elements(), key=repr)
    groups: dict = {}
    for r in only_sql:
        groups.setdefault(_exact_part(r), []).append(r)
    left = []
    for r in only_spark:
        cands = groups.get(_exact_part(r), [])
        hit = next((i for i, c in enumerate(cands) if _close(r, c, rel, tol)), None)
        if hit is None:
            left.append(r)
        else:
            cands.pop(hit)
    right = [r for rs in groups.values() for r in rs]
    if not left and not right:
        return []
    return [("spark only", x) for x in left[:limit]] + [("sql only", x) for x in right[:limit]] + [
        ("counts", sum(a.values()), sum(b.values()))]
