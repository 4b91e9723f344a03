"""Comparing a job's rows with those that reference SQL gives in DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("subscriber_extract", "landing_files", "fetch_manifest", "scoring_requests",
          "request_log", "prediction_log", "churn_outcomes", "holdout_scores",
          "model_versions", "model_terms")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _sort_key(row):
    def k(v):
        if isinstance(v, float):
            return ("f", round(v, 6))
        if isinstance(v, tuple):
            return ("t", tuple(k(x) for x in v))
        return ("v", repr(v))
    return tuple(k(v) for v in row)


def close(a, b) -> bool:
    """Equal values, with floats compared to a relative 1e-9."""
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()),
                  key=_sort_key)


def sql_rows(root, sql, columns):
    con = duck(root)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = []
    for r in rel.fetchall():
        rec = dict(zip(names, r))
        out.append(tuple(_norm(rec[c]) for c in columns))
    return sorted(out, key=_sort_key)


def mismatches(got, want):
    return [(g, w) for g, w in zip(got, want) if not close(g, w)]


def assert_matches_sql(df, root, sql):
    cols = df.columns
    got = rows_of(df, cols)
    want = sql_rows(root, sql, cols)
    assert len(got) == len(want), (len(got), len(want))
    bad = mismatches(got, want)
    assert not bad, bad[:3]
