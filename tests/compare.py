"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

INPUT_TABLES = (
    "headline_archive", "news_payloads", "quote_downloads", "ticker_map",
    "analyst_labels", "signal_log", "tension_scores", "sentiment_lexicon",
)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return v


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    idx = [names.index(c) for c in cols]
    out = []
    for row in data:
        vals = []
        for i in idx:
            v = row[i]
            if hasattr(v, "tzinfo") and v.tzinfo is not None:
                import datetime as dt
                v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v if not isinstance(v, float) else round(v, 6)) for v in row)


def assert_same_rows(left, right, rel=1e-9, abs_tol=1e-9, context=""):
    assert len(left) == len(right), f"{context}: {len(left)} rows vs {len(right)} rows"
    ls, rs = sorted(left, key=_key), sorted(right, key=_key)
    for a, b in zip(ls, rs):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), f"{context}: {a} != {b}"
            else:
                assert x == y, f"{context}: {a} != {b}"


def compare(df, con, sql, context="", rel=1e-9, abs_tol=1e-9):
    cols, got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    assert_same_rows(got, want, rel=rel, abs_tol=abs_tol, context=context)
    return len(got)
