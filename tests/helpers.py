"""Comparison helpers shared by the tests."""

import datetime as dt
import math

import duckdb
import pandas as pd


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        # pandas carries a SQL DATE as a midnight timestamp; compare on that footing.
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows(df: pd.DataFrame):
    out = [tuple(norm(v) for v in rec) for rec in df.itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def close(a, b, tol=1e-6):
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return False


def assert_same(got: pd.DataFrame, exp: pd.DataFrame):
    assert list(got.columns) == list(exp.columns)
    g, e = rows(got), rows(exp)
    assert len(g) == len(e)
    for x, y in zip(g, e):
        assert len(x) == len(y) and all(close(a, b) for a, b in zip(x, y)), (x, y)


def duck(data_dir: str):
    con = duckdb.connect()
    for t in ("train_events", "test_events", "event_kinds", "events"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
