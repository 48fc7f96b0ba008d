"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["award_raw", "protest_cases", "radar_pull", "watchlist_history", "audit_reviews"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date()
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, bool):
            out.append((0, str(int(v))))
        elif isinstance(v, (int, float)):
            out.append((0, f"{float(v):.6e}" if v else "0"))
        else:
            out.append((0, str(v)))
    return tuple(out)


def _eq(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_eq(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_df: pd.DataFrame, rel: float = 1e-9, ordered: bool = False):
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(duck_df.columns), (cols, list(duck_df.columns))
    a, b = _rows(got, cols), _rows(duck_df, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    bad = [(x, y) for x, y in zip(a, b) if not all(_eq(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
