"""Comparison of a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit_report: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result as bags of rows
    (order ignored, doubles compared with a relative tolerance)."""
    expected = con.sql(sql).df()
    got = spark_df.toPandas()
    problems = []
    if list(got.columns) != list(expected.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(expected.columns)}")
        common = [c for c in got.columns if c in expected.columns]
    else:
        common = list(got.columns)
    g = sorted(rows_of(got, common), key=_key)
    e = sorted(rows_of(expected, common), key=_key)
    if len(g) != len(e):
        problems.append(f"row count {len(g)} vs {len(e)}")
    bad = 0
    for a, b in zip(g, e):
        if not _close(a, b):
            bad += 1
            if bad <= limit_report:
                problems.append(f"got {a}\n   expected {b}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
