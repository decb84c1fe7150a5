"""Helpers for checking a job against reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import numpy as np
import pandas as pd


def duckdb_query(root: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every ``<root>/<name>.parquet`` registered as view ``name``."""
    import duckdb

    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None)
        return v.date() if v.time() == datetime.time(0) else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v
    return v


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, f"{round(v, 6):.6f}")
    if isinstance(v, tuple):
        return (2, str(tuple(_sort_key(x) for x in v)))
    return (3, str(v))


def _close(a, b, rtol, atol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and all(
            _close(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    return a == b


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf[columns].itertuples(index=False, name=None)]


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-6, atol: float = 1e-8,
                     key: list[str] | None = None) -> None:
    """Order-insensitive equality of two frames, floats compared with a tolerance."""
    cols = list(expected.columns)
    assert list(actual.columns) == cols, f"columns differ: {list(actual.columns)} vs {cols}"
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    sort_cols = key or cols
    idx = [cols.index(c) for c in sort_cols]
    a = sorted(rows_of(actual, cols), key=lambda r: tuple(_sort_key(r[i]) for i in idx))
    e = sorted(rows_of(expected, cols), key=lambda r: tuple(_sort_key(r[i]) for i in idx))
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            assert _close(x, y, rtol, atol), f"column {c}: {x!r} != {y!r} in rows {ra} / {re_}"
