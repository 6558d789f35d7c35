"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["shoppers", "receipt_lines", "return_lines", "web_sessions", "feed_lines"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, (list, tuple)) or (hasattr(v, "ndim") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in v)
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.astype(object).itertuples(index=False)]


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _key(row):
    return tuple(
        (0, 0.0, "") if v is None else (1, float(v), "") if _is_num(v) else (2, 0.0, str(v)) for v in row
    )


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9):
    """Order-insensitive comparison with a tolerance for doubles; NULL equals NaN."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = sorted(rows_of(actual), key=_key)
    e = sorted(rows_of(expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for col, va, ve in zip(actual.columns, ra, re_):
            if isinstance(va, tuple) and isinstance(ve, tuple):
                assert len(va) == len(ve), (col, ra, re_)
                for xa, xe in zip(va, ve):
                    assert (xa is None and xe is None) or math.isclose(xa, xe, rel_tol=rel, abs_tol=abs_), (col, ra, re_)
            elif _is_num(va) and _is_num(ve):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_), (col, ra, re_)
            elif isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is None and ve is None, (col, ra, re_)
                else:
                    assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_), (col, ra, re_)
            else:
                assert va == ve, (col, ra, re_)


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()
