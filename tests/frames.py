"""Order-insensitive comparison of result tables from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ["bill_id", "bill_amount", "bill_detail", "clinical_data", "demographics", "ward_stay"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``folder`` as views named like them."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _plain(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "as_tuple"):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (bool, np.bool_, int, np.integer, float, np.floating)):
        return float(v)
    return v


def _sort_key(row):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-6) -> None:
    """Same columns in order and the same multiset of rows; numbers compared with a tolerance."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    a = sorted((tuple(_plain(x) for x in r) for r in actual.itertuples(index=False)), key=_sort_key)
    b = sorted((tuple(_plain(x) for x in r) for r in expected.itertuples(index=False)), key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        for col, u, v in zip(actual.columns, x, y):
            if u is None or v is None:
                assert u is None and v is None, f"row {i} {col}: {u!r} vs {v!r}"
            elif isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=abs_), f"row {i} {col}: {u!r} vs {v!r}"
            else:
                assert str(u) == str(v), f"row {i} {col}: {u!r} vs {v!r}"
