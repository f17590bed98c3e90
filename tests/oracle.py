"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "corpus_files",
    "file_lines",
    "file_changes",
    "stage_lines",
    "scoring_runs",
    "doc_labels",
    "search_queries",
)


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _is_map(v) -> bool:
    return isinstance(v, dict) or (isinstance(v, (list, np.ndarray)) and len(v) > 0 and isinstance(v[0], tuple))


def _items(v):
    return v.items() if isinstance(v, dict) else list(v)


def _approx(x):
    return float(f"{x:.10g}") if isinstance(x, float) else x


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].map(lambda v: None if pd.isna(v) else pd.Timestamp(v).tz_localize(None))
        elif out[c].dtype == object and any(isinstance(v, (dt.date, dt.datetime)) for v in out[c].head(50)):
            out[c] = out[c].map(lambda v: None if v is None else pd.Timestamp(v).tz_localize(None))
        if out[c].dtype == object:
            out[c] = out[c].map(lambda v: tuple(sorted((k, _approx(x)) for k, x in _items(v))) if _is_map(v)
                                else tuple(v) if isinstance(v, (list, np.ndarray)) else v)
    keys = [c for c in out.columns if not pd.api.types.is_float_dtype(out[c])]
    return out.sort_values(keys, kind="mergesort").reset_index(drop=True) if keys else out


def assert_same(spark_df, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-12):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    got, expected = _normalize(got), _normalize(expected[got.columns])
    for c in got.columns:
        a, b = got[c], expected[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            assert np.allclose(a.astype(float), b.astype(float), rtol=rtol, atol=atol, equal_nan=True), c
        else:
            mismatch = [(x, y) for x, y in zip(a.tolist(), b.tolist()) if x != y and not (pd.isna(x) and pd.isna(y))]
            assert not mismatch, (c, mismatch[:5])
