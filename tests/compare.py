"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

SOURCE_TABLES = ("posts_questions", "posts_answers", "users", "user_snapshots", "tags")


def duckdb_result(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _integral(s: pd.Series) -> bool:
    values = s.dropna().to_numpy(dtype=float)
    return len(values) > 0 and bool(np.all(np.isfinite(values))) and bool(
        np.all(values == np.round(values))
    ) and bool(np.all(np.abs(values) < 2**53))


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for col in df.columns:
        s = df[col].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype("string")
        elif s.dtype == object and len(s) and any(isinstance(v, (list, np.ndarray)) for v in s):
            s = s.map(lambda v: None if v is None else "|".join(map(str, list(v))))
        elif pd.api.types.is_float_dtype(s) and _integral(s):
            # A nullable integer column that pandas holds as float.
            s = s.astype("Int64")
        elif pd.api.types.is_float_dtype(s):
            s = s.round(6)
        out[col] = s.astype("string") if not pd.api.types.is_float_dtype(s) else s
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame, float_tol: float = 1e-6) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = _normalise(got), _normalise(expected)
    keys = list(g.columns)
    g = g.sort_values(keys, na_position="last").reset_index(drop=True)
    e = e.sort_values(keys, na_position="last").reset_index(drop=True)
    for col in keys:
        if pd.api.types.is_float_dtype(g[col]) or pd.api.types.is_float_dtype(e[col]):
            a = pd.to_numeric(g[col], errors="coerce").to_numpy(dtype=float)
            b = pd.to_numeric(e[col], errors="coerce").to_numpy(dtype=float)
            assert np.allclose(a, b, rtol=float_tol, atol=float_tol, equal_nan=True), col
        else:
            bad = ~((g[col] == e[col]).fillna(False) | (g[col].isna() & e[col].isna()))
            assert not bad.any(), (col, g[bad].head(), e[bad].head())
