"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["text_files", "text_lines", "term_count_lines", "house_lines", "people_lines"]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if s.map(lambda x: type(x) is datetime.date).any():
            out[c] = pd.to_datetime(s)
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out


def assert_same_rows(spark_df, sql: str, data_dir: str, rel_tol: float = 1e-9, abs_tol: float = 1e-12):
    expected = _normalise(duckdb_result(sql, data_dir))
    actual = _normalise(spark_df.toPandas())
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    floats = [c for c in actual.columns if pd.api.types.is_float_dtype(actual[c]) or pd.api.types.is_float_dtype(expected[c])]
    keys = [c for c in actual.columns if c not in floats]
    a = actual.sort_values(keys, kind="stable", na_position="first").reset_index(drop=True) if keys else actual
    e = expected.sort_values(keys, kind="stable", na_position="first").reset_index(drop=True) if keys else expected
    for c in keys:
        av, ev = a[c].tolist(), e[c].tolist()
        bad = [(i, x, y) for i, (x, y) in enumerate(zip(av, ev)) if not (x == y or (pd.isna(x) and pd.isna(y)))]
        assert not bad, f"column {c} differs: {bad[:5]}"
    for c in floats:
        for i, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            if pd.isna(x) and pd.isna(y):
                continue
            assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=abs_tol), f"column {c} row {i}: {x} != {y}"
