"""Comparison helpers for tests."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ["monitor_readings", "daily_files", "daily_archives", "block_centroids", "model_settings", "grid_values", "score_files"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    import tempfile

    con = duckdb.connect()
    con.execute(f"SET temp_directory='{tempfile.mkdtemp(prefix='exposcape-duck-')}'")
    con.execute("SET max_temp_directory_size='4GB'; SET memory_limit='6GB'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        col = out[c]
        if pd.api.types.is_datetime64_any_dtype(col):
            out[c] = col.dt.strftime("%Y-%m-%d")
        elif col.dtype == object and len(col) and hasattr(col.dropna().iloc[0] if col.notna().any() else None, "isoformat"):
            out[c] = col.map(lambda v: None if v is None else v.isoformat()[:10])
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], rel: float = 1e-9) -> None:
    """Same columns and key set, no duplicate keys, values equal within ``rel`` (NaN equals NaN)."""
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = _normalize(actual)
    e = _normalize(expected[list(actual.columns)])
    assert not a.duplicated(key).any(), "duplicate keys in actual"
    m = a.merge(e, on=key, how="outer", suffixes=("", "__e"), indicator=True)
    unmatched = m[m["_merge"] != "both"]
    assert unmatched.empty, unmatched.head(5).to_string()
    for c in actual.columns:
        if c in key:
            continue
        x, y = m[c], m[c + "__e"]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not pd.api.types.is_bool_dtype(x):
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rel, atol=1e-12) | both_nan
            assert close.all(), m.loc[~close, [*key, c, c + "__e"]].head(5).to_string()
        else:
            same = (x.astype(object).where(x.notna(), None) == y.astype(object).where(y.notna(), None)) | (x.isna() & y.isna())
            assert same.all(), m.loc[~same, [*key, c, c + "__e"]].head(5).to_string()
