"""Comparing result tables: a DuckDB connection with every table registered as
a view under its own name, and equality up to rounding and row order."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["hourly_rentals", "hourly_requests", "stations", "systems", "feed_lines",
          "cv_metrics", "heldout_preds"]


def duck_for(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(df: pd.DataFrame, key: list[str], digits: int = 6) -> pd.DataFrame:
    """Sort by key, reset the index and round floats to ``digits`` significant
    digits so that summation order does not matter."""
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_float_dtype(out[c]):
            v = out[c].to_numpy(dtype=float)
            mag = np.where(np.isfinite(v) & (v != 0), np.floor(np.log10(np.abs(np.where(v == 0, 1, v)))), 0)
            scale = 10.0 ** (digits - 1 - mag)
            out[c] = np.round(v * scale) / scale
        elif pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).dt.tz_localize(None) if getattr(out[c].dt, "tz", None) else out[c]
    return out.sort_values(key, kind="mergesort").reset_index(drop=True)


def _canon(v):
    """Text form that agrees across engines: integral floats as ints, dates
    and midnight timestamps in ISO form."""
    import datetime as dt
    if v is None or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, (float, np.floating)) and float(v).is_integer():
        return str(int(v))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    if isinstance(v, (np.bool_, bool)):
        return str(bool(v))
    return str(v)


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], digits: int = 6):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = normalise(actual, key, digits)
    e = normalise(expected, key, digits)
    for c in a.columns:
        av, ev = a[c], e[c]
        if pd.api.types.is_float_dtype(av) or pd.api.types.is_float_dtype(ev):
            x = pd.to_numeric(av, errors="coerce").to_numpy(dtype=float)
            y = pd.to_numeric(ev, errors="coerce").to_numpy(dtype=float)
            both_nan = np.isnan(x) & np.isnan(y)
            close = np.isclose(x, y, rtol=10.0 ** (1 - digits), atol=1e-9)
            bad = ~(both_nan | close)
            assert not bad.any(), f"column {c}: {a.loc[bad].head()} vs {e.loc[bad].head()}"
        else:
            left = av.astype(object).where(av.notna(), None).tolist()
            right = ev.astype(object).where(ev.notna(), None).tolist()
            left = [_canon(v) for v in left]
            right = [_canon(v) for v in right]
            diff = [i for i, (p, q) in enumerate(zip(left, right)) if p != q]
            assert not diff, f"column {c}: first differences at rows {diff[:5]}: " \
                             f"{[left[i] for i in diff[:3]]} vs {[right[i] for i in diff[:3]]}"
