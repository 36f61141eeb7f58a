"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["climate_hourly", "par_monthly", "crops_raw", "crop_survey", "climate_archive", "climate_archive_files",
          "documents", "benchmark"]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).dt.tz_localize(None).astype("datetime64[us]")
        elif out[c].dtype == object:
            out[c] = out[c].where(out[c].notna(), None)
    return out


def _sort(df: pd.DataFrame) -> pd.DataFrame:
    keys = list(df.columns)
    tmp = df.copy()
    for c in keys:
        if pd.api.types.is_float_dtype(tmp[c]):
            tmp[c] = tmp[c].round(6)
    order = tmp.sort_values(keys, na_position="first", kind="mergesort").index
    return df.loc[order].reset_index(drop=True)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9,
                check_names: bool = True) -> None:
    """Same rows (as multisets) and values within tolerance; column order as in ``expected``."""
    if check_names:
        assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    else:
        actual = actual.set_axis(list(expected.columns), axis=1)
    assert len(actual) == len(expected), f"{len(actual)} rows vs {len(expected)}"
    a, e = _sort(_normalise(actual)), _sort(_normalise(expected))
    for c in expected.columns:
        av, ev = a[c].to_numpy(), e[c].to_numpy()
        for i, (x, y) in enumerate(zip(av, ev)):
            xn = x is None or (isinstance(x, float) and math.isnan(x)) or (x is pd.NaT)
            yn = y is None or (isinstance(y, float) and math.isnan(y)) or (y is pd.NaT)
            if xn or yn:
                assert xn and yn, f"{c}[{i}]: {x!r} vs {y!r}"
                continue
            if isinstance(x, (float, np.floating)) or isinstance(y, (float, np.floating)):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), f"{c}[{i}]: {x!r} vs {y!r}"
            else:
                assert x == y, f"{c}[{i}]: {x!r} vs {y!r}"


def check(df, sql: str, data_dir: str, **kw) -> None:
    assert_same(df.toPandas(), duck(sql, data_dir), **kw)
