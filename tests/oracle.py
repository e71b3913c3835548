"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

from mulewatch.sources.tables import TABLES, table_path


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"create view {name} as select * from read_parquet('{table_path(data_dir, name)}')")
    return con.execute(sql).df()


def _norm(frame: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        if out[c].dtype == object:
            out[c] = out[c].map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else v)
    if key:
        out = out.sort_values(key, na_position="last", kind="mergesort")
    return out.reset_index(drop=True)


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key: list[str],
                        rtol: float = 1e-9, atol: float = 1e-7) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    got, want = _norm(got, key), _norm(want, key)
    for c in got.columns:
        a, b = got[c], want[c]
        if pd.api.types.is_datetime64_any_dtype(a) or pd.api.types.is_datetime64_any_dtype(b):
            a = pd.to_datetime(a).dt.tz_localize(None) if getattr(pd.to_datetime(a).dt, "tz", None) else pd.to_datetime(a)
            b = pd.to_datetime(b).dt.tz_localize(None) if getattr(pd.to_datetime(b).dt, "tz", None) else pd.to_datetime(b)
            assert (a.fillna(pd.Timestamp(0)) == b.fillna(pd.Timestamp(0))).all(), c
        elif pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b) and not pd.api.types.is_bool_dtype(a):
            ok = np.isclose(a.astype(float), b.astype(float), rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), (c, got.loc[~ok].head(), want.loc[~ok, c].head())
        else:
            sa = a.astype(object).where(a.notna(), None).astype(str)
            sb = b.astype(object).where(b.notna(), None).astype(str)
            bad = sa != sb
            assert not bad.any(), (c, got.loc[bad].head(), want.loc[bad, c].head())


def assert_matches_sql(df, data_dir: str, sql: str, key: list[str], **tol) -> None:
    assert_frames_match(df.toPandas(), duck(data_dir, sql), key, **tol)
