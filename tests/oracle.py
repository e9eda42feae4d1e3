"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

TABLES = ("export_lines", "fact_lines", "monthly_series")


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for col in out.columns:
        s = out[col]
        sample = s.dropna()
        if len(sample) and isinstance(sample.iloc[0], (dt.date, dt.datetime, pd.Timestamp)):
            out[col] = pd.to_datetime(s)
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[col] = pd.to_datetime(s)
        elif pd.api.types.is_bool_dtype(s) or (len(sample) and isinstance(sample.iloc[0], (bool, np.bool_))):
            out[col] = s.astype("object")
        elif pd.api.types.is_numeric_dtype(s):
            out[col] = s.astype("float64")
    return out


def _sort(df: pd.DataFrame, keys) -> pd.DataFrame:
    keys = list(keys or df.columns)
    key_frame = pd.DataFrame({
        k: (df[k].round(6) if pd.api.types.is_float_dtype(df[k]) else df[k]).astype(str)
        for k in keys
    })
    order = key_frame.sort_values(keys).index
    return df.loc[order].reset_index(drop=True)


def assert_same(got: pd.DataFrame, expected: pd.DataFrame, keys=None, atol=None,
                rtol: float = 1e-9, default_atol: float = 1e-6, ordered: bool = False) -> None:
    atol = atol or {}
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = _normalise(got), _normalise(expected)
    if not ordered:
        g, e = _sort(g, keys), _sort(e, keys)
    for col in g.columns:
        a, b = g[col], e[col]
        if pd.api.types.is_float_dtype(a) and pd.api.types.is_float_dtype(b):
            ok = np.isclose(a.to_numpy(), b.to_numpy(), rtol=rtol, atol=atol.get(col, default_atol),
                            equal_nan=True)
        else:
            ok = np.array([(x == y) or (pd.isna(x) and pd.isna(y)) for x, y in zip(a, b)])
        if not ok.all():
            bad = np.where(~ok)[0][:5]
            raise AssertionError(f"column {col} differs at rows {bad.tolist()}: "
                                 f"{a.iloc[bad].tolist()} != {b.iloc[bad].tolist()}")
