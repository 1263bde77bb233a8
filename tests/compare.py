"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("hub_messages", "send_log", "readings", "result_docs", "run_log", "events")


def duck_query(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for col in out.columns:
        s = out[col]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[col] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[col]):
            out[col] = out[col].astype("datetime64[us]")
    return out


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return (0, "")
    return (1, str(v))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, float_cols: list[str] | None = None,
                     rel_tol: float = 1e-9, abs_tol: float = 1e-6) -> None:
    """Equal as multisets of rows; columns in ``float_cols`` compared with a tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = _normalise(actual), _normalise(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if float_cols is None:
        float_cols = [c for c in a.columns if pd.api.types.is_float_dtype(e[c]) or pd.api.types.is_float_dtype(a[c])]
    exact = [c for c in a.columns if c not in float_cols]

    def ordered(df):
        keys = df.apply(lambda r: tuple(_key(r[c]) for c in exact) + tuple(
            _key(None if pd.isna(r[c]) else round(float(r[c]), 6)) for c in float_cols), axis=1)
        return df.assign(_k=keys).sort_values("_k").drop(columns="_k").reset_index(drop=True)

    a, e = ordered(a), ordered(e)
    for c in exact:
        for i, (x, y) in enumerate(zip(a[c], e[c])):
            if pd.isna(x) and pd.isna(y):
                continue
            assert _key(x) == _key(y) or x == y, f"column {c} row {i}: {x!r} != {y!r}"
    for c in float_cols:
        for i, (x, y) in enumerate(zip(a[c], e[c])):
            if pd.isna(x) and pd.isna(y):
                continue
            assert not (pd.isna(x) or pd.isna(y)), f"column {c} row {i}: {x!r} != {y!r}"
            assert math.isclose(float(x), float(y), rel_tol=rel_tol, abs_tol=abs_tol), f"column {c} row {i}: {x} != {y}"
