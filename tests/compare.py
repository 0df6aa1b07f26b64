"""Result comparison helpers: Spark rows against DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("stg_payments", "stg_chargebacks", "prior_fact_payments", "prior_tiempo_dim",
          "prior_divisa_dim", "prior_gateway_dim", "prior_metodopago_dim", "landed_lines",
          "ingest_ledger")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype(object).where(s.notna(), None)
        else:
            out[c] = s.astype(object).where(s.notna(), None)
    return out


def _canon(v):
    """Dates and timestamps as comparable text; other values unchanged."""
    import datetime as dt
    if isinstance(v, (pd.Timestamp, dt.datetime, dt.date)):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S")
    return v


def _key(v):
    if v is None:
        return (0, 0.0, "")
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return (1, round(float(v), 6), "")
    return (2, 0.0, str(v))


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_canon(v) for v in r) for r in _normalize(df).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Multiset equality of two frames with the same column order."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = _rows(actual), _rows(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        if not all(_close(x, y, rel) for x, y in zip(ra, re_)):
            raise AssertionError(f"row {i} differs:\n  got      {ra}\n  expected {re_}")


def spark_vs_sql(df, sql: str, tables_dir: str, rel: float = 1e-9) -> None:
    expected = duck(tables_dir).sql(sql).df()
    assert_same_rows(df.toPandas(), expected, rel)
