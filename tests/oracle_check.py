"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float | np.floating):
        f = float(v)
        if math.isnan(f):
            return None
        return f
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, pd.Timestamp | dt.datetime | np.datetime64):
        ts = pd.Timestamp(v)
        return ts.isoformat() if ts is not pd.NaT else None
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else
                 (1, f"{round(v, 6):.6f}") if isinstance(v, float) else (1, str(v))
                 for v in row)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_sort_key)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, rel: float = 1e-6, abs_: float = 1e-6):
    expected_pdf = duck(data_dir).sql(sql).df()
    actual_pdf = spark_df.toPandas()
    assert list(actual_pdf.columns) == list(expected_pdf.columns), (
        list(actual_pdf.columns), list(expected_pdf.columns))
    exp, act = rows_of(expected_pdf), rows_of(actual_pdf)
    assert len(act) == len(exp), f"row count {len(act)} != {len(exp)}"
    bad = [(a, e) for a, e in zip(act, exp) if not _close(a, e, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
