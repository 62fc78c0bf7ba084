"""Run reference SQL with DuckDB and compare its rows with a Spark result."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "sensor_readings",
    "continuous_readings",
    "export_lines",
    "lab_results",
    "feature_catalog",
    "sensor_bounds",
    "range_rules",
    "skip_list",
)


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _records(df: pd.DataFrame, columns):
    out = []
    for row in df[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(v) for v in row))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key, tol: float = 1e-9, limit: int = 10):
    """Same multiset of rows, matched on the key columns, values equal within tol."""
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    key = list(key) if key else columns
    g = sorted(_records(got, columns), key=lambda r: tuple(str(x) for x in (r[columns.index(k)] for k in key)))
    e = sorted(_records(expected, columns), key=lambda r: tuple(str(x) for x in (r[columns.index(k)] for k in key)))
    assert len(g) == len(e), f"row counts differ: spark {len(g)} vs reference {len(e)}"
    bad = []
    for a, b in zip(g, e):
        if not all(_close(x, y, tol) for x, y in zip(a, b)):
            bad.append((a, b))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:limit]}"
