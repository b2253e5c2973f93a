"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    import decimal

    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if type(v) is dt.date:  # DuckDB hands dates to pandas as midnight
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, dict, str, bytes)) and pd.isna(x)) else x) for x in rec))
    return out


def assert_same_rows(spark_df, data_dir: str, sql: str) -> None:
    """Equal column names, row count and multiset of rows (floats to 6 decimals)."""
    got = spark_df.toPandas()
    want = duckdb_frame(data_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), (len(g), len(w))
    key = lambda r: tuple((x is None, str(type(x)), str(x)) for x in r)
    gs, ws = sorted(g, key=key), sorted(w, key=key)
    for a, b in zip(gs, ws):
        assert a == b, (a, b)
