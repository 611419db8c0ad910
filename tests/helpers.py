"""Comparing Spark results with DuckDB statements over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(base_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{base_dir}/{name}')")
    return con


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, (float, int, decimal.Decimal)):
        return repr(round(float(v), 6))
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return str(t)
    if isinstance(v, dt.date):
        return str(pd.Timestamp(v))
    return str(v)


def canonical(df: pd.DataFrame) -> list[tuple]:
    """Rows as sorted tuples of comparable text, whatever the column types."""
    rows = [tuple(_cell(v) for v in row) for row in df.astype(object).itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple("" if x is None else x for x in r))


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    got = spark_df.toPandas()
    want = con.execute(sql).fetchdf()[list(got.columns)]
    a, b = canonical(got), canonical(want)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    assert a == b
    return len(a)
