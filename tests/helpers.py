"""Comparison helpers shared by the tests."""

import datetime
import math
import os

import duckdb
import pandas as pd


def cell(v):
    if v is pd.NaT:
        return "None"
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == datetime.time(0) else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, float):
        return "nan" if math.isnan(v) else "%.9g" % v
    if v is None or (not isinstance(v, (str, list, tuple)) and not hasattr(v, "__len__") and pd.isna(v)):
        return "None"
    if hasattr(v, "__len__") and not isinstance(v, str):
        return str([cell(x) for x in v])
    return str(v)


def normalized(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        out[c] = out[c].map(cell)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def assert_same(spark_df, expected: pd.DataFrame):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    a, b = normalized(got), normalized(expected)
    if not a.equals(b):
        merged = a.merge(b, how="outer", indicator=True)
        diff = merged[merged["_merge"] != "both"]
        raise AssertionError(f"{len(diff)} differing rows:\n{diff.head(10).to_string()}")
