"""Compare a Spark result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "tolist") and hasattr(v, "ndim") and v.ndim > 0:
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, x if x is not None else 0) for x in row)


def assert_same(spark_df, tables_dir: str, sql: str, ordered: bool = False, rel: float = 1e-9) -> None:
    expected = duck(tables_dir, sql)
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    g, e = rows_of(got, cols), rows_of(expected, cols)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    if not ordered:
        g, e = sorted(g, key=_key), sorted(e, key=_key)
    for i, (a, b) in enumerate(zip(g, e)):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (i, c, a, b)
            else:
                assert x == y, (i, c, a, b)
