"""Reference SQL in DuckDB, and comparison of its rows with a Spark result."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ["purchases", "ratings", "friend_lists", "weather_obs", "car_listings",
          "sparse_points", "count_vectors", "raw_lines", "customer", "orders", "lineitem"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB over the tables of ``folder`` registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        text = v.isoformat()
        return text[:10] if text.endswith("T00:00:00") else text
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, expected: pd.DataFrame, columns: list[str] | None = None,
                rel: float = 1e-6) -> None:
    """Order-insensitive comparison of a Spark result with an expected frame."""
    got = spark_df.toPandas()
    columns = columns or list(got.columns)
    a, b = rows_of(got, columns), rows_of(expected, columns)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)
