"""Helpers shared by the tests: DuckDB views over a table folder and row comparison."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.6e}"))
        else:
            key.append((2, str(v)))
    return key


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_rows_match(df: DataFrame, expected: list[tuple], columns: list[str] | None = None,
                      rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """``df`` holds exactly ``expected`` as a multiset of rows, floats within tolerance."""
    if columns is not None:
        df = df.select(*columns)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, w)), f"\n got  {g}\n want {w}"


def assert_matches_sql(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, **tolerance) -> None:
    """``df`` equals what the DuckDB ``sql`` returns, column for column and row for row."""
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    assert df.columns == names, f"columns {df.columns} != {names}"
    assert_rows_match(df, result.fetchall(), **tolerance)
