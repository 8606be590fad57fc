"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import decimal
import glob
import os

import duckdb
from pyspark.sql import DataFrame


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value):
    """Make Spark and DuckDB values comparable (rows, dicts, times, bytes)."""
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if hasattr(value, "tzinfo") and hasattr(value, "hour"):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(None).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 9)
    return value


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def assert_same(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert the Spark frame and the SQL give the same rows (any order)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    left = sorted((normalize(r) for r in s_rows), key=_key)
    right = sorted((normalize(r) for r in d_rows), key=_key)
    if left != right:
        only_s = [r for r in left if r not in right][:5]
        only_d = [r for r in right if r not in left][:5]
        raise AssertionError(f"{len(left)} vs {len(right)} rows; only spark: {only_s}; only sql: {only_d}")
    return len(left)
