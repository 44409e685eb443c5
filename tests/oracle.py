"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from pitchside.sources.tables import TABLE_NAMES


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.12g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.12g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in con.execute(sql).fetchall()]


def sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False) -> int:
    """Spark rows equal the SQL rows as multisets (or as sequences if ``ordered``)."""
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql)
    if not ordered:
        got = sorted(got, key=sort_key)
        want = sorted(want, key=sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark  {g}\n duckdb {w}"
    return len(got)
