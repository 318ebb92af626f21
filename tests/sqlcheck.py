"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ["sensor_lines", "sensor_topic", "word_lines", "number_lines", "int_values",
          "hash_snapshot", "events", "documents", "gateway_lines"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(cell(v) for v in r) for r in records), key=repr)


def same(df, con, sql: str) -> tuple[bool, list, list]:
    """Whether ``df`` holds the rows of ``sql`` (as a multiset), and both row lists."""
    cols = df.columns
    got = rows_of(df.collect())
    rel = con.sql(sql)
    want_cols = rel.columns
    want = rows_of(rel.project(", ".join(f'"{c}"' for c in cols)).fetchall()
                   if set(cols) <= set(want_cols) else rel.fetchall())
    return got == want, got, want
