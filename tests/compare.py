"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("session_events", "session_landings", "reservation_events", "billing_events", "credit_events", "fleet_users", "handsets",
          "memberships", "roles", "group_defs", "accounts", "tenants", "upload_receipts")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name)}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def rows_of(records: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), str(v)) for v in r))


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return rows_of(con.execute(sql).fetchall())


def assert_same(df, con, sql: str, columns_only: bool = False) -> None:
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    cols = con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description
    assert [c[0] for c in cols] == df.columns, f"columns {df.columns} != {[c[0] for c in cols]}"
    if columns_only:
        return
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"first difference at sorted row {i}:\n spark {a}\n duck  {b}"
