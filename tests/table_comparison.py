"""Comparing results with SQL over the same tables."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def duck_rows(sql: str, tables_dir: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con.execute(sql).fetchall()


def assert_same_rows(df, sql: str, tables_dir: str, tables: list[str]) -> None:
    got = normalised(df.collect())
    want = normalised(duck_rows(sql, tables_dir, tables))
    assert len(got) == len(want)
    assert got == want
