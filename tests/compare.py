"""Helpers that compare a Spark result with equivalent DuckDB SQL as multisets."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["bid_log", "log_lines", "app_dict_lines", "app_store", "log_archive"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return round(value, 6)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def multiset_diff(left: list[tuple], right: list[tuple]) -> tuple[Counter, Counter]:
    a = Counter(tuple(_norm(v) for v in row) for row in left)
    b = Counter(tuple(_norm(v) for v in row) for row in right)
    return a - b, b - a
