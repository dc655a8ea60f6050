"""Comparison helpers for tests."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pyarrow.parquet as pq


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, _norm(v)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows(df) -> list[tuple]:
    """Collected rows as plain, hashable tuples."""
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def same_multiset(left: list[tuple], right: list[tuple]) -> bool:
    return Counter(left) == Counter(right)


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    a, b = Counter(left), Counter(right)
    only_left = list((a - b).elements())[:limit]
    only_right = list((b - a).elements())[:limit]
    return f"only in result: {only_left}\nonly in expected: {only_right}"


def read_pylist(tables_dir: str, name: str) -> list[dict]:
    """A raw table as a list of dicts, read without Spark."""
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def duckdb_rows(tables_dir: str, sql: str, names: list[str]) -> list[tuple]:
    """Run DuckDB SQL over the raw tables registered as views under their names."""
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
