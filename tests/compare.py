"""Result comparison helpers: DataFrames against DuckDB reference SQL."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import duckdb

TABLES = ["shop_event_rows", "log_messages", "event_archive", "profile_store", "profile_store_versions", "probe_log", "service_targets"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def norm(value):
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        return ("ts", round(value.timestamp() * 1_000_000))
    if isinstance(value, date):
        return ("date", value.isoformat())
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    return value


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 4)) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual_rows, expected_rows, ordered: bool = False):
    actual = [norm(tuple(r)) for r in actual_rows]
    expected = [norm(tuple(r)) for r in expected_rows]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for a, e in zip(actual, expected):
        assert _close(a, e), f"row differs:\n  got      {a}\n  expected {e}"
