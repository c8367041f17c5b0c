"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
from collections import Counter

import duckdb


def duckdb_rows(sql: str, tables_dir: str, tables=("sales_raw", "sales_export", "csv_lines", "sales_messages")):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalized(rows):
    return [tuple(_norm(v) for v in row) for row in rows]


def assert_same_rows(actual, expected, ordered: bool = False):
    a, e = normalized(actual), normalized(expected)
    if ordered:
        assert a == e
    else:
        diff_a = Counter(a) - Counter(e)
        diff_e = Counter(e) - Counter(a)
        assert not diff_a and not diff_e, (list(diff_a.elements())[:3], list(diff_e.elements())[:3])
