"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("hit_data", "clickstream_session", "session_pageview", "session_search",
          "session_link_click", "digital_demand", "sku_price", "fiscal_calendar",
          "course_session", "sku_review", "sku_review_feature_rating", "registration")


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _canon(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _canon(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, (bool, int, float, Decimal)):
        f = float(v)
        return (1, "nan" if math.isnan(f) else f"{round(f, 6):.6f}")
    if isinstance(v, (dt.datetime, dt.date)):
        return (3, v.isoformat())
    if isinstance(v, tuple):
        return (4, repr(v))
    return (2, str(v))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    nums = (bool, int, float, Decimal)
    if isinstance(a, nums) and isinstance(b, nums):
        if isinstance(a, (int, bool)) and isinstance(b, (int, bool)):
            return int(a) == int(b)
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, expected_names, expected_rows):
    assert df.columns == list(expected_names), (df.columns, expected_names)
    got = [tuple(_canon(v) for v in r) for r in df.collect()]
    want = [tuple(_canon(v) for v in r) for r in expected_rows]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got.sort(key=lambda r: [_key(v) for v in r])
    want.sort(key=lambda r: [_key(v) for v in r])
    for g, w in zip(got, want):
        assert all(_same(a, b) for a, b in zip(g, w)), f"row differs:\n got  {g}\n want {w}"
