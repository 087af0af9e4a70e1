"""Compare a Spark DataFrame with rows of a DuckDB statement of its result, as multisets."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime

import duckdb

TABLES = ["passages", "counter_counts", "device_counts", "journey_times", "journey_sheets",
          "sensors", "route_paths", "feed_messages", "site_limits", "route_sites"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, places=6):
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same(df, folder: str, sql: str, places: int = 6):
    names, expected = duck_rows(folder, sql)
    assert df.columns == names, (df.columns, names)
    got = [tuple(r) for r in df.collect()]
    a, b = normalise(got, places), normalise(expected, places)
    if a != b:
        missing = list((b - a).elements())[:5]
        extra = list((a - b).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
    return len(got)
