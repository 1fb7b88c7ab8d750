"""Compare a Spark result with DuckDB rows as multisets, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["bar_feed", "basket_feed", "fetch_requests", "fetch_errors", "stored_bars", "saved_gold", "provider_replies"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        # Round to `digits` significant figures so summation order does not matter.
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def normalise(rows, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def mismatches(spark_rows, duck_rows, digits: int = 9, limit: int = 5) -> list:
    a, b = normalise(spark_rows, digits), normalise(duck_rows, digits)
    if len(a) != len(b):
        return [("row counts differ", len(a), len(b))]
    bad = []
    for x, y in zip(a, b):
        if x != y:
            bad.append((x, y))
            if len(bad) >= limit:
                break
    return bad
