"""Multiset comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

FEEDS = ("product_media", "ad_delivery", "search_trend", "campaign_bookings",
         "media_plan_weekly", "delivery_export_lines", "media_type_channels", "weekly_sales")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if v is None:
        return ("z", None)
    return ("s", v)


def _key(row):
    return tuple((k, round(x, 4) if isinstance(x, float) else x) for k, x in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a[0] == "n" and b[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_rows, spark_cols, ref_rows, ref_cols, rel=1e-9, abs_=1e-6):
    assert list(spark_cols) == list(ref_cols), (spark_cols, ref_cols)
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from SQL"
    for a, b in zip(left, right):
        if not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            raise AssertionError(f"row differs:\n spark {a}\n sql   {b}")
