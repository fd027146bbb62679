"""Streams and stored tables survive restarts without losing or repeating rows.

The interest rows are made up for the test.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from mediaspend.operators.allocate import trend_interest, weekly_index
from mediaspend.streaming.feeds import (
    DELIVERY_SCHEMA,
    LINES_SCHEMA,
    TREND_SCHEMA,
    stream_export_lines,
    stream_weekly_delivery_totals,
    stream_weekly_trend_index,
)
from mediaspend.streaming.store import StoredTable


def _trend_rows(spark, start_week, n, value):
    rows = [(1 + i % 2, dt.date(2019, 1, 6) + dt.timedelta(days=7 * (start_week + i)), "brand", "SE",
             value, dt.datetime(2020, 1, 1, 12, 0)) for i in range(n)]
    return spark.createDataFrame(rows, TREND_SCHEMA)


def _land(df, landing, name):
    df.coalesce(1).write.parquet(os.path.join(landing, name))


def _as_dict(df):
    return {(r["advertiser_id"], r["year_week"]): (r["trend_index"], r["rows"]) for r in df.collect()}


def test_restart_adds_only_new_files(spark, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    first = _trend_rows(spark, 0, 10, "10")
    second = _trend_rows(spark, 5, 10, "<1")
    third = _trend_rows(spark, 0, 4, " 3 ")
    _land(first, landing, "a")
    _land(second, landing, "b")
    out1 = _as_dict(stream_weekly_trend_index(spark, os.path.join(landing, "*"), work))
    assert out1 == _as_dict(weekly_index(trend_interest(first.unionByName(second))))

    again = _as_dict(stream_weekly_trend_index(spark, os.path.join(landing, "*"), work))
    assert again == out1

    _land(third, landing, "c")
    out2 = _as_dict(stream_weekly_trend_index(spark, os.path.join(landing, "*"), work))
    everything = first.unionByName(second).unionByName(third)
    assert out2 == _as_dict(weekly_index(trend_interest(everything)))


def test_uncommitted_snapshot_is_ignored(spark, scratch):
    store = StoredTable(spark, os.path.join(scratch, "store"))
    store.commit(spark.range(3).withColumn("v", F.lit(1)), {"step": 1})
    spark.range(5).write.parquet(os.path.join(scratch, "store", "snapshots", "v000002-orphan"))
    reopened = StoredTable(spark, os.path.join(scratch, "store"))
    assert reopened.latest().version == 1
    assert reopened.latest().progress == {"step": 1}
    assert reopened.read().count() == 3
    reopened.commit(spark.range(4).withColumn("v", F.lit(2)), {"step": 2})
    assert StoredTable(spark, os.path.join(scratch, "store")).read().count() == 4


def test_small_delivery_files_share_a_batch(spark, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    day = dt.date(2020, 1, 6)
    rows = [(1, day, "p", None, 5, None, "c", "f", dt.datetime(2020, 1, 7)) for _ in range(12)]
    spark.createDataFrame(rows, DELIVERY_SCHEMA).repartition(6).write.parquet(os.path.join(landing, "a"))
    lookup = spark.createDataFrame([("p", "Search")], "product string, media_type string")
    totals = stream_weekly_delivery_totals(spark, os.path.join(landing, "*"), lookup, work).collect()
    assert [(r["impressions"], r["rows"]) for r in totals] == [(60, 12)]
    assert StoredTable(spark, os.path.join(work, "weekly_totals")).latest().version == 1


def test_small_interest_files_share_a_batch(spark, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    _trend_rows(spark, 0, 12, "10").repartition(6).write.parquet(os.path.join(landing, "a"))
    index = stream_weekly_trend_index(spark, os.path.join(landing, "*"), work)
    assert sum(r["rows"] for r in index.collect()) == 12
    assert StoredTable(spark, os.path.join(work, "weekly_index")).latest().version == 1


def test_lines_of_one_landed_file_are_parsed_by_several_tasks(spark, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    lines = [("f", 1, "Account,ReportDate")] + [("f", n, f"{n},2020-01-01") for n in range(2, 102)]
    _land(spark.createDataFrame(lines, LINES_SCHEMA), landing, "a")
    assert stream_export_lines(spark, os.path.join(landing, "*"), work).count() == 100
    written = os.listdir(os.path.join(work, "delivery", "batch=0"))
    assert sum(name.endswith(".parquet") for name in written) > 1
