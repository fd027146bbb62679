"""Incremental tables equal their batch counterparts, also after a restart."""

import datetime as dt
import os

from mediaspend.plans import campaigns, search_video
from mediaspend.streaming import incremental
from mediaspend.streaming.store import StoredTable

from compare import assert_same_rows


def _same(a, b):
    assert_same_rows(a.collect(), a.columns, b.select(*a.columns).collect(), a.columns)


def test_campaign_catch_up_resumes_without_double_counting(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    store_dir = os.path.join(scratch, "store")
    first = incremental.campaign_weekly_spend_catch_up(spark, d, store_dir, unit="year")
    again = incremental.campaign_weekly_spend_catch_up(spark, d, store_dir, unit="year")
    batch = campaigns.campaign_weekly_spend(spark, d, report_dir=os.path.join(scratch, "r"))
    _same(first, batch)
    _same(again, batch)


def test_campaign_update_after_partial_progress(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    store_dir = os.path.join(scratch, "store")
    bookings = incremental.tables.bookings(spark, d, *campaigns.FLIGHT_COLUMNS, "booked_at")
    bounds = incremental.batch_bounds(bookings, "booked_at", "year")
    store = StoredTable(spark, store_dir)
    incremental.update_campaign_weekly_spend(spark, bookings, store, bounds[1])
    assert store.latest().version == 1
    out = incremental.campaign_weekly_spend_catch_up(spark, d, store_dir, unit="year")
    _same(out, campaigns.campaign_weekly_spend(spark, d, report_dir=os.path.join(scratch, "r")))


def test_bookings_that_arrive_after_a_catch_up(spark, data_root, scratch):
    d, store_dir = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "store")
    bookings = incremental.tables.bookings(spark, d, *campaigns.FLIGHT_COLUMNS, "booked_at")
    store, end = StoredTable(spark, store_dir), dt.datetime(2030, 1, 1)
    early = bookings.where("booked_at < '2020-06-30'")
    assert incremental.update_campaign_weekly_spend(spark, early, store, end)
    out = incremental.campaign_weekly_spend_catch_up(spark, d, store_dir)
    _same(out, campaigns.campaign_weekly_spend(spark, d, report_dir=os.path.join(scratch, "r")))


def test_delivery_and_lagging_interest_that_arrive_after_a_catch_up(spark, data_root, scratch):
    d, store_dir = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "store")
    delivery = incremental.tables.delivery(spark, d, *incremental.DELIVERY_MEASURES, "loaded_at")
    trend = incremental.tables.search_trend(spark, d, "advertiser_id", "week_start", "interest", "retrieved_at")
    incremental.update_search_video_table(
        spark, delivery.where("loaded_at < '2020-06-30'"), incremental.tables.product_media(spark, d),
        trend.where("retrieved_at < '2019-03-10'"), StoredTable(spark, store_dir), dt.datetime(2030, 1, 1))
    out = incremental.search_video_table_catch_up(spark, d, store_dir)
    _same(out, search_video.search_video_table(spark, d, os.path.join(scratch, "csv")))


def test_search_video_table_by_arrival(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    out = incremental.search_video_table_catch_up(spark, d, os.path.join(scratch, "store"))
    _same(out, search_video.search_video_table(spark, d, os.path.join(scratch, "csv")))


def test_a_backlog_of_delivery_is_totalled_in_one_pass(spark, data_root, scratch, monkeypatch):
    passes, classify = [], incremental.classify
    monkeypatch.setattr(incremental, "classify", lambda *args, **how: passes.append(1) or classify(*args, **how))
    store_dir = os.path.join(scratch, "store")
    incremental.search_video_table_catch_up(spark, os.path.join(data_root, "sf0.001"), store_dir)
    assert StoredTable(spark, store_dir).latest().version > 1
    assert len(passes) == 1


def test_delivery_with_the_last_timestamp_still_counts(spark, scratch):
    """Equal rows, then one without a product, arrive in turn with one timestamp; made up for the test."""
    at, day = dt.datetime(2020, 5, 1, 12), dt.date(2020, 5, 4)
    lookup = spark.createDataFrame([("P", "Search")], "product string, media_type string")
    trend = spark.createDataFrame([], "advertiser_id long, week_start date, interest string, retrieved_at timestamp")
    store, end = StoredTable(spark, os.path.join(scratch, "store")), dt.datetime(2030, 1, 1)
    for products, total in ((["P"], 10), (["P", "P"], 20), (["P", "P", None], 20), (["P", "P", None, "P"], 30)):
        delivery = spark.createDataFrame(
            [(1, day, product, 10, None, at) for product in products],
            "advertiser_id long, report_date date, product string, cost int, impressions long, loaded_at timestamp")
        assert incremental.update_search_video_table(spark, delivery, lookup, trend, store, end)
        assert not incremental.update_search_video_table(spark, delivery, lookup, trend, store, end)
        assert store.read_years("table").agg({"search_original": "sum"}).first()[0] == total


def test_rows_with_the_last_timestamp_still_count(spark, scratch):
    """Two equal bookings and a third arrive in turn, all booked at the same moment; made up for the test."""
    at, day = dt.datetime(2020, 5, 1, 12), dt.date(2020, 5, 4)
    row = lambda i: (i, 1, "TV", "National", "brand", day, day, day, 10.0, at)
    schema = ("booking_id long, advertiser_id long, channel string, sub_channel string, category string, "
              "start_date date, end_date date, insert_date date, net_cost double, booked_at timestamp")
    store, end = StoredTable(spark, os.path.join(scratch, "store")), dt.datetime(2030, 1, 1)
    for ids, total in (([1], 10), ([1, 1], 20), ([1, 1, 2], 30)):
        bookings = spark.createDataFrame([row(i) for i in ids], schema)
        assert incremental.update_campaign_weekly_spend(spark, bookings, store, end)
        assert not incremental.update_campaign_weekly_spend(spark, bookings, store, end)
        assert [r["weekly_investment"] for r in store.read_years("spend").collect()] == [total]


def test_an_update_writes_only_the_years_it_touches(spark, scratch):
    weeks = lambda *keys: spark.createDataFrame([(k, k * 1.0) for k in keys], "year_week int, value double")
    store = StoredTable(spark, os.path.join(scratch, "store"))
    store.commit_years({"t": weeks(201901, 201902, 202001)}, [2019, 2020], {})
    first = store.latest().progress["years"]["t"]
    store.commit_years({"t": weeks(202005, 202101)}, [2020, 2021], {})
    again = StoredTable(spark, os.path.join(scratch, "store"))
    assert again.latest().progress["years"]["t"]["2019"] == first["2019"]
    assert sorted(r["year_week"] for r in again.read_years("t").collect()) == [201901, 201902, 202005, 202101]
    assert [r["year_week"] for r in again.read_years("t", [2021]).collect()] == [202101]


def test_a_stored_year_is_not_a_file_per_task(spark, scratch):
    rows = spark.range(0, 800, 1, 8).selectExpr("CAST(201801 + id % 2 * 100 AS INT) AS year_week", "id AS value")
    store = StoredTable(spark, os.path.join(scratch, "store"))
    store.commit_years({"t": rows}, [2018, 2019], {})
    folders = store.latest().progress["years"]["t"]
    files = {year: sum(name.endswith(".parquet") for name in os.listdir(folder)) for year, folder in folders.items()}
    assert files == {"2018": 1, "2019": 1}
    assert store.read_years("t").count() == 800
