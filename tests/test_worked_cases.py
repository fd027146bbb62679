"""Small hand-derived cases for the allocation rules.

Rows are made up for the tests; product codes follow the legacy
product-to-medium sheet.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mediaspend.operators.classify import LEGACY_PRODUCT_MEDIA
from mediaspend.operators.flights import flight_days, flight_issues, period_spend
from mediaspend.operators.reshape import align, category_columns, spine
from mediaspend.plans.campaigns import GROUP
from mediaspend.plans.search_video import build_search_video_table

D = dt.date.fromisoformat
DELIVERY = "advertiser_id bigint, report_date date, product string, cost decimal(18,2), impressions bigint"
TREND = "advertiser_id bigint, week_start date, interest string"


@pytest.fixture
def lookup(spark):
    return spark.createDataFrame(LEGACY_PRODUCT_MEDIA, "product string, media_type string")


def _delivery(spark, rows):
    return spark.createDataFrame(
        [(1, D(d), p, None if c is None else Decimal(c), i) for d, p, c, i in rows], DELIVERY)


def _table(df):
    return {r["year_week"]: tuple(round(v, 6) for v in r[2:]) for r in df.collect()}


FLAGSHIP_ROWS = [
    ("2019-01-07", "AUCTION_SEARCH_OTHER", "100", 1000),
    ("2019-01-13", "AUCTION_SEARCH_PLA", None, 1000),
    ("2019-01-14", "AUCTION_SEARCH_LIA", "300", 2000),
    ("2019-01-08", "AUCTION_VIDEO_BUMPER", "60", 100),
    ("2019-01-15", "RESERVE_VIDEO_NON_SKIPPABLE", "30", 200),
    ("2019-01-09", "AUCTION_DISPLAY", "999", 999),
    ("2019-01-09", "UNMAPPED", "999", 999),
]
FLAGSHIP_TREND = [(1, D("2019-01-06"), "25"), (1, D("2019-01-13"), "100")]


def test_flagship_table(spark, lookup):
    table = build_search_video_table(_delivery(spark, FLAGSHIP_ROWS), lookup,
                                     spark.createDataFrame(FLAGSHIP_TREND, TREND),
                                     weeks=[201902, 201903, 201904])
    assert _table(table) == {
        201902: (100, 200, 320, 60, 30),
        201903: (300, 200, 80, 30, 60),
        201904: (0, 0, 0, 0, 0),
    }


def test_flagship_table_legacy(spark, lookup):
    table = build_search_video_table(_delivery(spark, FLAGSHIP_ROWS), lookup,
                                     spark.createDataFrame(FLAGSHIP_TREND, TREND),
                                     weeks=[201902, 201903, 201904], legacy=True)
    assert _table(table) == {
        201902: (100, 200, 320, 60, 24),
        201903: (300, 200, 80, 60, 96),
        201904: (0, 0, 0, 0, 0),
    }


def test_spine_does_not_trim_yearly_totals(spark, lookup):
    table = build_search_video_table(_delivery(spark, FLAGSHIP_ROWS), lookup,
                                     spark.createDataFrame(FLAGSHIP_TREND, TREND), weeks=[201902])
    assert _table(table) == {201902: (100, 200, 320, 60, 30)}


@pytest.mark.parametrize("trend", [
    [(1, D("2019-01-06"), "25")],
    [(1, D("2019-01-06"), "25"), (1, D("2019-01-13"), "0")],
    [(1, D("2019-01-06"), "25"), (1, D("2019-01-13"), "<1")],
])
def test_missing_or_zero_index_voids_the_year(spark, lookup, trend):
    table = build_search_video_table(_delivery(spark, FLAGSHIP_ROWS), lookup,
                                     spark.createDataFrame(trend, TREND), weeks=[201902, 201903])
    assert [v[2] for v in _table(table).values()] == [0, 0]


NEW_YEAR_ROWS = [("2021-01-02", "AUCTION_SEARCH_OTHER", "50", 100),
                 ("2021-01-04", "AUCTION_SEARCH_OTHER", "150", 300)]
NEW_YEAR_TREND = [(1, D("2020-12-27"), "50"), (1, D("2021-01-03"), "50")]


@pytest.mark.parametrize("legacy, expected", [
    (False, {202053: (50, 50, 50), 202101: (150, 150, 150)}),
    (True, {202053: (0, 0, 0), 202101: (150, 150, 0)}),
])
def test_new_year(spark, lookup, legacy, expected):
    table = build_search_video_table(_delivery(spark, NEW_YEAR_ROWS), lookup,
                                     spark.createDataFrame(NEW_YEAR_TREND, TREND),
                                     weeks=[202053, 202101], legacy=legacy)
    assert {k: v[:3] for k, v in _table(table).items()} == expected


BOOKINGS = ("booking_id bigint, advertiser_id bigint, channel string, sub_channel string, "
            "category string, start_date date, end_date date, insert_date date, net_cost decimal(18,2)")


def _bookings(spark, rows):
    return spark.createDataFrame(
        [(i, 1, "TV", "national", "brand", D(s) if s else None, D(e) if e else None, D(a),
          None if c is None else Decimal(c)) for i, (s, e, a, c) in enumerate(rows)], BOOKINGS)


@pytest.mark.parametrize("row, weekly, monthly", [
    (("2020-01-06", "2020-01-09", "2020-01-06", "400"), {202001: 200, 202002: 200}, {202001: 400}),
    (("2020-01-28", "2020-01-30", "2020-01-31", "90"), {202005: 90}, {202001: 30, 202002: 60}),
    (("2016-12-29", "2016-12-31", "2016-12-29", "300"), {201652: 100, 201653: 200}, {201612: 300}),
    (("2020-03-02", "2020-03-01", "2020-03-02", "50"), {}, {}),
    (("2020-03-05", "2020-03-01", "2020-03-05", "50"), {}, {}),
    ((None, "2020-03-01", "2020-03-05", "50"), {}, {}),
])
def test_campaign_periods(spark, row, weekly, monthly):
    b = _bookings(spark, [row])
    w = {r["year_week"]: round(r["weekly_investment"], 6) for r in period_spend(b, "block", by=GROUP).collect()}
    m = {r["year_month"]: round(r["monthly_investment"], 6) for r in period_spend(b, "month", by=GROUP).collect()}
    assert (w, m) == (weekly, monthly)


def test_bookings_entered_twice_count_twice(spark):
    row = ("2020-01-06", "2020-01-09", "2020-01-06", "400")
    b = _bookings(spark, [row, row])
    w = {r["year_week"]: r["weekly_investment"] for r in period_spend(b, "block", by=GROUP).collect()}
    assert w == {202001: 400, 202002: 400}


def test_flight_reasons(spark):
    b = _bookings(spark, [(None, "2020-03-01", "2020-03-01", "1"),
                          ("2020-03-05", "2020-03-01", "2020-03-05", "1"),
                          ("2020-03-02", "2020-03-01", "2020-03-02", "1"),
                          ("2020-03-01", "2020-03-03", "2020-03-01", None),
                          ("2020-03-01", "2020-03-03", "2020-03-01", "5")])
    got = {r["booking_id"]: (r["reason"], r["days"]) for r in flight_issues(b).collect()}
    assert got == {0: ("missing_dates", None), 1: ("end_before_start", -3),
                   2: ("empty_flight", 0), 3: ("missing_cost", 3)}


def test_flight_days_conserve_cost(spark):
    b = _bookings(spark, [("2020-01-01", "2020-03-31", "2020-01-03", "1000.01")])
    days = flight_days(b)
    assert days.count() == 91
    assert abs(days.agg(F.sum("daily_cost")).first()[0] - 1000.01) < 1e-6


def test_category_columns_on_spine(spark):
    long = spark.createDataFrame(
        [(1, 202001, "brand", 10.0), (1, 202001, "promo", 20.0), (1, 202002, "brand", 5.0)],
        "advertiser_id bigint, year_week int, category string, v double")
    wide = category_columns(long, ["advertiser_id", "year_week"], "category", "v", ["brand", "promo"])
    out = align(spine(long, [202001, 202002, 202003]), wide)
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, 202001, 10.0, 20.0), (1, 202002, 5.0, 0.0), (1, 202003, None, None)]
