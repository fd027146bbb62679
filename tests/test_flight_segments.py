"""Period totals from flight segments against summing every flight day.

The bookings are made up for the test: short, empty, reversed and
multi-year flights, leap days, bookings without cost or dates, and anchors
before and after the flight start.
"""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from mediaspend.operators.flights import PERIOD_KEYS, flight_days, flight_segments, period_spend

SCHEMA = ("booking_id bigint, advertiser_id bigint, channel string, sub_channel string, "
          "category string, start_date date, end_date date, insert_date date, net_cost decimal(18,2)")
GROUP = ("advertiser_id", "channel", "sub_channel", "category")


def _bookings(spark):
    rng = random.Random(11)
    rows = []
    for i in range(1500):
        start = dt.date(2015, 6, 1) + dt.timedelta(days=rng.randint(0, 2400))
        length = rng.choice([-5, -1, 0, 1, 2, 6, 7, 8, 13, 31, 59, 366, 367, 800])
        anchor = start + dt.timedelta(days=rng.randint(-40, 40))
        cost = None if i % 53 == 0 else rng.randint(1, 10_000_000) / 100
        rows.append((i, i % 4, rng.choice(["TV", "Radio"]), rng.choice(["local", "local "]),
                     rng.choice(["brand", "promo"]), start, start + dt.timedelta(days=length),
                     anchor, cost))
    rows += [(9001, 1, "TV", "local", "brand", None, dt.date(2020, 1, 1), dt.date(2020, 1, 1), 10.0),
             (9002, 1, "TV", "local", "brand", dt.date(2019, 12, 30), dt.date(2020, 1, 2),
              dt.date(2019, 12, 30), 4.0),
             (9003, 2, "TV", "local", "brand", dt.date(2016, 2, 28), dt.date(2016, 3, 1),
              dt.date(2016, 12, 30), 3.0)]
    from decimal import Decimal
    return spark.createDataFrame(
        [r[:-1] + (None if r[-1] is None else Decimal(str(r[-1])),) for r in rows], SCHEMA)


@pytest.mark.parametrize("period", sorted(PERIOD_KEYS))
@pytest.mark.parametrize("anchor", ["insert_date", "start_date"])
def test_segments_equal_day_by_day_totals(spark, period, anchor):
    bookings = _bookings(spark)
    key, fn = PERIOD_KEYS[period]
    days = (flight_days(bookings, anchor=anchor, carry=GROUP).withColumn(key, fn("day"))
            .groupBy(*GROUP, key).agg(F.coalesce(F.sum("daily_cost"), F.lit(0.0)).alias("v")))
    expected = {tuple(r[:-1]): r[-1] for r in days.collect()}
    got = {}
    for r in period_spend(bookings, period, anchor=anchor, by=GROUP).collect():
        got[(r["advertiser_id"], r["channel"], r["sub_channel"], r["category"], r[key])] = r[-1]
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-6), k


def test_segments_cover_each_flight_once(spark):
    bookings = _bookings(spark)
    for period in PERIOD_KEYS:
        seg = flight_segments(bookings, period)
        per_booking = seg.groupBy("booking_id").agg(F.sum("segment_days").alias("d"),
                                                    F.min("segment_days").alias("shortest"))
        flights = bookings.select("booking_id", (F.datediff("end_date", "start_date") + 1).alias("n"))
        rows = per_booking.join(flights, "booking_id").collect()
        assert rows and all(r["d"] == r["n"] and r["shortest"] >= 1 for r in rows)
        key, fn = PERIOD_KEYS[period]
        days = flight_days(bookings).withColumn(key, fn("day")).select("booking_id", key).distinct()
        assert seg.withColumn(key, fn("segment_start")).count() == days.count()
