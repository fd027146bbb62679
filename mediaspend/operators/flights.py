"""Campaign flights: validation and proration over flight days.

A booking's flight has ``n = end_date - start_date + 1`` days.  Its cost is
spread evenly, ``net_cost / n`` per day, and the days are dated from an
anchor (the insert date by default, as booking sheets count them) plus
0 … n-1.  A flight of zero days gives no rows; a negative length or a
missing date makes the booking invalid, and it is reported, not spread.

Per-day rows (``flight_days``) are generated with ``explode(sequence(0, n - 1))``
inside the scan's stage.  Period totals do not need them: a flight is cut
into segments at the period starts it crosses (Mondays for ISO weeks, the
1st for months, 1 January + 7k for block weeks), and each segment adds
``days × net_cost / n`` to its period.  That is one row per booking and
period instead of one per day, computed with date arithmetic on exploded
period indices in the scan's stage; only partial period sums cross the
network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaspend.functions import block_week_key, iso_week_key, lenient_sum, month_key

FLIGHT_REASONS = ("missing_dates", "end_before_start", "empty_flight", "missing_cost")


def flight_length(start: str = "start_date", end: str = "end_date") -> Column:
    return (F.datediff(F.col(end), F.col(start)) + 1).cast("int")


def is_spreadable(start: str = "start_date", end: str = "end_date") -> Column:
    """Dates present and at least one day."""
    return F.coalesce(flight_length(start, end) > 0, F.lit(False))


def is_invalid(start: str = "start_date", end: str = "end_date") -> Column:
    """A missing date or a flight that ends before the day before it starts."""
    return F.coalesce(flight_length(start, end) < 0, F.lit(True))


def flight_issues(bookings: DataFrame) -> DataFrame:
    """Bookings that give no days or no cost, with the first reason that applies."""
    n = flight_length()
    reason = (F.when(F.col("start_date").isNull() | F.col("end_date").isNull(), "missing_dates")
              .when(n < 0, "end_before_start")
              .when(n == 0, "empty_flight")
              .when(F.col("net_cost").isNull(), "missing_cost"))
    return (bookings.select("booking_id", "advertiser_id", reason.alias("reason"), n.alias("days"))
                    .where(F.col("reason").isNotNull()))


def invalid_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings that cannot be spread (missing dates or negative length)."""
    return (flight_issues(bookings)
            .where(F.col("reason").isin("missing_dates", "end_before_start")))


def flight_days(bookings: DataFrame, anchor: str = "insert_date",
                carry: Sequence[str] = ("booking_id", "advertiser_id", "channel",
                                        "sub_channel", "category")) -> DataFrame:
    """One row per booking and flight day with ``day``, ``day_index``, ``days``, ``daily_cost``."""
    n = flight_length()
    spread = bookings.where(is_spreadable()).withColumn("days", n)
    return (spread.select(*carry, "days", anchor, "net_cost",
                          F.explode(F.sequence(F.lit(0), F.col("days") - 1)).alias("day_index"))
                  .withColumn("day", F.date_add(F.col(anchor), F.col("day_index")))
                  .withColumn("daily_cost", F.col("net_cost").cast("double") / F.col("days"))
                  .select(*carry, "day", "day_index", "days", "daily_cost"))


def _monday(d: Column) -> Column:
    """The Monday on or before ``d``."""
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def _clip(first: Column, last: Column, period_start: Column, period_end: Column) -> Column:
    """(start, days) of the flight days ``first``..``last`` inside one period."""
    start = F.greatest(first, period_start)
    return F.struct(start.alias("start"),
                    (F.datediff(F.least(last, period_end), start) + 1).alias("days"))


def _segments(df: DataFrame, period: str) -> DataFrame:
    """Explode ``_first``..``_last`` into one ``segment`` per period it touches.

    Periods are enumerated by index (k-th week from the first Monday, k-th
    month from the first month, block k of each year), so the segments are
    plain date arithmetic on the generated indices.
    """
    first, last, k = F.col("_first"), F.col("_last"), F.col("_k")
    if period == "iso":
        monday = _monday(first)
        weeks = F.floor(F.datediff(last, monday) / 7).cast("int")
        indexed = df.withColumn("_k", F.explode(F.sequence(F.lit(0), weeks)))
        week_start = F.date_add(monday, k * 7)
        return indexed.withColumn("segment", _clip(first, last, week_start, F.date_add(week_start, 6)))
    if period == "month":
        months = (F.year(last) * 12 + F.month(last)) - (F.year(first) * 12 + F.month(first))
        indexed = df.withColumn("_k", F.explode(F.sequence(F.lit(0), months)))
        month_start = F.add_months(F.trunc(first, "month"), k)
        return indexed.withColumn("segment", _clip(first, last, month_start, F.last_day(month_start)))
    if period == "block":
        y = F.col("_year")
        jan1 = F.make_date(y, F.lit(1), F.lit(1))
        years = df.withColumn("_year", F.explode(F.sequence(F.year(first), F.year(last))))
        lo = F.greatest(first, jan1)
        hi = F.least(last, F.make_date(y, F.lit(12), F.lit(31)))
        block = lambda d: F.floor((F.dayofyear(d) - 1) / 7).cast("int")
        indexed = years.withColumn("_k", F.explode(F.sequence(block(lo), block(hi))))
        block_start = F.date_add(jan1, k * 7)
        return indexed.withColumn("segment", _clip(lo, hi, block_start, F.date_add(block_start, 6)))
    raise ValueError(f"unknown period {period!r}")


def flight_segments(bookings: DataFrame, period: str, anchor: str = "insert_date",
                    carry: Sequence[str] = ("booking_id", "advertiser_id")) -> DataFrame:
    """One row per booking and period its flight days touch.

    Columns: ``carry``, ``segment_start`` (first flight day in the period),
    ``segment_days`` and ``segment_cost`` = segment_days × net_cost / n.  A
    segment never crosses a period start, so ``segment_start`` keys it.  The
    anchor date must be present (bookings always carry an insert date, and
    a spreadable flight has a start date).
    """
    n = flight_length()
    spread = bookings.where(is_spreadable()).select(
        *carry, n.alias("days"), "net_cost", F.col(anchor).alias("_first"),
        F.date_add(F.col(anchor), n - 1).alias("_last"))
    return (_segments(spread, period)
            .select(*carry, F.col("segment.start").alias("segment_start"),
                    F.col("segment.days").alias("segment_days"),
                    (F.col("net_cost").cast("double") / F.col("days")
                     * F.col("segment.days")).alias("segment_cost")))


PERIOD_KEYS = {
    "block": ("year_week", block_week_key),
    "iso": ("year_week", iso_week_key),
    "month": ("year_month", month_key),
}


def period_spend(bookings: DataFrame, period: str = "block", anchor: str = "insert_date",
                 by: Sequence[str] = ("advertiser_id", "channel", "sub_channel", "category"),
                 out: str | None = None) -> DataFrame:
    """Σ daily cost per period key and ``by``; lenient, so NULL costs give 0."""
    key, fn = PERIOD_KEYS[period]
    out = out or ("monthly_investment" if period == "month" else "weekly_investment")
    segments = flight_segments(bookings, period, anchor=anchor, carry=tuple(by))
    return (segments.withColumn(key, fn("segment_start"))
                    .groupBy(by[0], key, *by[1:])
                    .agg(lenient_sum("segment_cost", "double").alias(out)))
