"""Campaign booking jobs: flights spread over days, weeks and months.

Bookings carry a net cost for a flight.  The cost is spread evenly over the
flight days (``net_cost / n``), dated from the insert date, and totalled per
advertiser, period, channel, sub-channel and category.  Text is compared as
delivered, so ``local`` and ``local `` are different sub-channels.  Bookings
that cannot be spread are written to a report and left out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaspend.functions import BLOCK_WEEK_SPINE, decimal_sum
from mediaspend.operators.classify import classify, with_iso_week
from mediaspend.operators.flights import (
    flight_days,
    flight_issues,
    flight_length,
    invalid_bookings,
    is_invalid,
    is_spreadable,
    period_spend,
)
from mediaspend.operators.repeats import repeated_rows
from mediaspend.operators.reshape import align, category_columns, spine
from mediaspend.session import fresh_dir
from mediaspend.sources import tables
from mediaspend.sources.files import write_report

FLIGHT_COLUMNS = ("booking_id", "advertiser_id", "channel", "sub_channel", "category",
                  "start_date", "end_date", "insert_date", "net_cost")
GROUP = ("advertiser_id", "channel", "sub_channel", "category")
# Categories laid out as columns of the wide campaign and plan tables.
CATEGORIES = ("brand", "launch", "promo", "seasonal", "tactical", "sponsorship")


def _bookings(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return tables.bookings(spark, data_dir, *FLIGHT_COLUMNS, *extra)


def report_invalid(spark: SparkSession, bookings: DataFrame, report_dir: str | None,
                   name: str) -> str:
    """Write the bookings that cannot be spread, with their reason."""
    path = os.path.join(report_dir or fresh_dir(spark, name), "invalid_bookings")
    return write_report(invalid_bookings(bookings), path)


def campaign_daily_spend(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """One row per booking and flight day with the day's share of the net cost."""
    bookings = _bookings(spark, data_dir)
    report_invalid(spark, bookings, report_dir, "campaign-daily-spend")
    return flight_days(bookings).select(
        "booking_id", "advertiser_id", "day", F.col("day_index").cast("int"), "days",
        "daily_cost", "channel", "sub_channel", "category")


def campaign_weekly_spend(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Spend per advertiser, 7-day block week, channel, sub-channel and category."""
    bookings = _bookings(spark, data_dir)
    report_invalid(spark, bookings, report_dir, "campaign-weekly-spend")
    return period_spend(bookings, "block", by=GROUP)


def campaign_iso_weekly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per advertiser and ISO week, to sit beside delivery-based tables."""
    return period_spend(_bookings(spark, data_dir), "iso", by=GROUP)


def campaign_weekly_spend_start_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block-week spend with flight days counted from the start date."""
    return period_spend(_bookings(spark, data_dir), "block", anchor="start_date", by=GROUP)


def campaign_monthly_spend(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Spend per advertiser, calendar month, channel, sub-channel and category."""
    bookings = _bookings(spark, data_dir)
    report_invalid(spark, bookings, report_dir, "campaign-monthly-spend")
    return period_spend(bookings, "month", by=GROUP)


def flight_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings whose flight gives no days or no cost, with the first reason."""
    return flight_issues(_bookings(spark, data_dir))


def campaign_spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per advertiser: booked cost of spreadable flights against the spread total."""
    bookings = _bookings(spark, data_dir)
    n = flight_length()
    booked = bookings.groupBy("advertiser_id").agg(
        F.coalesce(F.sum(F.when(is_spreadable(), F.col("net_cost"))), F.lit(0)).cast("double").alias("booked"),
        F.count(F.when(is_invalid(), 1)).alias("invalid"),
        F.count(F.when(n == 0, 1)).alias("empty"))
    spread = (period_spend(bookings, "block", by=GROUP)
              .groupBy("advertiser_id").agg(F.sum("weekly_investment").alias("spread")))
    out = booked.join(spread, "advertiser_id", "left").na.fill(0.0, subset=["spread"])
    return out.select("advertiser_id", "booked", "spread",
                      (F.col("spread") - F.col("booked")).alias("gap"), "invalid", "empty")


def campaign_delivery_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked spend against delivered cost per advertiser, ISO week and booking channel.

    Only channels that some delivery media type is booked under take part.
    Both sides are totalled by week before they meet, so neither bookings nor
    delivery rows are joined to each other.
    """
    channels = tables.media_type_channels(spark, data_dir)
    booked = (period_spend(_bookings(spark, data_dir), "iso", by=("advertiser_id", "channel"))
              .join(channels.select("channel").distinct(), "channel", "left_semi")
              .select("advertiser_id", "year_week", "channel", F.col("weekly_investment").alias("booked")))
    delivery = tables.delivery(spark, data_dir, "advertiser_id", "report_date", "product", "cost")
    weekly = (with_iso_week(classify(delivery, tables.product_media(spark, data_dir)))
              .groupBy("advertiser_id", "year_week", "media_type").agg(decimal_sum("cost").alias("cost")))
    delivered = (weekly.join(channels, "media_type").groupBy("advertiser_id", "year_week", "channel")
                 .agg(F.sum("cost").cast("double").alias("delivered")))
    both = booked.join(delivered, ["advertiser_id", "year_week", "channel"], "full_outer")
    sides = (F.when(F.col("delivered").isNull(), "booked").when(F.col("booked").isNull(), "delivered")
             .otherwise("both"))
    return both.withColumn("sides", sides).na.fill(0.0, subset=["booked", "delivered"]).select(
        "advertiser_id", "year_week", "channel", "booked", "delivered", "sides")


def booking_reentries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of bookings equal in every column except the booking id."""
    bookings = tables.bookings(spark, data_dir)
    keys = [c for c in bookings.columns if c != "booking_id"]
    groups = repeated_rows(bookings, keys, F.min("booking_id").alias("first_booking_id"))
    return groups.select("first_booking_id", "advertiser_id", "copies", "net_cost",
                         ((F.col("copies") - 1) * F.col("net_cost")).cast("decimal(38,2)")
                         .alias("extra_cost"))


def late_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings recorded after their flight ended, per advertiser and flight year."""
    rows = tables.bookings(spark, data_dir, "advertiser_id", "end_date", "net_cost", "booked_at")
    delay = F.datediff(F.to_date("booked_at"), F.col("end_date"))
    late = rows.withColumn("delay", delay).where(F.col("delay") > 0)
    return (late.withColumn("flight_year", F.year("end_date").cast("int"))
                .groupBy("advertiser_id", "flight_year")
                .agg(F.count(F.lit(1)).alias("bookings"), decimal_sum("net_cost").alias("net_cost"),
                     F.max("delay").cast("int").alias("max_delay_days")))


def build_campaign_category_table(bookings: DataFrame, weeks=BLOCK_WEEK_SPINE) -> DataFrame:
    weekly = period_spend(bookings, "block", by=GROUP)
    wide = category_columns(weekly, ["advertiser_id", "year_week"], "category",
                            "weekly_investment", CATEGORIES)
    return align(spine(bookings, weeks), wide).select("advertiser_id", "year_week", *CATEGORIES)


def campaign_category_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block-week campaign spend, one column per category, on weeks of 2016-2021."""
    return build_campaign_category_table(_bookings(spark, data_dir))


__all__ = [
    "campaign_daily_spend", "campaign_weekly_spend", "campaign_iso_weekly_spend",
    "campaign_weekly_spend_start_anchored", "campaign_monthly_spend", "flight_validation",
    "campaign_spend_reconciliation", "booking_reentries", "late_bookings",
    "campaign_delivery_comparison", "campaign_category_table", "build_campaign_category_table", "CATEGORIES", "flight_days",
]
