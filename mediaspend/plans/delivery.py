"""Delivery jobs: classification, weekly and daily totals, and feed checks.

Every job reads the daily delivery export table and the product lookup
from ``data_dir`` and returns a DataFrame.  The lookup is cleaned first
(one media type per product); jobs named ``legacy`` reproduce the keying
and lookup join of legacy spreadsheets, to measure what those choices change.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaspend.functions import calendar_iso_week_key, decimal_sum, iso_week_key, iso_year, lenient_sum
from mediaspend.functions.periods import monday_index
from mediaspend.operators.allocate import allocate_by_weight, weekly_totals
from mediaspend.operators.repeats import repeats_by
from mediaspend.operators.classify import (
    classify,
    classify_legacy,
    clean_lookup,
    legacy_week,
    lookup_conflicts,
    media_type_conflicts,
    with_iso_week,
)
from mediaspend.session import fresh_dir
from mediaspend.sources import tables
from mediaspend.sources.files import write_report

DELIVERY_MEASURES = ("advertiser_id", "report_date", "product", "cost", "impressions")


# ----------------------------------------------------------- lookup jobs --

def product_media_lookup(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Clean lookup: one row per product with exactly one media type.

    Products whose rows carry different media types are left out and
    written to a ``media_type_conflicts`` report.
    """
    lookup = tables.product_media(spark, data_dir)
    path = os.path.join(report_dir or fresh_dir(spark, "product-media-lookup"), "media_type_conflicts")
    write_report(media_type_conflicts(lookup), path)
    return clean_lookup(lookup)


def product_media_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products listed more than once, with row and distinct media-type counts."""
    return lookup_conflicts(tables.product_media(spark, data_dir))


# ------------------------------------------------------- classification --

def classified_delivery(spark: SparkSession, data_dir: str, *extra: str,
                        keep_unclassified: bool = False) -> DataFrame:
    rows = tables.delivery(spark, data_dir, *DELIVERY_MEASURES, *extra)
    return with_iso_week(classify(rows, tables.product_media(spark, data_dir),
                                  keep_unclassified=keep_unclassified))


def classify_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery row with media type (NULL if unclassified) and ISO week."""
    return classified_delivery(spark, data_dir, keep_unclassified=True).select(
        "advertiser_id", "report_date", "product", "media_type", "year_week",
        "iso_year", "cost", "impressions")


def unclassified_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery products without a unique media type, with what they carry."""
    rows = tables.delivery(spark, data_dir, *DELIVERY_MEASURES)
    unknown = rows.join(clean_lookup(tables.product_media(spark, data_dir)), "product", "left_anti")
    return (unknown.groupBy("advertiser_id", "product")
            .agg(F.count(F.lit(1)).alias("rows"),
                 decimal_sum("cost").alias("cost"),
                 lenient_sum("impressions", "bigint").alias("impressions"),
                 F.min("report_date").alias("first_date"),
                 F.max("report_date").alias("last_date")))


# --------------------------------------------------------------- totals --

def weekly_delivery_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Σcost, Σimpressions and rows per advertiser, media type and ISO week."""
    rows = classified_delivery(spark, data_dir)
    return weekly_totals(rows, ["advertiser_id", "media_type", "year_week", "iso_year"]).select(
        "advertiser_id", "media_type", "year_week", "iso_year", "cost", "impressions", "rows")


def weekly_delivery_totals_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly totals with the calendar-year week key and the raw lookup join."""
    rows = tables.delivery(spark, data_dir, *DELIVERY_MEASURES)
    joined = legacy_week(classify_legacy(rows, tables.product_media(spark, data_dir)))
    return (weekly_totals(joined, ["advertiser_id", "media_type", "year_week", "iso_year"],
                          with_rows=False)
            .select("advertiser_id", "media_type", "year_week",
                    F.col("iso_year").alias("year"), "cost", "impressions"))


def delivery_daily_media_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Σcost, Σimpressions and Σclicks per advertiser, day and media type."""
    rows = classify(tables.delivery(spark, data_dir, *DELIVERY_MEASURES, "clicks"),
                    tables.product_media(spark, data_dir))
    return weekly_totals(rows, ["advertiser_id", "report_date", "media_type"],
                         with_clicks=True, with_rows=False)


def yearly_media_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost, impressions, clicks and CPM per advertiser, ISO year and media type."""
    rows = classify(tables.delivery(spark, data_dir, *DELIVERY_MEASURES, "clicks"),
                    tables.product_media(spark, data_dir))
    rows = rows.withColumn("iso_year", iso_year("report_date").cast("int"))
    totals = weekly_totals(rows, ["advertiser_id", "iso_year", "media_type"],
                           with_clicks=True, with_rows=False)
    return totals.select(
        "advertiser_id", "iso_year", "media_type",
        F.col("cost").cast("double").alias("cost"), "impressions", "clicks",
        (F.try_divide(F.col("cost").cast("double"), F.col("impressions").cast("double"))
         * 1000).alias("cpm"))


def cpm_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why cost per thousand impressions changed from one ISO year to the next.

    The price effect is what dearer or cheaper products explain at an
    unchanged mix, the mix effect what the shift between products explains at
    unchanged prices; together they are the whole change.  A product bought in
    one of the years only has that year's price in both.

    Every product's year counts once as the current and once as the preceding
    one, so the years meet in a grouping instead of a self-join.
    """
    rows = classify(tables.delivery(spark, data_dir, *DELIVERY_MEASURES), tables.product_media(spark, data_dir))
    rows = rows.where("cost IS NOT NULL AND impressions > 0")
    yearly = rows.groupBy("advertiser_id", "media_type", "product", iso_year("report_date").cast("int").alias("year")).agg(
        F.sum("cost").cast("double").alias("cost"), F.sum("impressions").cast("double").alias("shown"))
    roles = yearly.withColumn("before", F.explode(F.array(F.lit(0), F.lit(1))))
    now, before = F.col("before") == 0, F.col("before") == 1
    by = ["advertiser_id", "media_type", (F.col("year") + F.col("before")).alias("iso_year")]
    products = roles.groupBy(*by, "product").agg(*[
        F.sum(F.when(role, F.col(column))).alias(f"{column}_{name}")
        for role, name in ((now, "now"), (before, "before")) for column in ("cost", "shown")])

    price, old_price = F.col("cost_now") / F.col("shown_now"), F.col("cost_before") / F.col("shown_before")
    products = products.withColumns({"price": F.coalesce(price, old_price), "old_price": F.coalesce(old_price, price)})
    dearer, level = F.col("price") - F.col("old_price"), F.col("price") + F.col("old_price")
    totals = products.groupBy("advertiser_id", "media_type", "iso_year").agg(
        *[F.sum(c).alias(c) for c in ("cost_now", "shown_now", "cost_before", "shown_before")],
        *[F.coalesce(F.sum(F.col(f"shown_{year}") * value), F.lit(0.0)).alias(f"{name}_{year}")
          for year in ("now", "before") for name, value in (("dearer", dearer), ("level", level))])
    share_now, share_before = 500 / F.col("shown_now"), 500 / F.col("shown_before")
    return totals.where("shown_now IS NOT NULL AND shown_before IS NOT NULL").select(
        "advertiser_id", "media_type", "iso_year",
        (F.col("cost_now") / F.col("shown_now") * 1000).alias("cpm"),
        (F.col("cost_before") / F.col("shown_before") * 1000).alias("previous_cpm"),
        (F.col("dearer_now") * share_now + F.col("dearer_before") * share_before).alias("price_effect"),
        (F.col("level_now") * share_now - F.col("level_before") * share_before).alias("mix_effect"))


def delivery_week_key_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified cost whose calendar-year week key differs from its ISO key."""
    rows = classify(tables.delivery(spark, data_dir, *DELIVERY_MEASURES),
                    tables.product_media(spark, data_dir))
    shifted = (rows.withColumn("iso_key", iso_week_key("report_date"))
                   .withColumn("compat_key", calendar_iso_week_key("report_date"))
                   .where(F.col("iso_key") != F.col("compat_key")))
    return (shifted.groupBy("advertiser_id", "report_date", "iso_key", "compat_key")
            .agg(F.count(F.lit(1)).alias("rows"), decimal_sum("cost").alias("cost")))


def media_type_weekly_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly spend of every media type redistributed by impressions per ISO year."""
    weekly = weekly_totals(classified_delivery(spark, data_dir),
                           ["advertiser_id", "media_type", "year_week", "iso_year"], with_rows=False)
    alloc = allocate_by_weight(weekly, "cost", "impressions",
                               ["advertiser_id", "media_type", "iso_year"])
    return alloc.select("advertiser_id", "media_type", "year_week",
                        F.col("cost").cast("double").alias("original"),
                        "impressions", "distributed")


def _year_end(d) -> Column:
    """The last day, a Sunday, of the date's ISO year: the day before the Monday of the next year's week 1."""
    fourth = F.make_date(iso_year(d) + 1, F.lit(1), F.lit(4))
    return F.date_sub(fourth, monday_index(fourth) + 1)


def published_spend_restatement(spark: SparkSession, data_dir: str, closing_days: int = 7) -> DataFrame:
    """Weekly distributed spend as published when a year closed, and as it is now.

    A year closes ``closing_days`` after its last day; rows loaded later are
    late, and because spend is redistributed over the whole year, they move
    every week of it.  Both states are totalled in one pass over the delivery
    rows, late rows counting only in the current one.
    """
    rows = classified_delivery(spark, data_dir, "loaded_at")
    late = F.to_date("loaded_at") > F.date_add(_year_end("report_date"), closing_days)
    rows = rows.withColumn("late", F.coalesce(late, F.lit(False)))
    in_time, is_late = ~F.col("late"), F.col("late")
    weekly = rows.groupBy("advertiser_id", "media_type", "year_week", "iso_year").agg(
        decimal_sum("cost").alias("cost"), lenient_sum("impressions", "bigint").alias("impressions"),
        decimal_sum(F.when(in_time, F.col("cost"))).alias("published_cost"),
        lenient_sum(F.when(in_time, F.col("impressions")), "bigint").alias("published_impressions"),
        F.count(F.when(in_time, 1)).alias("published_rows"),
        F.count(F.when(is_late, 1)).alias("late_rows"),
        decimal_sum(F.when(is_late, F.col("cost"))).alias("late_cost"))
    year = ["advertiser_id", "media_type", "iso_year"]
    current = allocate_by_weight(weekly, "cost", "impressions", year, out="current")
    both = allocate_by_weight(current, "published_cost", "published_impressions", year, out="in_time")
    return both.select(
        "advertiser_id", "media_type", "year_week",
        F.when(F.col("published_rows") > 0, F.col("in_time")).otherwise(F.lit(0.0)).alias("published"),
        "current", "late_rows", "late_cost")


# ----------------------------------------------------------- feed checks --

def late_arrival_report(spark: SparkSession, data_dir: str, max_lag_days: int = 7) -> DataFrame:
    """Rows loaded more than ``max_lag_days`` after their report date, per ISO year."""
    rows = tables.delivery(spark, data_dir, "advertiser_id", "report_date", "cost", "loaded_at")
    lag = F.datediff(F.to_date("loaded_at"), F.col("report_date"))
    late = rows.withColumn("lag", lag).where(F.col("lag") > max_lag_days)
    return (late.withColumn("iso_year", iso_year("report_date").cast("int"))
                .groupBy("advertiser_id", "iso_year")
                .agg(F.count(F.lit(1)).alias("rows"), decimal_sum("cost").alias("cost"),
                     F.max("lag").cast("int").alias("max_lag_days")))


def delivery_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows per advertiser and export file, with the cost they add."""
    return repeats_by(tables.delivery(spark, data_dir), ["advertiser_id", "export_file"],
                      "cost", "extra_cost")


def export_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: rows, advertisers, date and load ranges, cost, NULL costs.

    Totals are first taken per (file, advertiser) and then per file, so the
    distinct advertiser count needs no extra pass over the rows.
    """
    rows = tables.delivery(spark, data_dir, "export_file", "advertiser_id", "report_date",
                           "loaded_at", "cost")
    per_advertiser = rows.groupBy("export_file", "advertiser_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("report_date").alias("first_date"), F.max("report_date").alias("last_date"),
        F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"),
        F.sum("cost").alias("cost"),
        F.count(F.when(F.col("cost").isNull(), 1)).alias("null_cost_rows"))
    return (per_advertiser.groupBy("export_file")
            .agg(F.sum("rows").alias("rows"),
                 F.count("advertiser_id").alias("advertisers"),
                 F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
                 F.min("first_loaded").alias("first_loaded"), F.max("last_loaded").alias("last_loaded"),
                 decimal_sum("cost").alias("cost"),
                 F.sum("null_cost_rows").alias("null_cost_rows")))


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days and products delivered by two or more feeds (name before the first '_').

    Rows are totalled per feed first, then per (advertiser, day, product);
    the number of feed rows is the distinct feed count.
    """
    rows = tables.delivery(spark, data_dir, "advertiser_id", "report_date", "product",
                           "export_file", "cost")
    feed = F.substring_index(F.col("export_file"), "_", 1)
    keys = ["advertiser_id", "report_date", "product"]
    per_feed = (rows.withColumn("feed", feed).groupBy(*keys, "feed")
                .agg(F.count(F.lit(1)).alias("rows"), F.sum("cost").alias("cost")))
    return (per_feed.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("feeds"), F.sum("rows").alias("rows"),
                 decimal_sum("cost").alias("cost"))
            .where(F.col("feeds") > 1))
