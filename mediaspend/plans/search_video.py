"""Weekly Search, video and Display spend for the model table.

Delivery rows are classified, keyed by ISO week and totalled once per
(advertiser, media type, week); every series below starts from that one
aggregate.  Each year's spend is redistributed over its weeks by
impressions, and Search spend is also neutralised against the
search-interest index: divided by the week's index, then rescaled so the
year keeps its total.  A Search week without a usable index voids its
year's trend-neutral spend, which :func:`trend_gaps` lists.

Yearly totals include weeks outside the spine; the spine only selects the
output rows.  ``legacy`` variants use the legacy spreadsheets' calendar-year
week key, raw lookup join, trend keying with hand patches and 202-key spine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mediaspend.functions import (
    LEGACY_MODEL_SPINE,
    MODEL_SPINE,
    decimal_sum,
    iso_week_key,
    legacy_trend_week_key,
    point_decimal,
    strict_sum,
    strip_space,
)
from mediaspend.operators.allocate import (
    allocate_by_weight,
    neutralize,
    trend_interest,
    weekly_index,
    weekly_totals,
)
from mediaspend.operators.classify import (
    DISPLAY,
    SEARCH,
    VIDEO,
    classify,
    classify_legacy,
    legacy_week,
    media_type_conflicts,
    with_iso_week,
)
from mediaspend.operators.reshape import align, spine
from mediaspend.plans.delivery import DELIVERY_MEASURES
from mediaspend.session import fresh_dir
from mediaspend.sources import tables
from mediaspend.sources.files import read_csv, write_csv, write_report

WEEK_KEYS = ["advertiser_id", "media_type", "year_week", "iso_year"]
TABLE_COLUMNS = ["advertiser_id", "year_week", "search_original", "search_distributed",
                 "search_trend_neutral", "video_original", "video_distributed"]


# ------------------------------------------------------------ building --

def media_week_totals(delivery: DataFrame, product_media: DataFrame, media: tuple[str, ...],
                      legacy: bool = False) -> DataFrame:
    """Weekly Σcost and Σimpressions per advertiser and medium, for the given media."""
    if legacy:
        rows = legacy_week(classify_legacy(delivery, product_media))
    else:
        rows = with_iso_week(classify(delivery, product_media))
    rows = rows.where(F.col("media_type").isin(*media))
    return weekly_totals(rows, WEEK_KEYS, with_rows=False)


def allocated(weekly: DataFrame) -> DataFrame:
    """Weekly totals with the year's spend redistributed by impressions."""
    return allocate_by_weight(weekly, "cost", "impressions", ["advertiser_id", "media_type", "iso_year"])


def media_weekly(delivery: DataFrame, product_media: DataFrame, media: tuple[str, ...],
                 legacy: bool = False) -> DataFrame:
    """Weekly Σcost and Σimpressions of the given media, allocated per year."""
    return allocated(media_week_totals(delivery, product_media, media, legacy))


def trend_weekly(trend: DataFrame, legacy: bool = False) -> DataFrame:
    rows = trend_interest(trend)
    if legacy:
        rows = rows.withColumn("year_week", legacy_trend_week_key("week_start"))
    return weekly_index(rows)


def search_weekly(allocated: DataFrame, index: DataFrame) -> DataFrame:
    """Search weeks joined to their index and neutralised per advertiser and year."""
    search = allocated.where(F.col("media_type") == SEARCH)
    return neutralized(search, index)


def neutralized(allocated: DataFrame, index: DataFrame) -> DataFrame:
    """Weekly media rows joined to the interest index and neutralised per medium and year.

    The window shares the (advertiser, media type, year) partitioning of the
    allocation, so no further shuffle is needed; only Search rows use it.
    """
    joined = allocated.join(index.select("advertiser_id", "year_week", "trend_index"),
                            ["advertiser_id", "year_week"], "left")
    return neutralize(joined, "distributed", "trend_index", "yearly_value",
                      ["advertiser_id", "media_type", "iso_year"])


def _of(medium: str, column: str):
    """The value of ``column`` in the week's row of ``medium`` (NULL if it has none)."""
    return F.max(F.when(F.col("media_type") == medium, F.col(column)))


def build_search_spend(delivery: DataFrame, product_media: DataFrame, trend: DataFrame) -> DataFrame:
    allocated = media_weekly(delivery, product_media, (SEARCH,))
    out = search_weekly(allocated, trend_weekly(trend))
    return out.select("advertiser_id", "year_week", F.col("cost").cast("double").alias("original"),
                      "impressions", "distributed", "trend_index", "trend_neutral")


def build_medium_spend(delivery: DataFrame, product_media: DataFrame, medium: str) -> DataFrame:
    out = media_weekly(delivery, product_media, (medium,))
    return out.select("advertiser_id", "year_week", F.col("cost").cast("double").alias("original"),
                      "impressions", "distributed")


def build_search_video_table(delivery: DataFrame, product_media: DataFrame, trend: DataFrame,
                             weeks=MODEL_SPINE, legacy: bool = False,
                             grid: DataFrame | None = None) -> DataFrame:
    """Search and video series on the spine of every delivering advertiser, zero-filled.

    Both media come from one weekly aggregate of the delivery scan; each
    week's Search and video values are then picked out with conditional
    aggregates, so the delivery table is read once for all series.
    ``grid`` replaces the spine with given (advertiser_id, year_week) rows.
    """
    weekly = media_week_totals(delivery, product_media, (SEARCH, VIDEO), legacy=legacy)
    grid = spine(delivery, weeks) if grid is None else grid
    return table_from_weekly(weekly, trend_weekly(trend, legacy=legacy), grid)


def table_from_weekly(weekly: DataFrame, index: DataFrame, grid: DataFrame) -> DataFrame:
    """The Search and video table from weekly totals and the weekly interest index."""
    return table_from_spend(neutralized(allocated(weekly), index), grid)


def table_from_spend(neutral: DataFrame, grid: DataFrame) -> DataFrame:
    """Weekly Search and video spend side by side on the grid's rows, zero-filled."""
    series = neutral.groupBy("advertiser_id", "year_week").agg(
        _of(SEARCH, "cost").cast("double").alias("search_original"),
        _of(SEARCH, "distributed").alias("search_distributed"),
        _of(SEARCH, "trend_neutral").alias("search_trend_neutral"),
        _of(VIDEO, "cost").cast("double").alias("video_original"),
        _of(VIDEO, "distributed").alias("video_distributed"))
    table = align(grid, series)
    return table.na.fill(0.0, subset=TABLE_COLUMNS[2:]).select(*TABLE_COLUMNS)


# ---------------------------------------------------------------- jobs --

def _inputs(spark: SparkSession, data_dir: str):
    return (tables.delivery(spark, data_dir, *DELIVERY_MEASURES),
            tables.product_media(spark, data_dir),
            tables.search_trend(spark, data_dir, "advertiser_id", "week_start", "interest"))


def search_spend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly Search spend: original, distributed by impressions, trend-neutral."""
    return build_search_spend(*_inputs(spark, data_dir))


def video_spend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly WebTV spend, original and redistributed by impressions per ISO year."""
    delivery, lookup, _ = _inputs(spark, data_dir)
    return build_medium_spend(delivery, lookup, VIDEO)


def video_spend_weekly_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original minus distributed video spend per advertiser and week."""
    video = video_spend_weekly(spark, data_dir)
    return video.select("advertiser_id", "year_week", "original", "distributed",
                        (F.col("original") - F.col("distributed")).alias("difference"))


def display_spend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display spend on the spine, original and distributed, zero-filled."""
    delivery, lookup, _ = _inputs(spark, data_dir)
    display = build_medium_spend(delivery, lookup, DISPLAY).select(
        "advertiser_id", "year_week", F.col("original").alias("display_original"),
        F.col("distributed").alias("display_distributed"))
    out = align(spine(delivery, MODEL_SPINE), display)
    return out.na.fill(0.0, subset=["display_original", "display_distributed"])


TABLE_SCHEMA = ("advertiser_id bigint, year_week int, search_original double, "
                "search_distributed double, search_trend_neutral double, "
                "video_original double, video_distributed double")


def write_search_video_table(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the table as headed CSV parts and the lookup's media-type conflicts beside it."""
    delivery, lookup, trend = _inputs(spark, data_dir)
    write_report(media_type_conflicts(lookup), os.path.join(out_dir, "lookup_conflicts"))
    table = build_search_video_table(delivery, lookup, trend)
    return write_csv(table, os.path.join(out_dir, "search_video_table.csv"),
                     order_by=["advertiser_id", "year_week"])


def search_video_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The weekly Search and video model table on the 2018-W01…2021-W43 spine.

    The table is written as headed CSV per run (part files in row order,
    replacing an earlier run) with a report of lookup products that carry two media types, and
    the rows are returned as written.
    """
    out_dir = out_dir or fresh_dir(spark, "search-video-table")
    return read_csv(spark, write_search_video_table(spark, data_dir, out_dir), TABLE_SCHEMA)


def search_video_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the table as headed CSV, no row numbers, and read it back typed."""
    out_dir = out_dir or fresh_dir(spark, "search-video-csv")
    return read_csv(spark, write_search_video_table(spark, data_dir, out_dir), TABLE_SCHEMA)


def search_video_table_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table as legacy spreadsheets key, join and lay it out, for parity checks."""
    return build_search_video_table(*_inputs(spark, data_dir), weeks=LEGACY_MODEL_SPINE, legacy=True)


def search_video_table_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly Search and video table against its legacy variant, measure by measure.

    One row per advertiser, week and measure present in either table: the
    value of the ISO-keyed table, the value the legacy keying gives
    (calendar-year week key, every lookup row joined, patched trend key,
    202-key spine) and the difference.  A week on one spine only has NULL
    on the other side.  Both tables are one row per advertiser and spine
    week, so the join sees at most one row per key from each side.
    """
    delivery, lookup, trend = _inputs(spark, data_dir)
    current = build_search_video_table(delivery, lookup, trend)
    legacy = build_search_video_table(delivery, lookup, trend, weeks=LEGACY_MODEL_SPINE, legacy=True)
    keys = ["advertiser_id", "year_week"]

    def long(df: DataFrame, name: str) -> DataFrame:
        return df.unpivot(keys, TABLE_COLUMNS[2:], "measure", name)

    joined = long(current, "value").join(long(legacy, "compat_value"), [*keys, "measure"], "full_outer")
    return joined.select(*keys, "measure", "value", "compat_value",
                         (F.col("compat_value") - F.col("value")).alias("difference"))


def search_spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per advertiser and ISO year: does redistribution keep the Search cost?"""
    weekly = search_spend_weekly(spark, data_dir).withColumn(
        "iso_year", (F.col("year_week") / 100).cast("int"))
    yearly = weekly.groupBy("advertiser_id", "iso_year").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.sum("original").alias("original"),
        strict_sum("distributed").alias("distributed"),
        strict_sum("trend_neutral").alias("trend_neutral"))
    return yearly.select(
        "advertiser_id", "iso_year", "weeks", "original", "distributed", "trend_neutral",
        (F.col("distributed") - F.col("original")).alias("distributed_gap"),
        (F.col("trend_neutral") - F.col("original")).alias("trend_gap"))


def trend_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search weeks with no interest row, or an index summing to 0."""
    delivery, lookup, trend = _inputs(spark, data_dir)
    rows = with_iso_week(classify(delivery, lookup)).where(F.col("media_type") == SEARCH)
    weekly = rows.groupBy("advertiser_id", "year_week", "iso_year").agg(
        decimal_sum("cost").cast("double").alias("search_cost"))
    joined = weekly.join(trend_weekly(trend).select("advertiser_id", "year_week", "trend_index"),
                         ["advertiser_id", "year_week"], "left")
    reason = (F.when(F.col("trend_index").isNull(), "missing")
              .when(F.col("trend_index") == 0, "zero"))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
                  .select("advertiser_id", "year_week", "iso_year", "reason", "search_cost"))


def spine_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per advertiser: spine weeks with Search, video and index rows; off-spine weeks."""
    delivery, lookup, trend = _inputs(spark, data_dir)
    spine_keys = F.array(*[F.lit(k) for k in MODEL_SPINE])
    on_spine = F.array_contains(spine_keys, F.col("year_week"))
    classified = with_iso_week(classify(delivery, lookup))
    weeks = (classified.groupBy("advertiser_id", "year_week")
             .agg(F.max((F.col("media_type") == SEARCH).cast("int")).alias("s"),
                  F.max((F.col("media_type") == VIDEO).cast("int")).alias("v")))
    delivery_counts = weeks.groupBy("advertiser_id").agg(
        F.count(F.when(on_spine & (F.col("s") == 1), 1)).alias("search_weeks"),
        F.count(F.when(on_spine & (F.col("v") == 1), 1)).alias("video_weeks"),
        F.count(F.when(~on_spine, 1)).alias("off_spine_weeks"))
    trend_counts = (trend_weekly(trend).where(on_spine)
                    .groupBy("advertiser_id").agg(F.count(F.lit(1)).alias("trend_weeks")))
    advertisers = delivery.select("advertiser_id").distinct()
    out = advertisers.join(delivery_counts, "advertiser_id", "left").join(
        trend_counts, "advertiser_id", "left")
    cols = ["search_weeks", "video_weeks", "trend_weeks", "off_spine_weeks"]
    return out.na.fill(0, subset=cols).select("advertiser_id", *cols)


def trend_neutral_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend-neutral Search spend with the interest index keyed two ways.

    Each Search week (ISO key, impression-distributed per ISO year) is
    neutralised once against the index of the following ISO week and once
    against the index keyed as legacy spreadsheets key it (calendar year,
    ISO week + 1, hand patches).  The two results side by side size what
    the legacy keying does to the model input; a year voided by a missing
    index under one keying is NULL in that column only.

    The interest rows are read once: each row carries both keys, and one
    aggregation per (advertiser, week) gives both indexes, NULL where no
    row maps to the week under that keying.
    """
    delivery, lookup, trend = _inputs(spark, data_dir)
    rows = (trend_interest(trend)
            .withColumn("legacy_week", legacy_trend_week_key("week_start"))
            .select("advertiser_id", "interest_value",
                    F.explode(F.array(
                        F.struct(F.lit("iso").alias("keying"), F.col("year_week").alias("week")),
                        F.struct(F.lit("legacy").alias("keying"), F.col("legacy_week").alias("week"))))
                    .alias("k"))
            .select("advertiser_id", "interest_value", "k.keying", F.col("k.week").alias("year_week")))

    def index_of(keying: str):
        mine = F.col("keying") == keying
        return F.when(F.count(F.when(mine, 1)) > 0,
                      F.coalesce(F.sum(F.when(mine, F.col("interest_value"))), F.lit(0.0)))

    index = rows.groupBy("advertiser_id", "year_week").agg(
        index_of("iso").alias("trend_index"), index_of("legacy").alias("trend_index_legacy"))
    search = media_weekly(delivery, lookup, (SEARCH,))
    joined = search.join(index, ["advertiser_id", "year_week"], "left")
    by = ["advertiser_id", "media_type", "iso_year"]
    iso = neutralize(joined, "distributed", "trend_index", "yearly_value", by).drop(
        "adjusted", "yearly_adjusted")
    both = neutralize(iso, "distributed", "trend_index_legacy", "yearly_value", by,
                      out="trend_neutral_legacy")
    return both.select("advertiser_id", "year_week", "iso_year", "distributed", "trend_index",
                       "trend_index_legacy", "trend_neutral", "trend_neutral_legacy",
                       (F.col("trend_neutral_legacy") - F.col("trend_neutral")).alias("difference"))


# ------------------------------------------------------- search interest --

def _trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.search_trend(spark, data_dir, "advertiser_id", "week_start", "interest", "retrieved_at")


def trend_interest_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every interest row with its numeric value and the spend week it measures."""
    return trend_interest(_trend(spark, data_dir)).select(
        "advertiser_id", "week_start", "year_week", "interest_value", "retrieved_at")


def weekly_trend_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Σ interest per advertiser and spend week; repeats and revisions all add."""
    return trend_weekly(_trend(spark, data_dir))


def weekly_trend_index_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Σ interest per advertiser and the legacy "ISO week + 1" key with hand patches."""
    return trend_weekly(_trend(spark, data_dir), legacy=True).select(
        "advertiser_id", "year_week", "trend_index")


def trend_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest weeks downloaded more than once, and how the values differ."""
    rows = _trend(spark, data_dir)
    return (rows.groupBy("advertiser_id", "week_start")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("retrieved_at").alias("retrievals"),
                 F.countDistinct("interest").alias("values"),
                 F.min("retrieved_at").alias("first_retrieved"),
                 F.max("retrieved_at").alias("last_retrieved"))
            .where(F.col("rows") > 1))


def trend_week_start_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per advertiser: weeks not starting on a Sunday and Sundays missing in the range."""
    rows = _trend(spark, data_dir)
    sunday = F.dayofweek("week_start") == 1
    per_adv = rows.groupBy("advertiser_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~sunday, 1)).alias("non_sunday_rows"),
        F.min("week_start").alias("first_week"), F.max("week_start").alias("last_week"),
        F.countDistinct(F.when(sunday, F.col("week_start"))).alias("sundays_present"))
    first_sunday = F.date_add(F.col("first_week"), (8 - F.dayofweek("first_week")) % 7)
    span = F.datediff(F.col("last_week"), first_sunday)
    sundays = F.when(span >= 0, F.floor(span / 7) + 1).otherwise(0)
    return per_adv.select("advertiser_id", "rows", "non_sunday_rows", "first_week", "last_week",
                          (sundays - F.col("sundays_present")).cast("bigint").alias("missing_weeks"))


# -------------------------------------------------------- repaired series --

SERIES_KEYS = ["advertiser_id", "search_term", "geo"]


def build_repaired_series(trend: DataFrame) -> DataFrame:
    """One interest value per series and ISO week, from its first to its last measured week.

    Of a week's values the one downloaded last counts (the highest, if several
    were), so a revision replaces what it revises.  A trace (``<1``) is half a
    point.  Weeks without a value lie on the straight line between their
    measured neighbours.
    """
    trace = strip_space("interest") == "<1"
    monday = F.date_trunc("week", F.date_add("week_start", 7)).cast("date")
    measured = (trend.select(*SERIES_KEYS, monday.alias("monday"), "retrieved_at",
                             F.when(trace, F.lit(0.5)).otherwise(point_decimal("interest")).alias("value"))
                .where(F.col("value").isNotNull())
                .groupBy(*SERIES_KEYS, "monday")
                .agg(F.max(F.struct("retrieved_at", "value"))["value"].alias("value")))
    series = Window.partitionBy(*SERIES_KEYS).orderBy("monday")
    ahead = measured.select(
        "*", F.lead("value").over(series).alias("next_value"),
        F.coalesce(F.datediff(F.lead("monday").over(series), "monday") / 7, F.lit(1)).cast("int").alias("gap"))
    steps = ahead.withColumn("step", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
    between = F.col("value") + (F.col("next_value") - F.col("value")) * F.col("step") / F.col("gap")
    return steps.select(
        *SERIES_KEYS, iso_week_key(F.date_add("monday", F.col("step") * 7)).alias("year_week"),
        F.when(F.col("step") == 0, F.col("value")).otherwise(between).alias("interest"),
        F.when(F.col("step") == 0, "measured").otherwise("filled").alias("source"))


def trend_series_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search-interest series without repeats, superseded revisions or missing weeks.

    One missing week voids a whole year of trend-neutral Search spend; these
    series have none between their first and last measured week.
    """
    return build_repaired_series(
        tables.search_trend(spark, data_dir, *SERIES_KEYS, "week_start", "interest", "retrieved_at"))
