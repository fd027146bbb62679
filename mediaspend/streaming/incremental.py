"""Incrementally maintained tables: merge each arriving batch, resume after a stop.

Three tables are kept current as their inputs arrive:

* block-week campaign spend, as bookings arrive in ``booked_at`` order;
* the media category table, as plan workbooks arrive (a file or a batch of files per update);
* the Search and video table, as delivery and interest rows arrive in
  ``loaded_at`` / ``retrieved_at`` order.

Each update reads the last committed progress from the store (see
:mod:`mediaspend.streaming.store`), takes only what arrived after it,
recomputes the groups or advertiser-years the new rows touch, merges them
into the stored table and commits the new snapshot together with its
progress.  A crash before the commit leaves the old state in force, so a
rerun processes the same batch again without counting it twice.

Allocations are yearly, so a new delivery or plan row can change every week
of its advertiser-year: those years are recomputed from all rows that have
arrived for them (a semi-join on the touched keys keeps the recomputation
to those years), and every other row of the stored table is kept as is.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaspend.functions import CATEGORY_SPINE, MODEL_SPINE
from mediaspend.operators.allocate import weekly_totals
from mediaspend.operators.classify import SEARCH, VIDEO, classify, with_iso_week
from mediaspend.operators.flights import invalid_bookings, period_spend
from mediaspend.operators.reshape import spine
from mediaspend.plans import campaigns, media_plan, search_video
from mediaspend.plans.delivery import DELIVERY_MEASURES
from mediaspend.session import fresh_dir
from mediaspend.sources import tables
from mediaspend.streaming.store import StoredTable, add_totals

CAMPAIGN_KEYS = ["advertiser_id", "year_week", "channel", "sub_channel", "category"]


def _ts(value) -> str | None:
    return None if value is None else value.isoformat(sep=" ")


def _latest(rows: DataFrame, column: str) -> str | None:
    """The largest timestamp of the rows, as progress records hold it."""
    return _ts(rows.agg(F.max(column)).first()[0])


def _newer(rows: DataFrame, column: str, last: str | None, until: dt.datetime, seen: DataFrame | None) -> DataFrame:
    """Rows not read yet, up to ``until``.

    ``seen`` holds the rows read with exactly the last timestamp, so that more
    rows with it can still arrive.
    """
    rows = rows.where(F.col(column) <= F.lit(until))
    if last is None:
        return rows
    at = F.lit(_parse_ts(last))
    return rows.where(F.col(column) > at).unionByName(rows.where(F.col(column) == at).exceptAll(seen.select(*rows.columns)))


def _read_last(new: DataFrame, column: str, latest: str | None, last: str | None, seen: DataFrame | None) -> DataFrame:
    """All rows read so far with the largest timestamp."""
    if latest is None:
        return new.limit(0) if seen is None else seen
    rows = new.where(F.col(column) == F.lit(_parse_ts(latest)))
    return rows.unionByName(seen) if latest == last else rows


def _side(store: StoredTable, name: str) -> DataFrame | None:
    """A side table of the last commit."""
    state = store.latest()
    return None if state is None else store.spark.read.parquet(f"{state.snapshot}-{name}")


def _years(*tables: DataFrame) -> list[int]:
    """The years of the tables' week keys: a few dozen at most, whatever the number of rows."""
    return sorted({row[0] for table in tables
                   for row in table.select(F.floor(F.col("year_week") / 100).cast("int")).distinct().collect()})


def _parse_ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def batch_bounds(df: DataFrame, column: str, unit: str = "quarter") -> list[dt.datetime]:
    """Exclusive upper bounds of the ``unit`` periods that hold rows, in order.

    One value per period of the column's range (a few dozen at most), not per
    row, so it is safe to bring to the driver.
    """
    starts = (df.select(F.date_trunc(unit, F.col(column)).alias("start")).distinct()
              .orderBy("start").collect())
    step = {"year": 12, "quarter": 3, "month": 1}[unit]
    return [_add_months(r["start"], step) for r in starts]


def _add_months(t: dt.datetime, n: int) -> dt.datetime:
    month = t.month - 1 + n
    return t.replace(year=t.year + month // 12, month=month % 12 + 1)


# ------------------------------------------------------- campaign spend --

def update_campaign_weekly_spend(spark: SparkSession, bookings: DataFrame, store: StoredTable,
                                 until: dt.datetime) -> bool:
    """Merge bookings with ``last < booked_at <= until`` into the stored weekly spend.

    ``last`` is the largest ``booked_at`` read so far, so bookings that arrive
    later in a period already begun are merged by the next update.  Only the
    years that new bookings touch are written.  Returns False when nothing new
    has arrived.
    """
    state = store.latest()
    last, seen = state.progress["last_booked_at"] if state else None, _side(store, "last-bookings")
    arrived = _newer(bookings, "booked_at", last, until, seen)
    latest = _latest(arrived, "booked_at")
    if latest is None:
        return False
    added = (period_spend(arrived, "block", by=campaigns.GROUP)
             .select(*CAMPAIGN_KEYS, "weekly_investment").persist())
    try:
        years = _years(added)
        table = add_totals(store.read_years("spend", years), added, CAMPAIGN_KEYS)
        store.commit_years({"spend": table}, years, {"last_booked_at": latest},
                           extra={"invalid_bookings": invalid_bookings(arrived),
                                  "last-bookings": _read_last(arrived, "booked_at", latest, last, seen)})
    finally:
        added.unpersist()
    return True


def campaign_weekly_spend_catch_up(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                                   unit: str = "year") -> DataFrame:
    """Bring the stored block-week campaign spend up to date, one period at a time.

    Bookings are taken in ``booked_at`` order, ``unit`` by ``unit``; each step
    merges the groups the new bookings touch and records the last
    ``booked_at`` it read, so a rerun resumes where the last commit
    ended.  Returns the stored table after the last step.
    """
    store = StoredTable(spark, store_dir or fresh_dir(spark, "campaign-weekly-spend-store"))
    bookings = tables.bookings(spark, data_dir, *campaigns.FLIGHT_COLUMNS, "booked_at")
    for until in batch_bounds(bookings, "booked_at", unit):
        update_campaign_weekly_spend(spark, bookings, store, until - dt.timedelta(microseconds=1))
    return store.read_years("spend").select(*CAMPAIGN_KEYS, "weekly_investment")


# ------------------------------------------------------- category table --

def _processed_files(spark: SparkSession, store: StoredTable) -> DataFrame | None:
    state = store.latest()
    if state is None:
        return None
    return spark.read.parquet(state.snapshot + "-files")


def update_media_category_table(spark: SparkSession, plan: DataFrame, store: StoredTable,
                                file_names: str | Sequence[str]) -> bool:
    """Add one or more plan workbooks; recompute only the advertiser-years they touch.

    The names processed so far are kept as a table beside each snapshot and
    decide which workbooks are new, in whatever order they arrive.  Returns
    False when none is.
    """
    names = [file_names] if isinstance(file_names, str) else list(file_names)
    processed = _processed_files(spark, store)
    new_files = spark.createDataFrame([(n,) for n in names], "source_file string").distinct()
    if processed is not None:
        new_files = new_files.join(processed, "source_file", "left_anti")
    names = [row["source_file"] for row in new_files.collect()]
    if not names:
        return False
    new_files = spark.createDataFrame([(n,) for n in names], "source_file string")
    files = new_files if processed is None else processed.unionByName(new_files)
    arrived = plan.join(files, "source_file", "left_semi")
    fresh = plan.join(new_files, "source_file", "left_semi")

    touched = (media_plan.parse_plan(fresh).where(F.col("year").isNotNull())
               .select("advertiser_id", "year").distinct())
    rows = media_plan.parse_plan(arrived).join(touched, ["advertiser_id", "year"], "left_semi")
    recomputed = media_plan.build_media_category_table(
        rows.drop("year", "year_week", "trp_value"), weeks=CATEGORY_SPINE)
    recomputed = (recomputed.withColumn("year", (F.col("year_week") / 100).cast("int"))
                  .join(touched, ["advertiser_id", "year"], "left_semi").drop("year"))

    known = _side(store, "advertisers")
    new_advertisers = fresh.select("advertiser_id").distinct()
    advertisers = new_advertisers
    if known is not None:
        new_advertisers = new_advertisers.join(known, "advertiser_id", "left_anti")
        advertisers = known.unionByName(new_advertisers)
    blank = (spine(new_advertisers, CATEGORY_SPINE)
             .withColumn("year", (F.col("year_week") / 100).cast("int"))
             .join(touched, ["advertiser_id", "year"], "left_anti").drop("year"))
    for c in campaigns.CATEGORIES:
        blank = blank.withColumn(c, F.lit(None).cast("double"))

    years = _years(spine(new_advertisers, CATEGORY_SPINE), touched.select((F.col("year") * 100).alias("year_week")))
    kept, old = None, store.read_years("categories", years)
    if old is not None:
        kept = (old.withColumn("year", (F.col("year_week") / 100).cast("int"))
                .join(touched, ["advertiser_id", "year"], "left_anti").drop("year"))
    parts = [p for p in (kept, recomputed, blank) if p is not None]
    table = parts[0]
    for p in parts[1:]:
        table = table.unionByName(p)
    store.commit_years({"categories": table.select(*media_plan.TABLE_COLUMNS)}, years, {"files_added": len(names)},
                       extra={"files": files, "advertisers": advertisers})
    return True


def media_category_table_catch_up(spark: SparkSession, data_dir: str,
                                  store_dir: str | None = None,
                                  files_per_batch: int = 4) -> DataFrame:
    """Add plan workbooks in name order, ``files_per_batch`` per update, skipping processed ones.

    Each update lists only the names it adds, so the driver never holds them
    all; a backlog of many files is merged in few updates instead of one Spark
    job chain per file.
    """
    store = StoredTable(spark, store_dir or fresh_dir(spark, "media-category-store"))
    plan = media_plan._plan(spark, data_dir)
    names = plan.select("source_file").distinct()
    while True:
        processed = _processed_files(spark, store)
        waiting = names if processed is None else names.join(processed, "source_file", "left_anti")
        batch = [row["source_file"] for row in waiting.orderBy("source_file").limit(files_per_batch).collect()]
        if not update_media_category_table(spark, plan, store, batch):
            break
    return store.read_years("categories").select(*media_plan.TABLE_COLUMNS)


# ------------------------------------------------ search and video table --

def _year_of_key(df: DataFrame) -> DataFrame:
    return df.withColumn("iso_year", (F.col("year_week") / 100).cast("int"))


def _kept(rows: DataFrame, path: str, *partition: str) -> DataFrame:
    """The rows written to a work folder: worked out once, in few files of known size."""
    rows.write.partitionBy(*partition).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def arrived_delivery(spark: SparkSession, delivery: DataFrame, lookup: DataFrame, store: StoredTable,
                     untils: Sequence[dt.datetime]) -> list[tuple[DataFrame, DataFrame]]:
    """What updates up to each of ``untils``, in ascending order, are to add to the stored table.

    Per update: weekly totals of its delivery rows, and rows among which are
    all those with its largest timestamp.  A backlog of many updates is
    totalled in one pass over the feed, however many there are.
    """
    if not untils:
        return []
    state = store.latest()
    new = _newer(delivery, "loaded_at", state.progress["last_loaded_at"] if state else None, untils[-1],
                 _side(store, "last-delivery"))
    update = F.coalesce(*[F.when(F.col("loaded_at") <= F.lit(until), F.lit(i)) for i, until in enumerate(untils)])
    work = fresh_dir(spark, "search-video-arrivals")
    # Unclassified rows stay in, under a NULL medium: their advertisers and times count too.
    weekly = _kept(weekly_totals(
        with_iso_week(classify(new.withColumn("update", update), lookup, keep_unclassified=True)),
        [*search_video.WEEK_KEYS, "update"], with_rows=False, latest="loaded_at"),
        os.path.join(work, "weekly"), "update")
    latest = [row[0] for row in weekly.groupBy("update").agg(F.max("loaded_at").alias("t")).select("t").collect()]
    newest = _kept(new.where(F.col("loaded_at").isin(latest)), os.path.join(work, "newest"))
    return [(weekly.where(F.col("update") == i).drop("update"), newest) for i in range(len(untils))]


def update_search_video_table(spark: SparkSession, delivery: DataFrame, lookup: DataFrame,
                              trend: DataFrame, store: StoredTable, until: dt.datetime,
                              reduced: tuple[DataFrame, DataFrame] | None = None) -> bool:
    """Merge rows loaded (or retrieved) up to ``until``; recompute touched advertiser-years.

    Only the new rows are read: they are reduced to weekly totals and a
    weekly index, which are added to the stored ones (kept beside each
    snapshot).  ``reduced`` is this update's part of :func:`arrived_delivery`,
    if that was called for several updates at once.  The advertiser-years the
    new rows touch are then re-allocated from the stored weekly tables, which
    hold one row per advertiser, medium and week however many delivery rows
    arrived.  Each feed's largest timestamp read so far is its own progress,
    so one feed may lag behind the other.  Returns False when neither has new
    rows.
    """
    state = store.latest()
    progress = state.progress if state else {"last_loaded_at": None, "last_retrieved_at": None}
    seen_d, seen_t = _side(store, "last-delivery"), _side(store, "last-interest")
    arrived, newest = reduced or arrived_delivery(spark, delivery, lookup, store, [until])[0]
    work = fresh_dir(spark, "search-video-update")

    def keep(name: str, rows: DataFrame) -> DataFrame:
        return _kept(rows, os.path.join(work, name))

    new_t = keep("new-interest", _newer(trend, "retrieved_at", progress["last_retrieved_at"], until, seen_t))
    loaded, retrieved = _latest(arrived, "loaded_at"), _latest(new_t, "retrieved_at")
    if loaded is None and retrieved is None:
        return False
    added_weekly = arrived.where(F.col("media_type").isin(SEARCH, VIDEO)).drop("loaded_at")
    added_index = keep("added-index", search_video.trend_weekly(new_t))

    advertisers = new_advertisers = arrived.select("advertiser_id").distinct()
    old_advertisers = _side(store, "advertisers")
    if old_advertisers is not None:
        new_advertisers = new_advertisers.join(old_advertisers, "advertiser_id", "left_anti")
        advertisers = old_advertisers.unionByName(new_advertisers)
    new_advertisers, advertisers = keep("new-advertisers", new_advertisers), keep("advertisers", advertisers)
    years = _years(added_weekly.select("year_week").unionByName(added_index.select("year_week"))
                   .unionByName(spine(new_advertisers, MODEL_SPINE).select("year_week")))
    weekly = keep("weekly", add_totals(store.read_years("weekly", years), added_weekly, search_video.WEEK_KEYS))
    index = keep("index", add_totals(store.read_years("index", years), added_index, ["advertiser_id", "year_week"]))

    touched = keep("touched", added_weekly.select("advertiser_id", "iso_year")
                   .unionByName(_year_of_key(added_index).select("advertiser_id", "iso_year"))
                   .distinct())
    grid = (_year_of_key(spine(advertisers, MODEL_SPINE))
            .join(touched, ["advertiser_id", "iso_year"], "left_semi").drop("iso_year"))
    recomputed = search_video.table_from_weekly(
        weekly.join(touched, ["advertiser_id", "iso_year"], "left_semi"),
        _year_of_key(index).join(touched, ["advertiser_id", "iso_year"], "left_semi").drop("iso_year"),
        grid)

    old = store.read_years("table", years)
    blank = (_year_of_key(spine(new_advertisers, MODEL_SPINE))
             .join(touched, ["advertiser_id", "iso_year"], "left_anti").drop("iso_year"))
    for c in search_video.TABLE_COLUMNS[2:]:
        blank = blank.withColumn(c, F.lit(0.0))
    table = recomputed.unionByName(blank)
    if old is not None:
        kept = (_year_of_key(old).join(touched, ["advertiser_id", "iso_year"], "left_anti")
                .drop("iso_year"))
        table = kept.unionByName(table)
    store.commit_years(
        {"table": table.select(*search_video.TABLE_COLUMNS), "weekly": weekly, "index": index}, years,
        {"last_loaded_at": loaded or progress["last_loaded_at"],
         "last_retrieved_at": retrieved or progress["last_retrieved_at"]},
        extra={"advertisers": advertisers,
               "last-delivery": _read_last(newest, "loaded_at", loaded, progress["last_loaded_at"], seen_d),
               "last-interest": _read_last(new_t, "retrieved_at", retrieved, progress["last_retrieved_at"], seen_t)})
    return True


def search_video_table_catch_up(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                                unit: str = "year") -> DataFrame:
    """Bring the stored Search and video table up to date, period by period of arrival."""
    store = StoredTable(spark, store_dir or fresh_dir(spark, "search-video-store"))
    delivery = tables.delivery(spark, data_dir, *DELIVERY_MEASURES, "loaded_at")
    lookup = tables.product_media(spark, data_dir)
    trend = tables.search_trend(spark, data_dir, "advertiser_id", "week_start", "interest",
                                "retrieved_at")
    arrivals = (delivery.select(F.col("loaded_at").alias("t"))
                .unionByName(trend.select(F.col("retrieved_at").alias("t"))))
    untils = [until - dt.timedelta(microseconds=1) for until in batch_bounds(arrivals, "t", unit)]
    for until, reduced in zip(untils, arrived_delivery(spark, delivery, lookup, store, untils), strict=True):
        update_search_video_table(spark, delivery, lookup, trend, store, until, reduced)
    return store.read_years("table").select(*search_video.TABLE_COLUMNS)


__all__ = [
    "update_campaign_weekly_spend", "campaign_weekly_spend_catch_up",
    "update_media_category_table", "media_category_table_catch_up",
    "arrived_delivery", "update_search_video_table", "search_video_table_catch_up", "batch_bounds",
]
