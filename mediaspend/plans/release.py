"""Release of model input: only advertiser-years whose spend is whole.

The Search and video table turns what cannot be worked out into 0, which a
model would read as a week without advertising.  A release checks every
advertiser's year first and holds back the ones with such weeks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaspend.functions import MODEL_SPINE, strict_sum
from mediaspend.operators.classify import SEARCH, VIDEO
from mediaspend.operators.reshape import spine
from mediaspend.plans.delivery import DELIVERY_MEASURES
from mediaspend.plans.search_video import SERIES_KEYS, build_repaired_series, media_weekly, neutralized, table_from_spend
from mediaspend.session import fresh_dir
from mediaspend.sources import tables


def yearly_check(spend: DataFrame) -> DataFrame:
    """Each advertiser-year's spend in all its forms, with the reason to hold it back, if any.

    A redistributed year sums to its original spend unless a week's share is
    missing; its total is then NULL, as is the trend-neutral one.
    """
    def total(medium: str, column: str):
        return strict_sum(F.when(F.col("media_type") == medium, F.col(column)).otherwise(0.0))

    def original(medium: str):
        return F.coalesce(F.sum(F.when(F.col("media_type") == medium, F.col("cost"))).cast("double"), F.lit(0.0))

    yearly = spend.groupBy("advertiser_id", "iso_year").agg(
        original(SEARCH).alias("search_original"), total(SEARCH, "distributed").alias("search_distributed"),
        total(SEARCH, "trend_neutral").alias("search_trend_neutral"),
        original(VIDEO).alias("video_original"), total(VIDEO, "distributed").alias("video_distributed"))
    reasons = F.concat_ws(
        ", ",
        F.when(F.col("search_distributed").isNull(), "Search spend without impressions")
        .when(F.col("search_trend_neutral").isNull(), "Search spend without usable interest"),
        F.when(F.col("video_distributed").isNull(), "video spend without impressions"))
    return yearly.withColumn("reason", F.nullif(reasons, F.lit("")))


def model_input_release(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly Search and video spend of every advertiser-year that is fit for modelling.

    Search spend is made trend-neutral on the repaired interest series, so a
    missing download no longer voids a year.  ``released`` and ``held_back``
    (with totals and reason) are written as Parquet to ``out_dir``; the
    released rows are returned as written.
    """
    out_dir = out_dir or fresh_dir(spark, "model-input-release")
    delivery = tables.delivery(spark, data_dir, *DELIVERY_MEASURES)
    interest = build_repaired_series(
        tables.search_trend(spark, data_dir, *SERIES_KEYS, "week_start", "interest", "retrieved_at"))
    index = interest.groupBy("advertiser_id", "year_week").agg(F.sum("interest").alias("trend_index"))

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(os.path.join(out_dir, name))
        return spark.read.parquet(os.path.join(out_dir, name))

    spend = written(neutralized(media_weekly(delivery, tables.product_media(spark, data_dir), (SEARCH, VIDEO)), index),
                    "weekly_spend")
    held_back = written(yearly_check(spend).where("reason IS NOT NULL"), "held_back")
    weeks = spine(delivery, MODEL_SPINE).withColumn("iso_year", F.floor(F.col("year_week") / 100).cast("int"))
    released = weeks.join(held_back, ["advertiser_id", "iso_year"], "left_anti")
    return written(table_from_spend(spend, released), "released")
