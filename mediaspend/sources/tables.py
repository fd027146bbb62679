"""The feed tables, read as Parquet from a data folder.

Every job names the columns it needs, so the scan reads only those
(``ReadSchema`` in the plan) and filters reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The advertising feeds a data folder holds, one Parquet table each.
FEED_TABLES = ("product_media", "ad_delivery", "search_trend", "campaign_bookings",
               "media_plan_weekly", "delivery_export_lines", "media_type_channels", "weekly_sales")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df if columns is None else df.select(*columns)


def delivery(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_delivery", columns or None)


def product_media(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_media", ["product", "media_type"])


def search_trend(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "search_trend", columns or None)


def bookings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_bookings", columns or None)


def media_plan(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "media_plan_weekly", columns or None)


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "delivery_export_lines", ["file_name", "line_no", "line"])


def media_type_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "media_type_channels", ["media_type", "channel"])


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weekly_sales", ["advertiser_id", "week_start", "sales_channel", "revenue"])
