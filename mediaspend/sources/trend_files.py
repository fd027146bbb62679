"""Search-interest exports as downloaded: a headed CSV with one index column.

The download's header names the index column after the search term and
country, for example ``brand: (Sweden)``.  The file is read as text with
its header, the week column is parsed as a date and the index column, found
by position after the week or by the given name, becomes ``interest``
(text, parsed by the jobs like any other interest value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_trend_csv(spark: SparkSession, path: str, advertiser_id: int,
                   week_column: str = "Week", index_column: str | None = None) -> DataFrame:
    """Rows (advertiser_id, week_start, interest) of one interest export."""
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("escape", '"').csv(path))
    index_column = index_column or next(c for c in raw.columns if c != week_column)
    week = F.coalesce(F.try_to_date(F.col(f"`{week_column}`"), "yyyy-MM-dd"),
                      F.try_to_date(F.col(f"`{week_column}`"), "yyyy/MM/dd"))
    return raw.select(F.lit(advertiser_id).cast("bigint").alias("advertiser_id"),
                      week.alias("week_start"), F.col(f"`{index_column}`").alias("interest"))
