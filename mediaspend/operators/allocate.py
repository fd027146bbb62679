"""Spend allocation: weekly totals, yearly redistribution, trend neutralising.

Delivery exports book cost on the day it is invoiced, which rarely follows
exposure.  The model tables therefore redistribute each year's spend over
its weeks in proportion to an exposure weight (impressions, rating points),
and Search spend is also divided by the search-interest index so that
organic demand does not read as paid effect, then rescaled to keep the
year's total.

Yearly totals are window aggregates over *weekly* totals, never over raw
rows: a window partition then holds at most 53 rows, whatever the skew of
the raw data, and the raw rows are reduced by partial aggregation before
any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mediaspend.functions import decimal_sum, lenient_sum, point_decimal, strict_sum, trend_week_key


def weekly_totals(rows: DataFrame, keys: Sequence[str], with_clicks: bool = False,
                  with_rows: bool = True, latest: str | None = None) -> DataFrame:
    """Lenient Σcost (decimal), Σimpressions (and Σclicks) and a row count per key.

    ``latest`` names a column whose largest value is added under the same name.
    """
    aggs = [decimal_sum("cost").alias("cost"),
            lenient_sum("impressions", "bigint").alias("impressions")]
    if with_clicks:
        aggs.append(lenient_sum("clicks", "bigint").alias("clicks"))
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("rows"))
    if latest:
        aggs.append(F.max(latest).alias(latest))
    return rows.groupBy(*keys).agg(*aggs)


def allocate_by_weight(weekly: DataFrame, value: str, weight: str, by: Sequence[str],
                       out: str = "distributed") -> DataFrame:
    """Redistribute Σvalue of each ``by`` group over its rows by ``weight``.

    Adds ``yearly_value`` (S, exact decimal sum as double), ``yearly_weight``
    (I, lenient) and ``out`` = weight / I × S, NULL when I = 0.
    """
    w = Window.partitionBy(*by)
    total = F.coalesce(F.sum(value).over(w), F.lit(0)).cast("double")
    weights = lenient_sum(weight, over=w)
    return (weekly.withColumn("yearly_value", total)
                  .withColumn("yearly_weight", weights)
                  .withColumn(out, F.try_divide(F.col(weight).cast("double"),
                                                F.col("yearly_weight").cast("double"))
                              * F.col("yearly_value")))


def trend_interest(trend: DataFrame) -> DataFrame:
    """Interest text as a number and the spend week the row measures.

    ``interest`` is trimmed and read as a number; "<1", empty and other text
    are NULL.  The index is downloaded for weeks starting on a Sunday, so it
    describes the ISO week that starts the following Monday.
    """
    return (trend.withColumn("interest_value", point_decimal("interest"))
                 .withColumn("year_week", trend_week_key("week_start")))


def weekly_index(trend_rows: DataFrame, key: str = "year_week") -> DataFrame:
    """Σ interest per advertiser and week key: every row adds, revisions too."""
    return (trend_rows.groupBy("advertiser_id", key)
            .agg(lenient_sum("interest_value", "double").alias("trend_index"),
                 F.count(F.lit(1)).alias("rows")))


def neutralize(weekly: DataFrame, value: str, index: str, total: str, by: Sequence[str],
               out: str = "trend_neutral") -> DataFrame:
    """Divide by the interest index, then rescale to keep the yearly total.

    adjusted = value / index (NULL if the index is NULL or 0);
    out = adjusted × total / Σadjusted of the group, where one NULL adjusted
    makes the whole group NULL.
    """
    w = Window.partitionBy(*by)
    idx = F.col(index)
    adjusted = F.try_divide(F.col(value), F.when(idx != 0, idx))
    return (weekly.withColumn("adjusted", adjusted)
                  .withColumn("yearly_adjusted", strict_sum("adjusted", over=w))
                  .withColumn(out, F.try_divide(F.col("adjusted") * F.col(total),
                                                F.col("yearly_adjusted"))))
