"""Reshaping: week spines, alignment to them and wide category tables.

A model table needs every week of the modelling period, with or without
spend.  The spine is generated per advertiser with ``explode`` over a fixed
list of week keys (its size is set by the period, not by the data), so no
cross join is planned; series are then left-joined onto it by
``(advertiser_id, year_week)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spine(keys: DataFrame, weeks: Sequence[int], key: str = "advertiser_id",
          out: str = "year_week") -> DataFrame:
    """Every distinct ``key`` × every week key in ``weeks``."""
    array = F.array(*[F.lit(int(w)) for w in weeks])
    return (keys.select(key).distinct()
                .select(key, F.explode(array).alias(out)))


def align(spine_df: DataFrame, series: DataFrame, on: Sequence[str] = ("advertiser_id", "year_week"),
          fill: dict | None = None) -> DataFrame:
    """Left-join ``series`` onto the spine; off-spine rows drop; optional zero fill."""
    out = spine_df.join(series, list(on), "left")
    return out.na.fill(fill) if fill else out


def category_columns(df: DataFrame, index: Sequence[str], key: str, value: str,
                     values: Sequence[str]) -> DataFrame:
    """One column per category value: Σvalue of that category, 0 where absent.

    Written as conditional sums in one aggregation, so there is a single
    shuffle and no pass over the data to discover the categories.
    """
    aggs = [F.coalesce(F.sum(F.when(F.col(key) == v, F.col(value))), F.lit(0.0)).alias(v)
            for v in values]
    return df.groupBy(*index).agg(*aggs)
