"""Exact repeated rows: one grouping by every column.

Rows are dealt out by their hash before they are grouped.  Grouping them where
they are read would hold a whole file split of different rows in a task's memory;
this way a task holds one part of the table's different rows, and a row repeated
millions of times is held once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaspend.functions import decimal_sum


# Parts that rows are dealt to.  Up to 200, Spark writes a shuffle without holding its rows in memory.
PARTS = 200


def repeated_rows(df: DataFrame, columns: Sequence[str] | None = None,
                  *aggs: Column) -> DataFrame:
    """Groups of rows equal in every one of ``columns`` (NULLs equal), with ``copies`` > 1.

    Columns: ``columns``, ``copies`` and any extra aggregates ``aggs`` of the
    group (for example the smallest id of the copies).
    """
    columns = list(columns or df.columns)
    return (df.repartition(PARTS, *columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"), *aggs)
            .where(F.col("copies") > 1))


def repeats_by(df: DataFrame, by: Sequence[str], measure: str, extra: str) -> DataFrame:
    """Per ``by`` group with repeats: rows, distinct rows and Σ``measure`` the copies add.

    ``extra`` is Σ measure × (copies − 1), NULL measures skipped.  One scan of
    the table and one shuffle of its rows.
    """
    distinct = df.repartition(PARTS, *df.columns).groupBy(*df.columns).agg(
        F.count(F.lit(1)).alias("_copies"))
    return (distinct.groupBy(*by)
            .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 decimal_sum(F.col(measure) * (F.col("_copies") - 1)).alias(extra))
            .where(F.col("rows") > F.col("distinct_rows")))
