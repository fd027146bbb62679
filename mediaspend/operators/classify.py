"""Product-to-medium classification of delivery rows.

The lookup from product code to media type is small and hand-kept, and it
has defects: a product can be listed twice, and nothing stops one product
from carrying two media types.  The clean lookup keeps one row per product
with exactly one media type; products with conflicting types are reported
and count as unclassified, exactly like codes the lookup does not know.

Joins against the lookup are plain equi-joins; the planner broadcasts the
lookup when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``
and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaspend.functions import calendar_iso_week_key, iso_week_key, iso_year

# The product-to-medium table of the legacy Search and video spreadsheet: three
# Search, eight WebTV (one product listed twice) and three Display rows.
LEGACY_PRODUCT_MEDIA = [
    ("AUCTION_SEARCH_OTHER", "Search"),
    ("AUCTION_SEARCH_PLA", "Search"),
    ("AUCTION_SEARCH_LIA", "Search"),
    ("AUCTION_TRUEVIEW_INSTREAM", "WebTV"),
    ("RESERVE_VIDEO_NON_SKIPPABLE", "WebTV"),
    ("AUCTION_VIDEO_BUMPER", "WebTV"),
    ("AUCTION_VIDEO_NON_SKIPPABLE", "WebTV"),
    ("RESERVE_VIDEO_SKIPPABLE", "WebTV"),
    ("AUCTION_TRUEVIEW_DISCOVERY", "WebTV"),
    ("RESERVE_VIDEO_NON_SKIPPABLE", "WebTV"),
    ("RESERVE_MASTHEAD", "WebTV"),
    ("AUCTION_DISPLAY", "Display"),
    ("RESERVE_DISPLAY", "Display"),
    ("AUCTION_LIGHTBOX", "Display"),
]

SEARCH, VIDEO, DISPLAY = "Search", "WebTV", "Display"


def lookup_summary(product_media: DataFrame) -> DataFrame:
    """Per product: lookup rows, distinct media types and the type if unique."""
    return (product_media.groupBy("product")
            .agg(F.count(F.lit(1)).alias("lookup_rows"),
                 F.countDistinct("media_type").alias("media_types"),
                 F.min("media_type").alias("media_type")))


def clean_lookup(product_media: DataFrame) -> DataFrame:
    """One row per product that has exactly one media type; repeats collapse.

    A product's rows agree when their smallest and largest media type are
    equal, which needs one aggregation and no distinct count.
    """
    return (product_media.groupBy("product")
            .agg(F.min("media_type").alias("media_type"), F.max("media_type").alias("last_type"))
            .where(F.col("media_type") == F.col("last_type"))
            .select("product", "media_type"))


def lookup_conflicts(product_media: DataFrame) -> DataFrame:
    """Products listed more than once, with their row and media-type counts."""
    return (lookup_summary(product_media)
            .where(F.col("lookup_rows") > 1)
            .select("product", "lookup_rows", "media_types"))


def media_type_conflicts(product_media: DataFrame) -> DataFrame:
    """Products whose lookup rows carry two or more different media types."""
    return lookup_conflicts(product_media).where(F.col("media_types") > 1)


def with_iso_week(df: DataFrame, date_col: str = "report_date") -> DataFrame:
    return (df.withColumn("year_week", iso_week_key(date_col))
              .withColumn("iso_year", iso_year(date_col).cast("int")))


def classify(delivery: DataFrame, product_media: DataFrame, keep_unclassified: bool = False) -> DataFrame:
    """Delivery rows with ``media_type`` from the clean lookup (exact match).

    With ``keep_unclassified`` every row is kept and unknown or conflicting
    products get a NULL media type; otherwise they are left out.
    """
    how = "left" if keep_unclassified else "inner"
    return delivery.join(clean_lookup(product_media), "product", how)


def classify_legacy(delivery: DataFrame, product_media: DataFrame) -> DataFrame:
    """Join every lookup row, as legacy spreadsheets do: duplicates multiply rows."""
    return delivery.join(product_media.select("product", "media_type"), "product", "inner")


def legacy_week(df: DataFrame, date_col: str = "report_date") -> DataFrame:
    """Calendar-year week key and calendar year, the legacy delivery keying."""
    return (df.withColumn("year_week", calendar_iso_week_key(date_col))
              .withColumn("iso_year", F.year(date_col).cast("int")))
