"""Folders of CSV downloads whose files differ in their headers.

Each file is read by its own header, so files of several layouts can lie side
by side.  What a file's rows have in common and do not repeat stands in its
path, as ``name=value`` folders.  Lines are read with the splittable text
source and joined only to their file's header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaspend.sources.export_lines import (
    BROADCAST_FILES,
    count_export_files,
    parse_lines,
    read_export_files,
    split_fields,
    unquote,
    well_formed,
)


def path_value(path: Column, name: str) -> Column:
    """The value of the ``name=value`` folder in a file's path.

    Such folders escape special characters, and paths are URIs, which escape
    them once more; a plus sign stands for itself in both.
    """
    def decoded(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    return decoded(decoded(F.regexp_extract(path, rf"/{name}=([^/]*)/", 1)))


def read_delivery_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Delivery rows of every CSV export below ``folder``, and the lines that are none.

    Columns are taken by header name (``Account``, ``ReportDate``, ``Product``,
    ``Cost``, ``Impressions``), whatever their order and whatever else a layout
    has; ``NA`` numbers are NULL and text stays as it is.  The folder
    ``export_file=…`` names the export.  Returns typed rows, one per data line,
    and rejected lines with their reason.
    """
    parsed = parse_lines(read_export_files(spark, folder), count_export_files(spark, folder)).withColumn(
        "export_file", path_value(F.col("file_name"), "export_file"))
    rows = parsed.where("reason IS NULL").select(
        "advertiser_id", "report_date", "product", "cost", "impressions", "export_file")
    return rows, parsed.where("reason IS NOT NULL").select("export_file", "file_name", "line_no", "line", "reason")


def read_trend_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Search-interest rows of every download below ``folder``.

    A download has a column ``Week`` and one named ``TERM: (COUNTRY)`` with the
    index of that term there; the folder ``advertiser_id=…`` names the
    advertiser.  The index stays text (``<1`` is a trace); an empty cell is NULL.
    """
    comma = F.lit(False)
    lines = read_export_files(spark, folder, pattern)
    headers = lines.where("line_no = 1").select(
        "file_name", F.transform(split_fields(F.col("line"), comma), unquote).alias("names"))
    if headers.limit(BROADCAST_FILES + 1).count() <= BROADCAST_FILES:
        headers = F.broadcast(headers)
    line = F.col("line")
    cells = F.when(well_formed(line, comma), F.transform(split_fields(line, comma), unquote))
    series = F.filter("names", lambda name: name != "Week")[0]
    cell = lambda name: F.get("cells", F.array_position("names", name).cast("int") - 1)
    interest = cell(series)
    return (lines.where("line_no > 1 AND line != ''").join(headers, "file_name").withColumn("cells", cells)
            .select(path_value(F.col("file_name"), "advertiser_id").cast("bigint").alias("advertiser_id"),
                    F.try_to_date(cell(F.lit("Week")), "yyyy-MM-dd").alias("week_start"),
                    F.regexp_extract(series, r"(?s)\A(.*): \((.*)\)\z", 1).alias("search_term"),
                    F.regexp_extract(series, r"(?s)\A(.*): \((.*)\)\z", 2).alias("geo"),
                    F.when(interest != "", interest).alias("interest")))
