"""Raw delivery export jobs: parse lines into delivery rows, quarantine the rest.

The ingest job writes two tables, the typed delivery rows and the rejected
lines with their reason, and returns the typed rows as written.  The other
jobs report on the same parse.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from mediaspend.session import fresh_dir
from mediaspend.sources import tables
from mediaspend.sources.export_lines import file_layouts, parse_lines, parsed_rows, rejected_lines


def ingest_exports(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Parse ``lines`` once, write ``delivery`` and ``quarantine`` tables under ``out_dir``.

    The parse is kept on the executors' local disks for the two writes; its
    lineage is one scan, a header join and column expressions, so a block
    lost with an executor is recomputed from the lines with the same result.
    """
    parsed = parse_lines(lines).persist(StorageLevel.DISK_ONLY)
    try:
        delivery_path = os.path.join(out_dir, "delivery")
        quarantine_path = os.path.join(out_dir, "quarantine")
        parsed_rows(parsed).write.mode("overwrite").parquet(delivery_path)
        rejected_lines(parsed).write.mode("overwrite").parquet(quarantine_path)
    finally:
        parsed.unpersist()
    return delivery_path, quarantine_path


def ingest_delivery_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed delivery rows parsed from the raw export lines, read back from the written table."""
    out_dir = out_dir or fresh_dir(spark, "ingest-delivery-exports")
    delivery_path, _ = ingest_exports(spark, tables.export_lines(spark, data_dir), out_dir)
    return spark.read.parquet(delivery_path)


def export_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the raw exports that cannot become delivery rows, with the reason."""
    return rejected_lines(parse_lines(tables.export_lines(spark, data_dir)))


def export_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: header, separator, lines, parsed and rejected counts."""
    lines = tables.export_lines(spark, data_dir)
    return file_layouts(lines, parse_lines(lines))
