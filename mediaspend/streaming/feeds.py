"""Structured Streaming jobs over files landing in a folder.

* :func:`stream_weekly_delivery_totals` keeps weekly delivery totals per
  advertiser, media type and ISO week as delivery files land.
* :func:`stream_weekly_trend_index` keeps the weekly search-interest index
  as interest downloads land; revisions and repeats add, as in batch.
* :func:`stream_export_lines` parses raw export files (line tables holding
  whole files) as they land, appending typed rows and quarantined lines.

No watermark is set: a delivery row that arrives a year after its report
date must still count, so late rows are never dropped.  The running totals
are the stored table itself (a :class:`~mediaspend.streaming.store.StoredTable`)
rather than streaming state: each micro-batch is aggregated as an ordinary
DataFrame (with adaptive execution) and added to the stored totals, and the
new snapshot is committed together with the batch id.  The stream
checkpoint records which files were read, so a restart neither loses nor
repeats rows: a batch replayed after its commit finds its id already in
the store and is skipped; one replayed before it is added again, once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaspend.functions import decimal_sum, lenient_sum
from mediaspend.operators.allocate import trend_interest
from mediaspend.operators.classify import classify, with_iso_week
from mediaspend.sources.export_lines import parse_lines, parsed_rows, rejected_lines
from mediaspend.streaming.store import StoredTable, add_totals

DELIVERY_SCHEMA = ("advertiser_id bigint, report_date date, product string, cost decimal(18,2), "
                   "impressions bigint, clicks bigint, campaign_name string, export_file string, "
                   "loaded_at timestamp_ntz")
TREND_SCHEMA = ("advertiser_id bigint, week_start date, search_term string, geo string, "
                "interest string, retrieved_at timestamp_ntz")
LINES_SCHEMA = "file_name string, line_no int, line string"

DELIVERY_KEYS = ["advertiser_id", "media_type", "year_week"]
TREND_KEYS = ["advertiser_id", "year_week"]


def _landing(spark: SparkSession, path: str, schema: str, batch_size: int) -> DataFrame:
    """The files landing in ``path``, in micro-batches of up to ``batch_size`` bytes.

    A feed may land as many small files, so a batch is measured by size: each
    batch costs a few jobs and a new snapshot, however little it holds.
    """
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_size).parquet(path)


def _accumulate(store: StoredTable, keys: list[str], totals):
    """foreachBatch sink: add the batch's totals to the stored ones, once per batch id."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        state = store.latest()
        if state is not None and state.progress.get("batch_id", -1) >= batch_id:
            return
        added = totals(batch).persist()
        try:
            store.commit(add_totals(store.read(), added, keys), {"batch_id": batch_id})
        finally:
            added.unpersist()

    return merge


def _run(query_writer, checkpoint: str) -> None:
    query = (query_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_weekly_delivery_totals(spark: SparkSession, landing: str, product_media: DataFrame,
                                  work_dir: str, batch_size: int = 1 << 30) -> DataFrame:
    """Weekly totals kept current from delivery files in ``landing``; returns the stored table."""
    rows = _landing(spark, landing, DELIVERY_SCHEMA, batch_size).select(
        "advertiser_id", "report_date", "product", "cost", "impressions")

    def totals(batch: DataFrame) -> DataFrame:
        return (with_iso_week(classify(batch, product_media))
                .groupBy(*DELIVERY_KEYS)
                .agg(decimal_sum("cost").alias("cost"),
                     lenient_sum("impressions", "bigint").alias("impressions"),
                     F.count(F.lit(1)).alias("rows")))

    store = StoredTable(spark, os.path.join(work_dir, "weekly_totals"))
    _run(rows.writeStream.foreachBatch(_accumulate(store, DELIVERY_KEYS, totals)),
         os.path.join(work_dir, "checkpoint"))
    return store.read()


def stream_weekly_trend_index(spark: SparkSession, landing: str, work_dir: str,
                              batch_size: int = 1 << 30) -> DataFrame:
    """Weekly interest index kept current from interest downloads in ``landing``."""
    rows = _landing(spark, landing, TREND_SCHEMA, batch_size)

    def totals(batch: DataFrame) -> DataFrame:
        return (trend_interest(batch).groupBy(*TREND_KEYS)
                .agg(lenient_sum("interest_value", "double").alias("trend_index"),
                     F.count(F.lit(1)).alias("rows")))

    store = StoredTable(spark, os.path.join(work_dir, "weekly_index"))
    _run(rows.writeStream.foreachBatch(_accumulate(store, TREND_KEYS, totals)),
         os.path.join(work_dir, "checkpoint"))
    return store.read()


def stream_export_lines(spark: SparkSession, landing: str, work_dir: str,
                        batch_size: int = 1 << 30) -> DataFrame:
    """Parse landed export files; append rows and rejected lines per micro-batch.

    Every landed file holds whole export files, so a micro-batch can parse
    each file against its own header.  Output of batch ``n`` goes to
    ``batch=n`` folders written in overwrite mode, so a replayed batch
    replaces its own output instead of adding to it.  The lines of a batch are
    dealt to all tasks, as a landed file may be one block that only one can read.
    """
    delivery = os.path.join(work_dir, "delivery")
    quarantine = os.path.join(work_dir, "quarantine")

    def parse(batch: DataFrame, batch_id: int) -> None:
        lines = batch.repartition("file_name", "line_no").persist()
        parsed = parse_lines(lines).persist()
        parsed_rows(parsed).write.mode("overwrite").parquet(os.path.join(delivery, f"batch={batch_id}"))
        rejected_lines(parsed).write.mode("overwrite").parquet(
            os.path.join(quarantine, f"batch={batch_id}"))
        parsed.unpersist()
        lines.unpersist()

    lines = _landing(spark, landing, LINES_SCHEMA, batch_size)
    _run(lines.writeStream.foreachBatch(parse), os.path.join(work_dir, "checkpoint"))
    return spark.read.parquet(delivery).drop("batch")
