"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaspend.llm.benchmark_leaks import benchmark_leaks
from mediaspend.llm.exact_copies import exact_copies
from mediaspend.llm.near_copies import near_copies
from mediaspend.llm.packing import pack
from mediaspend.llm.page_text import extract_text
from mediaspend.llm.quality import fit_quality, with_quality
from mediaspend.llm.repeated_passages import remove_repeated_passages
from mediaspend.llm.repeated_strings import remove_repeated_strings
from mediaspend.llm.url_filter import judge_urls

#: Least score of a document that counts as good.
GOOD_SCORE = 0.3
BLOCKED_SITES = ("net/", "example.com/de/")
ALLOWED_SITES = ("example.net/en/", "org/fr/")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _removed_length() -> Column:
    return F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out fold."""
    docs = read(spark, data_dir, "documents")
    model = fit_quality(docs, read(spark, data_dir, "labels"))
    return with_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", F.expr("crc32(cast(doc_id AS string)) % 5 = 0").alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    pieces = pack(read(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL allowed or blocked, by site rules and by what they teach."""
    return judge_urls(read(spark, data_dir, "pages"), BLOCKED_SITES, ALLOWED_SITES)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item."""
    return benchmark_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def exact_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which copy of each text stays, with the digest of the normalised text."""
    return exact_copies(read(spark, data_dir, "documents"), with_digest=True)


def main_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 35 words or more that occur again."""
    return remove_repeated_passages(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", _removed_length().alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"))


def near_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies each document belongs to, and its number of links."""
    return near_copies(read(spark, data_dir, "documents"))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the strings of 200 bytes or more that occur again."""
    return remove_repeated_strings(read(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", _removed_length().alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
